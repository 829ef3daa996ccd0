"""Reference SQL (DuckDB dialect) stating what the well jobs return."""

_SPLIT = """
sp AS (SELECT well_id,
              CAST(CAST(('0x' || substr(md5('split:' || CAST(well_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket,
              CAST(CAST(('0x' || substr(md5('fold:' || CAST(well_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS f
       FROM (SELECT DISTINCT well_id FROM wells))"""

WELLS_SPLIT_SQL = f"""
WITH {_SPLIT}
SELECT well_id, bucket, bucket < 2000 AS is_test, CASE WHEN bucket >= 2000 THEN f END AS fold FROM sp"""

WELLS_RANGE_CHECK_SQL = """
WITH w AS (SELECT DISTINCT * FROM wells),
l AS (SELECT well_id, 'porosity' AS "column", CAST(porosity AS DOUBLE) AS value, 0.0 AS lower, 100.0 AS upper FROM w
      UNION ALL SELECT well_id, 'permeability' AS "column", CAST(permeability AS DOUBLE) AS value, 0.0 AS lower, 1000.0 AS upper FROM w
      UNION ALL SELECT well_id, 'acoustic_impedance' AS "column", CAST(acoustic_impedance AS DOUBLE) AS value, 0.0 AS lower, 20.0 AS upper FROM w
      UNION ALL SELECT well_id, 'brittleness' AS "column", CAST(brittleness AS DOUBLE) AS value, 0.0 AS lower, 100.0 AS upper FROM w
      UNION ALL SELECT well_id, 'organic_carbon' AS "column", CAST(organic_carbon AS DOUBLE) AS value, 0.0 AS lower, 100.0 AS upper FROM w
      UNION ALL SELECT well_id, 'vitrinite_reflectance' AS "column", CAST(vitrinite_reflectance AS DOUBLE) AS value, 0.0 AS lower, 10.0 AS upper FROM w
      UNION ALL SELECT well_id, 'extr_per_day' AS "column", CAST(extr_per_day AS DOUBLE) AS value, 0.0 AS lower, 1000000.0 AS upper FROM w)
SELECT * FROM l WHERE value IS NOT NULL AND (value < lower OR value > upper)"""

WELLS_STANDARDIZE_SQL = f"""
WITH {_SPLIT},
w AS (SELECT d.*, sp.bucket < 2000 AS is_test FROM (SELECT DISTINCT * FROM wells) d JOIN sp USING (well_id)),
s AS (SELECT avg(porosity) AS m_porosity, stddev_samp(porosity) AS sd_porosity, avg(permeability) AS m_permeability, stddev_samp(permeability) AS sd_permeability, avg(acoustic_impedance) AS m_acoustic_impedance, stddev_samp(acoustic_impedance) AS sd_acoustic_impedance, avg(brittleness) AS m_brittleness, stddev_samp(brittleness) AS sd_brittleness, avg(organic_carbon) AS m_organic_carbon, stddev_samp(organic_carbon) AS sd_organic_carbon, avg(vitrinite_reflectance) AS m_vitrinite_reflectance, stddev_samp(vitrinite_reflectance) AS sd_vitrinite_reflectance FROM w WHERE NOT is_test)
SELECT well_id, is_test,
       CASE WHEN porosity IS NULL THEN NULL WHEN s.sd_porosity IS NULL OR s.sd_porosity = 0 THEN 0.0 ELSE (porosity - s.m_porosity) / s.sd_porosity END AS porosity,
       CASE WHEN permeability IS NULL THEN NULL WHEN s.sd_permeability IS NULL OR s.sd_permeability = 0 THEN 0.0 ELSE (permeability - s.m_permeability) / s.sd_permeability END AS permeability,
       CASE WHEN acoustic_impedance IS NULL THEN NULL WHEN s.sd_acoustic_impedance IS NULL OR s.sd_acoustic_impedance = 0 THEN 0.0 ELSE (acoustic_impedance - s.m_acoustic_impedance) / s.sd_acoustic_impedance END AS acoustic_impedance,
       CASE WHEN brittleness IS NULL THEN NULL WHEN s.sd_brittleness IS NULL OR s.sd_brittleness = 0 THEN 0.0 ELSE (brittleness - s.m_brittleness) / s.sd_brittleness END AS brittleness,
       CASE WHEN organic_carbon IS NULL THEN NULL WHEN s.sd_organic_carbon IS NULL OR s.sd_organic_carbon = 0 THEN 0.0 ELSE (organic_carbon - s.m_organic_carbon) / s.sd_organic_carbon END AS organic_carbon,
       CASE WHEN vitrinite_reflectance IS NULL THEN NULL WHEN s.sd_vitrinite_reflectance IS NULL OR s.sd_vitrinite_reflectance = 0 THEN 0.0 ELSE (vitrinite_reflectance - s.m_vitrinite_reflectance) / s.sd_vitrinite_reflectance END AS vitrinite_reflectance,
       extr_per_day
FROM w, s"""

WELLS_POLY_FEATURES_SQL = """
SELECT well_id, extr_per_day,
       porosity * porosity AS porosity__porosity,
       porosity * permeability AS porosity__permeability,
       porosity * acoustic_impedance AS porosity__acoustic_impedance,
       porosity * brittleness AS porosity__brittleness,
       porosity * organic_carbon AS porosity__organic_carbon,
       porosity * vitrinite_reflectance AS porosity__vitrinite_reflectance,
       permeability * permeability AS permeability__permeability,
       permeability * acoustic_impedance AS permeability__acoustic_impedance,
       permeability * brittleness AS permeability__brittleness,
       permeability * organic_carbon AS permeability__organic_carbon,
       permeability * vitrinite_reflectance AS permeability__vitrinite_reflectance,
       acoustic_impedance * acoustic_impedance AS acoustic_impedance__acoustic_impedance,
       acoustic_impedance * brittleness AS acoustic_impedance__brittleness,
       acoustic_impedance * organic_carbon AS acoustic_impedance__organic_carbon,
       acoustic_impedance * vitrinite_reflectance AS acoustic_impedance__vitrinite_reflectance,
       brittleness * brittleness AS brittleness__brittleness,
       brittleness * organic_carbon AS brittleness__organic_carbon,
       brittleness * vitrinite_reflectance AS brittleness__vitrinite_reflectance,
       organic_carbon * organic_carbon AS organic_carbon__organic_carbon,
       organic_carbon * vitrinite_reflectance AS organic_carbon__vitrinite_reflectance,
       vitrinite_reflectance * vitrinite_reflectance AS vitrinite_reflectance__vitrinite_reflectance
FROM (SELECT DISTINCT * FROM wells)"""

WELLS_CORRELATION_SQL = """
WITH w AS (SELECT DISTINCT * FROM wells),
l AS (SELECT 'porosity' AS col_a, 'permeability' AS col_b, porosity AS x, permeability AS y FROM w
      UNION ALL SELECT 'porosity' AS col_a, 'acoustic_impedance' AS col_b, porosity AS x, acoustic_impedance AS y FROM w
      UNION ALL SELECT 'porosity' AS col_a, 'brittleness' AS col_b, porosity AS x, brittleness AS y FROM w
      UNION ALL SELECT 'porosity' AS col_a, 'organic_carbon' AS col_b, porosity AS x, organic_carbon AS y FROM w
      UNION ALL SELECT 'porosity' AS col_a, 'vitrinite_reflectance' AS col_b, porosity AS x, vitrinite_reflectance AS y FROM w
      UNION ALL SELECT 'porosity' AS col_a, 'extr_per_day' AS col_b, porosity AS x, extr_per_day AS y FROM w
      UNION ALL SELECT 'permeability' AS col_a, 'acoustic_impedance' AS col_b, permeability AS x, acoustic_impedance AS y FROM w
      UNION ALL SELECT 'permeability' AS col_a, 'brittleness' AS col_b, permeability AS x, brittleness AS y FROM w
      UNION ALL SELECT 'permeability' AS col_a, 'organic_carbon' AS col_b, permeability AS x, organic_carbon AS y FROM w
      UNION ALL SELECT 'permeability' AS col_a, 'vitrinite_reflectance' AS col_b, permeability AS x, vitrinite_reflectance AS y FROM w
      UNION ALL SELECT 'permeability' AS col_a, 'extr_per_day' AS col_b, permeability AS x, extr_per_day AS y FROM w
      UNION ALL SELECT 'acoustic_impedance' AS col_a, 'brittleness' AS col_b, acoustic_impedance AS x, brittleness AS y FROM w
      UNION ALL SELECT 'acoustic_impedance' AS col_a, 'organic_carbon' AS col_b, acoustic_impedance AS x, organic_carbon AS y FROM w
      UNION ALL SELECT 'acoustic_impedance' AS col_a, 'vitrinite_reflectance' AS col_b, acoustic_impedance AS x, vitrinite_reflectance AS y FROM w
      UNION ALL SELECT 'acoustic_impedance' AS col_a, 'extr_per_day' AS col_b, acoustic_impedance AS x, extr_per_day AS y FROM w
      UNION ALL SELECT 'brittleness' AS col_a, 'organic_carbon' AS col_b, brittleness AS x, organic_carbon AS y FROM w
      UNION ALL SELECT 'brittleness' AS col_a, 'vitrinite_reflectance' AS col_b, brittleness AS x, vitrinite_reflectance AS y FROM w
      UNION ALL SELECT 'brittleness' AS col_a, 'extr_per_day' AS col_b, brittleness AS x, extr_per_day AS y FROM w
      UNION ALL SELECT 'organic_carbon' AS col_a, 'vitrinite_reflectance' AS col_b, organic_carbon AS x, vitrinite_reflectance AS y FROM w
      UNION ALL SELECT 'organic_carbon' AS col_a, 'extr_per_day' AS col_b, organic_carbon AS x, extr_per_day AS y FROM w
      UNION ALL SELECT 'vitrinite_reflectance' AS col_a, 'extr_per_day' AS col_b, vitrinite_reflectance AS x, extr_per_day AS y FROM w),
g AS (SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
             regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM l GROUP BY ALL)
SELECT col_a, col_b, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM g"""

WELLS_CSV_LOAD_SQL = "SELECT * FROM wells"
