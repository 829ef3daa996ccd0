"""Reproducibility and rollout: data fingerprints, versioned snapshots, diffs,
recorded training runs, a model leaderboard and canary / blue-green checks.

Stores are plain Parquet folders with a single writer.  A version is
written in full and only then marked committed, so readers never see a
partial version and a crashed writer can simply run again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import hash_bucket, row_hash
from lodestar.operators.linear import LinearModel, complete_rows, fit, moments, regression_metrics
from lodestar.operators.periods import with_scalars
from lodestar.plans.wells import FEATURES, LABEL, distinct_wells, with_split
from lodestar.session import list_dir, work_path, write_text_file
from lodestar.sources.store import replace_table
from lodestar.sources.tables import read_table

CHECKSUM = "decimal(38,0)"


# --------------------------------------------------------------- fingerprints

def data_fingerprint_from(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum (sum of per-row md5 prefixes) of a table.

    Any changed value, NULL or extra repeated row changes the checksum; row
    order and partitioning do not.  It detects accidents, not tampering.
    """
    columns = df.columns
    return df.agg(F.count("*").alias("rows"),
                  F.coalesce(F.sum(row_hash(columns).cast(CHECKSUM)), F.lit(0).cast(CHECKSUM)).cast(CHECKSUM)
                  .alias("checksum")).withColumn("columns", F.lit(len(columns)))


def data_fingerprint(spark: SparkSession, tables: str, table: str = "app_orders") -> DataFrame:
    """Fingerprint of one stored table (the app purchase log by default)."""
    return data_fingerprint_from(read_table(spark, tables, table))


# ------------------------------------------------------------------ snapshots

def _committed(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in list_dir(spark, f"{root}/_commits") if n.isdigit())


def snapshot_from(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as a new version under ``root`` unless the newest version has the same fingerprint.

    Returns every stored version: version, rows, checksum, is_new.
    """
    spark = df.sparkSession
    fp = data_fingerprint_from(df).first()
    versions = _committed(spark, root)
    new_version = None
    if versions:
        latest = spark.read.parquet(f"{root}/manifest/v={versions[-1]:06d}").first()
        unchanged = latest["rows"] == fp["rows"] and latest["checksum"] == fp["checksum"]
    else:
        unchanged = False
    if not unchanged:
        new_version = (versions[-1] + 1) if versions else 1
        replace_table(df, f"{root}/data/v={new_version:06d}")
        entry = spark.createDataFrame([(new_version, fp["rows"], fp["checksum"])],
                                      f"version int, rows bigint, checksum {CHECKSUM}")
        replace_table(entry.coalesce(1), f"{root}/manifest/v={new_version:06d}")
        write_text_file(spark, f"{root}/_commits/{new_version:06d}", "")
    committed = _committed(spark, root)
    manifest = spark.read.parquet(*[f"{root}/manifest/v={v:06d}" for v in committed])
    return manifest.select("version", "rows", "checksum",
                           (F.col("version") == F.lit(new_version if new_version is not None else -1)).alias("is_new"))


def read_snapshot(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The rows of one stored version."""
    if version not in _committed(spark, root):
        raise KeyError(f"version {version} is not committed under {root}")
    return spark.read.parquet(f"{root}/data/v={version:06d}")


def data_snapshot(spark: SparkSession, tables: str, store: str | None = None, name: str = "app_orders") -> DataFrame:
    """Snapshot a stored table into a versioned store and list its versions."""
    store = store or work_path(spark, "snapshots")
    return snapshot_from(read_table(spark, tables, name), f"{store}/{name}")


# ---------------------------------------------------------------------- diffs

def data_diff_from(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between two versions, with the sorted changed column names.

    One full outer join on the keys; NULL equals NULL when comparing values.
    """
    values = sorted(c for c in new.columns if c not in keys)
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in values]).withColumn("_in_old", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in values]).withColumn("_in_new", F.lit(True))
    joined = o.join(n, list(keys), "full")
    differs = [F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in values]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "change",
                    F.when(F.col("change") == "changed", changed).otherwise(empty).alias("changed_columns")))


def multiset_diff_from(old: DataFrame, new: DataFrame) -> DataFrame:
    """Without keys: rows only in ``new`` ('added') and only in ``old`` ('removed'), repeats counted."""
    return (new.exceptAll(old).withColumn("change", F.lit("added"))
            .unionByName(old.exceptAll(new).withColumn("change", F.lit("removed"))))


# ------------------------------------------------------------ training runs

def _run_id(params: Mapping[str, object], features: Sequence[str], label: str, rows: int, checksum) -> str:
    text = json.dumps({"params": {k: params[k] for k in sorted(params)}, "features": list(features),
                       "label": label, "rows": rows, "checksum": str(checksum)}, sort_keys=True)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def train_pipeline(df: DataFrame, features: Sequence[str], label: str, params: Mapping[str, object],
                   root: str) -> DataFrame:
    """Split, scale, fit, evaluate and record a model version and a run row.

    ``params``: lam, l1_ratio, salt, test_share, folds.  The run id is a
    hash of the parameters and the data fingerprint, so the same inputs
    give the same run, and a repeated run records nothing new.
    """
    spark = df.sparkSession
    rows = complete_rows(df.distinct(), features, label)
    fp = data_fingerprint_from(rows).first()
    run_id = _run_id(params, features, label, fp["rows"], fp["checksum"])
    run_path = f"{root}/runs/run={run_id}"
    if run_id in list_dir(spark, f"{root}/_commits"):
        return spark.read.parquet(run_path)
    split = with_split(rows, str(params.get("salt", "split")), float(params.get("test_share", 0.2)),
                       int(params.get("folds", 5)))
    train = split.filter(~F.col("is_test"))
    scaler = train.agg(*[c for f in features for c in (F.avg(f).alias(f"mean_{f}"), F.stddev_samp(f).alias(f"sd_{f}"))]).first()
    model = fit(moments(train, features, label), features, lam=float(params.get("lam", 0.0)),
                l1_ratio=float(params.get("l1_ratio", 0.0)))
    scored = split.withColumn("prediction", model.predict()).withColumn(
        "set", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))
    metrics = {r["set"]: r for r in regression_metrics(scored, label, "prediction", ["set"]).collect()}
    versions = sorted(int(n.split("=")[1]) for n in list_dir(spark, f"{root}/models") if n.startswith("version="))
    version = (versions[-1] + 1) if versions else 1
    model_row = spark.createDataFrame(
        [(version, run_id, list(features), model.intercept, list(model.weights),
          [float(scaler[f"mean_{f}"]) for f in features], [float(scaler[f"sd_{f}"] or 0.0) for f in features])],
        "version int, run_id string, features array<string>, intercept double, weights array<double>, "
        "scale_mean array<double>, scale_sd array<double>")
    replace_table(model_row.coalesce(1), f"{root}/models/version={version:06d}")

    def metric(s, k):
        return float(metrics[s][k]) if s in metrics and metrics[s][k] is not None else None

    run_row = spark.createDataFrame(
        [(run_id, version, {k: str(v) for k, v in params.items()}, int(fp["rows"]), fp["checksum"],
          metric("train", "rmse"), metric("test", "rmse"), metric("test", "mae"), metric("test", "r2"))],
        f"run_id string, model_version int, params map<string,string>, data_rows bigint, data_checksum {CHECKSUM}, "
        "train_rmse double, test_rmse double, test_mae double, test_r2 double")
    replace_table(run_row.coalesce(1), run_path)
    write_text_file(spark, f"{root}/_commits/{run_id}", "")
    return spark.read.parquet(run_path)


def wells_train_run(spark: SparkSession, tables: str, root: str | None = None, lam: float = 1.0,
                    l1_ratio: float = 0.0) -> DataFrame:
    """A recorded, reproducible ridge training run on the well data."""
    root = root or work_path(spark, "model_registry")
    params = {"lam": lam, "l1_ratio": l1_ratio, "salt": "split", "test_share": 0.2, "folds": 5}
    return train_pipeline(read_table(spark, tables, "wells"), FEATURES, LABEL, params, root)


def stored_models(spark: SparkSession, root: str) -> DataFrame:
    """Model versions of committed runs of ``train_pipeline`` (version, intercept, weights)."""
    runs = [f"{root}/runs/run={run}" for run in list_dir(spark, f"{root}/_commits")]
    if not runs:
        return spark.createDataFrame([], "version int, intercept double, weights array<double>")
    committed = spark.read.parquet(*runs).select("run_id", F.col("model_version").alias("version"))
    return spark.read.parquet(f"{root}/models").join(committed, ["run_id", "version"]).select(
        "version", "intercept", "weights")


# ----------------------------------------------------------------- leaderboard

def leaderboard_from(eval_rows: DataFrame, models: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Score every model version on the evaluation rows and rank versions by RMSE.

    The model list is small (one row per stored version) and is turned into
    one prediction expression per version, so the rows are read once and
    never joined against the models.
    """
    specs = models.select("version", "intercept", "weights").orderBy("version").collect()
    if not specs:
        raise ValueError("no models to rank")
    aggs = []
    for s in specs:
        pred = LinearModel(tuple(features), float(s["intercept"]), tuple(float(w) for w in s["weights"])).predict()
        err = F.col(label).cast("double") - pred
        aggs += [F.avg(F.abs(err)).alias(f"mae_{s['version']}"), F.avg(err * err).alias(f"mse_{s['version']}")]
    wide = eval_rows.agg(F.count("*").alias("n"), *aggs)
    per_version = F.array(*[F.struct(F.lit(int(s["version"])).alias("version"), F.col(f"mae_{s['version']}").alias("mae"),
                                     F.sqrt(F.col(f"mse_{s['version']}")).alias("rmse")) for s in specs])
    long = wide.select("n", F.explode(per_version).alias("v")).select("v.version", "n", "v.mae", "v.rmse")
    # One row per model version: the registry bounds this ranking window.
    rank = F.row_number().over(Window.orderBy(F.col("rmse").asc(), F.col("version").asc()))
    return long.withColumn("rank", rank.cast("int"))


# ------------------------------------------------------------------- rollouts

def _rollout_rows(spark: SparkSession, tables: str) -> tuple[DataFrame, LinearModel, LinearModel]:
    rows = with_split(complete_rows(distinct_wells(spark, tables), FEATURES, LABEL))
    train = rows.filter(~F.col("is_test"))
    m = moments(train, FEATURES, LABEL)
    return rows, fit(m, FEATURES), fit(m, FEATURES, lam=1.0)


def canary_from(rows: DataFrame, key: str, label: str, stable: LinearModel, candidate: LinearModel,
                shares: Sequence[float], tolerance: float = 0.02, salt: str = "canary") -> DataFrame:
    """Per traffic share: rows hashed below the share go to the candidate; compare MAE and decide."""
    scored = rows.select(hash_bucket(key, salt).alias("bucket"),
                         F.abs(F.col(label) - stable.predict()).alias("e_s"),
                         F.abs(F.col(label) - candidate.predict()).alias("e_c"))
    aggs = []
    for i, s in enumerate(shares):
        to_candidate = F.col("bucket") < F.lit(int(round(s * 10_000)))
        aggs += [F.count_if(~to_candidate).alias(f"ns_{i}"), F.count_if(to_candidate).alias(f"nc_{i}"),
                 F.avg(F.when(~to_candidate, F.col("e_s"))).alias(f"ms_{i}"),
                 F.avg(F.when(to_candidate, F.col("e_c"))).alias(f"mc_{i}")]
    wide = scored.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(float(s)).alias("share"), F.col(f"ns_{i}").alias("n_stable"), F.col(f"nc_{i}").alias("n_candidate"),
                 F.col(f"ms_{i}").alias("mae_stable"), F.col(f"mc_{i}").alias("mae_candidate"))
        for i, s in enumerate(shares)])).alias("r")).select("r.*")
    decision = (F.when((F.col("n_stable") == 0) | (F.col("n_candidate") == 0), F.lit("inconclusive"))
                .when(F.col("mae_candidate") <= F.lit(1 + tolerance) * F.col("mae_stable"), F.lit("promote"))
                .otherwise(F.lit("rollback")))
    return long.withColumn("decision", decision)


def rollout_canary(spark: SparkSession, tables: str, shares: Sequence[float] = (0.05, 0.25, 0.5)) -> DataFrame:
    """Canary check of a ridge candidate against the stable OLS well model."""
    rows, stable, candidate = _rollout_rows(spark, tables)
    return canary_from(rows, "well_id", LABEL, stable, candidate, shares)


def blue_green_from(rows: DataFrame, label: str, blue: LinearModel, green: LinearModel, segment: F.Column,
                    tolerance: float = 0.02) -> DataFrame:
    """Per segment and overall: MAE of both models and their disagreement; switch only if no segment worsens."""
    scored = rows.select(segment.alias("segment"), F.abs(F.col(label) - blue.predict()).alias("e_b"),
                         F.abs(F.col(label) - green.predict()).alias("e_g"),
                         F.abs(green.predict() - blue.predict()).alias("d")).filter(F.col("segment").isNotNull())
    per = scored.groupingSets([["segment"], []], "segment").agg(
        F.count("*").alias("n"), F.avg("e_b").alias("mae_blue"), F.avg("e_g").alias("mae_green"),
        F.avg("d").alias("disagreement"))
    per = per.withColumn("worse", F.col("mae_green") > F.lit(1 + tolerance) * F.col("mae_blue"))
    verdict = per.agg((~F.bool_or("worse")).alias("switch"))
    return with_scalars(per, verdict).select("segment", "n", "mae_blue", "mae_green", "disagreement", "worse", "switch")


def rollout_blue_green(spark: SparkSession, tables: str) -> DataFrame:
    """Blue-green check of the ridge well model (green) against OLS (blue) by porosity band."""
    rows, blue, green = _rollout_rows(spark, tables)
    band = (F.floor(F.col("porosity") / 5) * 5).cast("double")
    return blue_green_from(rows, LABEL, blue, green, band)


# Reference SQL (DuckDB dialect): fingerprint of the app purchase log, and the
# version list after snapshotting it into an empty store.
_ENCODED = """(CASE WHEN CAST(user_id AS VARCHAR) IS NULL THEN '-1:'
           ELSE length(CAST(user_id AS VARCHAR)) || ':' || CAST(user_id AS VARCHAR) END
      || CASE WHEN CAST(event_dt AS VARCHAR) IS NULL THEN '-1:'
           ELSE length(CAST(event_dt AS VARCHAR)) || ':' || CAST(event_dt AS VARCHAR) END
      || CASE WHEN CAST(revenue AS VARCHAR) IS NULL THEN '-1:'
           ELSE length(CAST(revenue AS VARCHAR)) || ':' || CAST(revenue AS VARCHAR) END)"""

DATA_FINGERPRINT_SQL = f"""
SELECT count(*) AS rows,
       CAST(coalesce(sum(CAST(('0x' || substr(md5({_ENCODED}), 1, 15)) AS BIGINT)), 0) AS DECIMAL(38,0)) AS checksum,
       3 AS columns
FROM app_orders"""

DATA_SNAPSHOT_SQL = f"""
SELECT 1 AS version, rows, checksum, true AS is_new FROM ({DATA_FINGERPRINT_SQL})"""
