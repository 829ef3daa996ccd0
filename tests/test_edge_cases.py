"""Small inputs, made up for the tests, at the edges of what the jobs promise."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from lodestar.operators.neural import Dense, batch_score, train_classifier
from lodestar.plans.estate import listing_dedupe_from
from lodestar.plans.wells import poly_features
from lodestar.sources.csv import read_csv_checked


def test_malformed_csv_fails_whatever_is_read(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as file:
        file.write("id,v\n1,2.5\n2,3.5,9\n")
    rows = read_csv_checked(spark, f"{scratch}/x.csv", spark.createDataFrame([], "id long, v double").schema)
    for read in (rows.count, rows.select("id").collect):
        with pytest.raises(Exception, match="(?i)malformed|failfast"):
            read()


def test_third_degree_keeps_the_second(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert df.select(*poly_features(df, ["a", "b"], 3)).first().asDict() == {
        "a__a": 4, "a__b": 6, "b__b": 9, "a__a__a": 8, "a__a__b": 12, "a__b__b": 18, "b__b__b": 27}


def test_vectors_with_a_null_element(spark):
    rows = spark.createDataFrame([(1, [1.0, None]), (2, [1.0, 2.0]), (3, None), (4, [1.0])], "k long, x array<double>")
    layer = Dense(np.eye(2), np.zeros(2), "softmax")
    assert {r.k: r.prediction for r in batch_score(rows, "k", "x", [layer]).collect()} == {1: None, 2: 1, 3: None, 4: None}


def test_one_short_vector_does_not_discard_the_others(spark):
    draw = np.random.default_rng(0)
    rows = [(0, [1.0], 0)] + [(i, [float(v) for v in draw.normal(3 * (i % 2), 1, 3)], i % 2) for i in range(1, 200)]
    data = spark.createDataFrame(rows, "k long, x array<double>, y int").coalesce(1)
    _, weights = train_classifier(data, "k", "x", "y", hidden=4, classes=2, epochs=2)
    assert weights[0].shape == (3, 4)


def test_inner_space_of_a_locality_counts(spark):
    when = dt.datetime(2019, 1, 1)
    ads = spark.createDataFrame([(i, 1.0, 1.0, name, 30.0, 1, 1, 5, when) for i, name in enumerate(
        ["Орёл", " орел ", "Старый Оскол", "Старый  Оскол"])], "ad_id long, last_price double, days_exposition double, "
        "locality string, total_area double, rooms int, floor int, floors_total int, first_day_exposition timestamp_ntz")
    assert sorted(r.copies for r in listing_dedupe_from(ads).collect()) == [1, 1, 2]
