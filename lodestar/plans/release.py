"""Automated model release: each delivery of data is checked, trained on and compared with the live model.

Every delivery leaves one record: which data it brought, the model trained
on them with its errors, what was decided, and which delivery's model is
live afterwards.  A record holds all of this in one row and counts only
once its commit marker stands, so a crash leaves nothing half released and
the delivery can simply be handled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.linear import LinearModel, complete_rows, fit, moments
from lodestar.plans.lifecycle import CHECKSUM, data_fingerprint_from, snapshot_from
from lodestar.plans.wells import FEATURES, LABEL, with_split
from lodestar.session import materialize
from lodestar.sources.store import commit_version, committed_versions, version_path

RECORD = (f"delivery int, rows bigint, checksum {CHECKSUM}, data_version int, action string, intercept double, "
          "weights array<double>, rmse_new double, rmse_live double, live_delivery int")


def releases(spark: SparkSession, root: str) -> DataFrame:
    """The records of all deliveries handled so far, rejected models included."""
    paths = [version_path(f"{root}/releases", n) for n in committed_versions(spark, f"{root}/releases")]
    return spark.read.schema(RECORD).parquet(*paths) if paths else spark.createDataFrame([], RECORD)


def release(rows: DataFrame, delivery: int, root: str, features: Sequence[str] = FEATURES, label: str = LABEL,
            tolerance: float = 0.02) -> Row:
    """Handle one delivery (numbered from 1, in order) and return its record.

    Rows with a missing value are left out and exact repeats count once.
    Unchanged data are skipped; otherwise a new model is promoted if there
    is no live one, or if its error on the delivery's test rows is at most
    ``tolerance`` above the live model's.  A delivery without training rows
    is rejected.  One that is already on record is not handled again.
    """
    spark = rows.sparkSession
    handled = {r["delivery"]: r for r in releases(spark, root).collect()}
    if delivery in handled:
        return handled[delivery]
    if delivery != max(handled, default=0) + 1:
        raise ValueError(f"delivery {delivery} does not follow {max(handled, default=0)}")
    last = handled.get(delivery - 1)
    live = handled.get(last["live_delivery"]) if last else None

    rows = materialize(with_split(complete_rows(rows, features, label).distinct()))
    data = rows.drop("bucket", "is_test", "fold")
    found = data_fingerprint_from(data).first()
    # Not what the data store says: after a crash it may know data that no release has seen.
    if last and (found["rows"], found["checksum"]) == (last["rows"], last["checksum"]):
        record = (delivery, found["rows"], found["checksum"], last["data_version"], "skipped", None, None, None, None,
                  last["live_delivery"])
    else:
        version = snapshot_from(data, f"{root}/data").agg(F.max("version")).first()[0]
        train = rows.where(~F.col("is_test"))
        model = None if train.isEmpty() else fit(moments(train, features, label), features)
        old = live and LinearModel(tuple(features), live["intercept"], tuple(live["weights"]))
        errors = [F.sqrt(F.avg((F.col(label) - m.predict()) ** 2)) if m else F.lit(None).cast("double") for m in (model, old)]
        new_error, live_error = rows.where("is_test").agg(*(e.alias(f"e{i}") for i, e in enumerate(errors))).first()
        good = model and (not live or None not in (new_error, live_error) and new_error <= (1 + tolerance) * live_error)
        record = (delivery, found["rows"], found["checksum"], version, "promoted" if good else "rejected",
                  model and model.intercept, model and list(model.weights), new_error, live_error,
                  delivery if good else last and last["live_delivery"])
    commit_version(spark, f"{root}/releases", spark.createDataFrame([record], RECORD).coalesce(1), delivery)
    return releases(spark, root).where(F.col("delivery") == delivery).first()
