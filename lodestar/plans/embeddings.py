"""Embedding vectors: train a small dense classifier and report its quality.

The training job learns a one-hidden-layer network on ``embeddings`` by
full-batch gradient descent (see ``lodestar.operators.neural``) and reports
the loss of every epoch; the quality job trains on one hashed share of the
vectors and reports per-class metrics on the held-out rest.  A third job
compares ways to keep a network from learning its training rows by heart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.hashing import hash_bucket
from lodestar.operators.networks import Setting, quality, train_networks
from lodestar.operators.neural import Dense, batch_score, classification_metrics, train_classifier
from lodestar.plans.wells import SPLIT_SALT, TEST_SHARE
from lodestar.sources.tables import read_table

CLASSES = list(range(10))
# Length of the labelled vectors.
VECTOR_SIZE = 24
SETTINGS = (Setting("none"), Setting("weight_decay", l2=0.01), Setting("dropout", dropout=0.2),
            Setting("early_stopping", patience=5))


def embedding_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """id, features (the embedding as doubles) and label."""
    return read_table(spark, tables, "embeddings").select(
        F.col("vec_id"), F.col("embedding").cast("array<double>").alias("features"), "label")


def nn_train(spark: SparkSession, tables: str, hidden: int = 16, lr: float = 0.5, epochs: int = 40,
             l2: float = 1e-4, dropout: float = 0.1, patience: int = 5) -> DataFrame:
    """Per-epoch train and validation loss of a dense classifier trained on the embeddings."""
    losses, _ = train_classifier(embedding_vectors(spark, tables), "vec_id", "features", "label", hidden=hidden,
                                 classes=len(CLASSES), lr=lr, epochs=epochs, l2=l2, dropout=dropout,
                                 patience=patience)
    return losses


def embedding_classifier_quality(spark: SparkSession, tables: str, test_share: float = 0.2,
                                 epochs: int = 40) -> DataFrame:
    """Per-class precision, recall and F1 on held-out vectors of a classifier trained on the rest."""
    vectors = embedding_vectors(spark, tables)
    held_out = hash_bucket("vec_id", "nn_test") < F.lit(int(round(test_share * 10_000)))
    train = vectors.filter(~held_out)
    test = vectors.filter(held_out)
    _, (w1, b1, w2, b2) = train_classifier(train, "vec_id", "features", "label", classes=len(CLASSES),
                                           lr=0.5, epochs=epochs, dropout=0.1, patience=5)
    layers = [Dense(w1, b1, "relu"), Dense(w2, b2, "softmax")]
    scored = batch_score(test, "vec_id", "features", layers, keep=["label"])
    return classification_metrics(scored, "label", "prediction", CLASSES)


def regularization_from(vectors: DataFrame, settings: Sequence[Setting] = SETTINGS, **training) -> DataFrame:
    """Rows (vector_id, features, label, is_test) to losses and accuracies of one network per setting.

    Features are scaled by the mean and deviation of the training rows.
    Without training rows nothing is trained or scored; without test rows their figures are null.
    """
    train = vectors.where(~F.col("is_test"))
    places = range(VECTOR_SIZE)
    scale = train.agg(*(f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in places), F.count("*")).first()
    mean, deviation, n_train = scale[:VECTOR_SIZE], scale[VECTOR_SIZE:-1], scale[-1]
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "network string, is_test boolean, n long, loss double, accuracy double")
    if n_train:
        scaled = F.array(*((F.col("features")[i] - mean[i]) / (deviation[i] or 1.0) for i in places))
        data = vectors.withColumn("features", scaled)
        networks = train_networks(data.where(~F.col("is_test")), "vector_id", "features", "label", settings,
                                  len(CLASSES), **training)
        found = quality(data, "features", "label", "is_test", networks)
    names = spark.createDataFrame([(s.name,) for s in settings], "setting string")
    in_part = {"train": F.col("is_test") == F.lit(False), "test": F.col("is_test")}
    counts = [F.coalesce(F.max(F.when(rows, F.col("n"))), F.lit(0)).alias(f"n_{part}") for part, rows in in_part.items()]
    return names.join(found, F.col("setting") == F.col("network"), "left").groupBy("setting").agg(*counts, *(
        F.max(F.when(rows, F.col(c))).alias(f"{part}_{c}") for c in ("loss", "accuracy") for part, rows in in_part.items()))


def nn_regularization_compare(spark: SparkSession, tables: str) -> DataFrame:
    """How well one network generalizes without regularization and with each of three kinds."""
    vectors = read_table(spark, tables, "labelled_vectors").where(
        (F.size("features") == VECTOR_SIZE) & F.forall("features", lambda x: x.isNotNull()) & F.col("label").isNotNull())
    is_test = hash_bucket("vector_id", SPLIT_SALT) < round(TEST_SHARE * 10_000)
    return regularization_from(vectors.distinct().withColumn("is_test", is_test))
