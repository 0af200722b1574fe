"""Building blocks for the learning jobs: reproducible splits, target encoding of
high-cardinality keys, and a feature pipeline made of Spark ML stages."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.operators.dimensions import bounded_broadcast


def holdout_flag(key: str, percent: int = 20, seed: int = 11):
    """True for the ``percent`` of keys held out for evaluation (stable across runs)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100)) < percent


def target_encode(train: DataFrame, label: str, key: str, name: str, prior: float,
                  prior_weight: float = 20.0) -> DataFrame:
    """Smoothed mean of ``label`` per ``key`` over ``train``: ``(key, name)``.

    The mean is pulled towards ``prior`` (the overall mean) for keys with few
    rows, so rare keys do not get extreme values. One partial-then-final
    aggregation; a hot key is reduced on the map side.
    """
    per_key = train.groupBy(key).agg(F.sum(label).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return per_key.select(key, ((F.col("_sum") + F.lit(prior * prior_weight))
                                / (F.col("_n") + F.lit(prior_weight))).alias(name))


def with_encoding(df: DataFrame, encoding: DataFrame, key: str, name: str, default,
                  max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Attach a target encoding; keys unseen in training get ``default``.

    The encoding has one row per key; it is broadcast when a bounded count
    proves it small, so a hot key never concentrates in one shuffle task.
    """
    enc = bounded_broadcast(encoding, max_broadcast_rows)
    return df.join(enc, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(default)))


def feature_pipeline(categorical, numeric, features: str = "features"):
    """Index and one-hot encode ``categorical``, impute ``numeric``, assemble a vector."""
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    imputed = [f"{c}__imp" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median"))
    stages.append(VectorAssembler(inputCols=encoded + imputed, outputCol=features, handleInvalid="keep"))
    return stages


def fit(stages, model, train: DataFrame):
    """Fit the feature stages and the model as one pipeline."""
    return Pipeline(stages=list(stages) + [model]).fit(train)
