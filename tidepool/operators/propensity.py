"""Chance of an outcome per row, each row scored by a model that never saw it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def cross_scored(df: DataFrame, key: str, outcome: Column, categories: list[str], numbers: list[str]) -> DataFrame:
    """``df`` -> key, label (0 or 1) and probability, a row per row.

    Rows are dealt into folds by a hash of their key, and each fold is scored by a logistic
    regression fitted on the others.  NULL is a category of its own; a NULL number counts
    as 0 and is marked.  Numbers enter by the logarithm of their size, as many are
    heavy-tailed.
    """
    size = lambda c: F.coalesce(F.signum(c) * F.log1p(F.abs(F.col(c))), F.lit(0.0))
    rows = df.select(key, F.coalesce(outcome, F.lit(False)).cast("double").alias("label"),
                     F.pmod(F.xxhash64(key), F.lit(FOLDS)).alias("fold"),
                     *[F.coalesce(F.concat(F.lit("="), c), F.lit("none")).alias(f"c_{c}") for c in categories],
                     *[size(c).alias(f"n_{c}") for c in numbers],
                     *[F.col(c).isNull().cast("double").alias(f"null_{c}") for c in numbers])
    indexed, hot = [f"i_{c}" for c in categories], [f"h_{c}" for c in categories]
    steps = [StringIndexer(inputCols=[f"c_{c}" for c in categories], outputCols=indexed, handleInvalid="keep"),
             OneHotEncoder(inputCols=indexed, outputCols=hot),
             VectorAssembler(inputCols=[*hot, *[f"{p}_{c}" for p in ("n", "null") for c in numbers]], outputCol="features")]
    ready = Pipeline(stages=steps).fit(rows).transform(rows).select(key, "label", "fold", "features")
    scored = None
    for fold in range(FOLDS):
        model = LogisticRegression(regParam=0.01).fit(ready.where(F.col("fold") != fold))
        part = model.transform(ready.where(F.col("fold") == fold))
        part = part.select(key, "label", vector_to_array("probability")[1].alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def ranking_quality(scored: DataFrame) -> tuple[float, float]:
    """Area under the ROC curve, and mean log loss."""
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
    right = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return area, scored.agg(F.avg(-F.log(F.greatest(right, F.lit(1e-15))))).first()[0]
