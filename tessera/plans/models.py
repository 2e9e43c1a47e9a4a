"""Learned fills for missing silver values, trained and applied with Spark ML.

* ``sales_regression``: worldwide sales from platform family, genre,
  publisher group, release year and critic score (a random forest on
  ``ln(1 + sales)``);
* ``critic_score_imputation``: critic score from the same attributes with
  sales in place of the score;
* ``genre_from_title``: genre from the words of the title (TF-IDF and
  multinomial logistic regression).

Training uses every eligible row; there is no sampling.  Missing numeric
inputs become a sentinel plus a missing flag, missing categories a category of
their own.  The forests see a category as the mean label of its rows, so their
cost does not grow with the number of publishers, and learn rows with equal
features as one row with a weight, so it grows more slowly than the number of
rows.  ``holdout_split`` separates evaluation rows by a hash of their key,
so every platform of a title falls on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sketches import hash_fraction
from tessera.plans.schema import LISTING_KEY

CATEGORICAL = ("platform_family", "genre", "publisher_group")
MISSING = "(missing)"


def _prepared(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in CATEGORICAL}
    for c in numeric:
        cols[f"{c}_value"] = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    return df.withColumns(cols)


#: Parts of the training rows; a row's categories get their means from the other parts only.
FOLDS = 5
#: A category's mean counts as if so many rows with the overall mean belonged to it.
PRIOR_ROWS = 20
#: A category's mean is kept to this part of the labels' standard deviation, so that many rows have equal features.
MEAN_STEP = 0.05
#: A leaf of a tree holds at least so many rows.
LEAF_ROWS = 20


@dataclass
class AttributeModel:
    """A random forest and, per categorical attribute, the mean label of each category."""

    forest: PipelineModel
    means: dict[str, DataFrame]
    overall: float
    step: float

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.forest.transform(_with_means(rows, self.means, self.overall, self.step)).drop(*[f"{c}_mean" for c in CATEGORICAL])


def _with_means(rows: DataFrame, means: dict[str, DataFrame], overall: float, step: float, on: Sequence[str] = ()) -> DataFrame:
    """Add each category's mean label as a number of steps; a category without one gets the overall mean."""
    for c, table in means.items():
        rows = rows.join(table, [c, *on], "left").withColumn(f"{c}_mean", F.round(F.coalesce(f"{c}_mean", F.lit(overall)) / step))
    return rows


def merge_alike(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One row for all rows with equal features: their mean label, and their number as ``_weight``.

    A tree chooses its splits by weighted sums of labels, which are the same for the merged rows.
    """
    merged = rows.groupBy(*features).agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("_weight"))
    # Trees draw rows by their position, so a fixed order gives the same forest each time.
    return merged.sortWithinPartitions(*features)


def _fit_attributes(train: DataFrame, numeric: Sequence[str], label: str, seed: int) -> AttributeModel:
    numbers = [f"{c}_{s}" for c in numeric for s in ("value", "missing")]
    rows = train.select(*CATEGORICAL, *numbers, label, F.floor(hash_fraction(LISTING_KEY, seed) * FOLDS).alias("_fold"))
    count, overall, spread = rows.agg(F.count(label), F.avg(label), F.stddev_pop(label)).first()
    overall, step = overall or 0.0, MEAN_STEP * (spread or 1.0)
    means, others = {}, {}
    for c in CATEGORICAL:
        sums = rows.groupBy(c, "_fold").agg(F.sum(label).alias("_sum"), F.count(label).alias("_rows"))
        whole = Window.partitionBy(c)
        others[c] = sums.select(c, "_fold", ((F.sum("_sum").over(whole) - F.col("_sum") + PRIOR_ROWS * overall)
                                             / (F.sum("_rows").over(whole) - F.col("_rows") + PRIOR_ROWS)).alias(f"{c}_mean"))
        means[c] = sums.groupBy(c).agg(((F.sum("_sum") + PRIOR_ROWS * overall) / (F.sum("_rows") + PRIOR_ROWS)).alias(f"{c}_mean")).checkpoint()
    features = [f"{c}_mean" for c in CATEGORICAL] + numbers
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="_prediction", weightCol="_weight",
                              numTrees=100, maxDepth=8, minWeightFractionPerNode=min(LEAF_ROWS / max(count, 1), 0.49), seed=seed)])
    alike = merge_alike(_with_means(rows, others, overall, step, on=["_fold"]), features, label)
    return AttributeModel(forest.fit(alike.checkpoint()), means, overall, step)


def holdout_split(df: DataFrame, key: Sequence[str], fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(train, held out): a reproducible split by a hash of the key columns."""
    h = hash_fraction(key, seed)
    return df.where(h >= F.lit(fraction)), df.where(h < F.lit(fraction))


# ------------------------------------------------------------------ sales


SALES_FEATURES = ("release_year", "critic_score")


def sales_training_rows(silver: DataFrame) -> DataFrame:
    return _prepared(silver.where(F.col("total_sales").isNotNull() & F.col("title").isNotNull()),
                     SALES_FEATURES).withColumn("_label", F.log1p("total_sales"))


def fit_sales_model(train: DataFrame, seed: int = 11) -> AttributeModel:
    return _fit_attributes(train, SALES_FEATURES, "_label", seed)


def predict_sales(model: AttributeModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(rows, SALES_FEATURES))
    return scored.select(*LISTING_KEY, F.greatest(F.expm1("_prediction"), F.lit(0.0)).alias("predicted_sales"))


def sales_regression(silver: DataFrame) -> DataFrame:
    """Predicted worldwide sales for silver rows whose sales are missing."""
    model = fit_sales_model(sales_training_rows(silver))
    return predict_sales(model, silver.where(F.col("total_sales").isNull()))


# ------------------------------------------------------------------ scores


SCORE_FEATURES = ("release_year", "total_sales")


def score_training_rows(silver: DataFrame) -> DataFrame:
    return _prepared(silver.where(F.col("critic_score").isNotNull()), SCORE_FEATURES).withColumn(
        "_label", F.col("critic_score"))


def fit_score_model(train: DataFrame, seed: int = 13) -> AttributeModel:
    return _fit_attributes(train, SCORE_FEATURES, "_label", seed)


def predict_scores(model: AttributeModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(rows, SCORE_FEATURES))
    clipped = F.least(F.greatest(F.col("_prediction"), F.lit(0.0)), F.lit(10.0))
    return scored.select(*LISTING_KEY, clipped.alias("predicted_score"))


def critic_score_imputation(silver: DataFrame) -> DataFrame:
    """Predicted critic scores for silver rows without one, within [0, 10]."""
    model = fit_score_model(score_training_rows(silver))
    return predict_scores(model, silver.where(F.col("critic_score").isNull()))


# ------------------------------------------------------------------ genres


def genre_training_rows(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("genre").isNotNull() & F.col("title").isNotNull())


def fit_genre_model(train: DataFrame) -> PipelineModel:
    """Title words → TF-IDF → multinomial logistic regression; predicts a training genre.

    Each step of the regression sends one set of weights per partition, so there are no more partitions than cores.
    """
    labels = StringIndexer(inputCol="genre", outputCol="_label").fit(train)
    train = train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="_words", pattern="(?U)[^\\p{L}\\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 14),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="_label", predictionCol="_prediction",
                           family="multinomial", maxIter=40, regParam=0.001, elasticNetParam=0.0),
        IndexToString(inputCol="_prediction", outputCol="predicted_genre", labels=labels.labels),
    ])
    return words.fit(labels.transform(train))


def predict_genres(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*LISTING_KEY, "predicted_genre")


def genre_from_title(silver: DataFrame) -> DataFrame:
    """A suggested genre for silver rows with a title and no genre."""
    model = fit_genre_model(genre_training_rows(silver))
    return predict_genres(model, silver.where(F.col("genre").isNull() & F.col("title").isNotNull()))
