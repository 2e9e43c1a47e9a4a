"""Learned fills beat the naive baselines on held-out keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import models
from tessera.plans.pipeline import SalesMart


@pytest.fixture(scope="module")
def silver(spark, medium):
    return SalesMart.from_folder(spark, medium).silver.cache()


def test_sales_model_beats_the_mean(silver):
    rows = models.sales_training_rows(silver)
    train, held = models.holdout_split(rows, ["title"])
    model = models.fit_sales_model(train)
    mean = train.agg(F.avg("_label")).first()[0]
    scored = model.transform(held)
    r = scored.agg(F.sqrt(F.avg((F.col("_prediction") - F.col("_label")) ** 2)).alias("m"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("_label")) ** 2)).alias("b")).first()
    assert r["m"] <= 0.95 * r["b"]
    out = models.sales_regression(silver)
    assert out.count() == silver.where("total_sales IS NULL").count()
    assert out.where("predicted_sales < 0").count() == 0


def test_score_model_beats_the_mean(silver):
    rows = models.score_training_rows(silver)
    train, held = models.holdout_split(rows, ["title"])
    model = models.fit_score_model(train)
    mean = train.agg(F.avg("_label")).first()[0]
    r = model.transform(held).agg(F.avg(F.abs(F.col("_prediction") - F.col("_label"))).alias("m"),
                                  F.avg(F.abs(F.lit(mean) - F.col("_label"))).alias("b")).first()
    assert r["m"] <= 0.95 * r["b"]
    out = models.critic_score_imputation(silver)
    assert out.where("predicted_score < 0 OR predicted_score > 10").count() == 0


def test_genre_model_beats_the_majority_class(silver):
    rows = models.genre_training_rows(silver)
    train, held = models.holdout_split(rows, ["title"])
    model = models.fit_genre_model(train)
    top = train.groupBy("genre").count().orderBy(F.desc("count")).first()["genre"]
    r = model.transform(held).agg(F.avg((F.col("predicted_genre") == F.col("genre")).cast("double")).alias("acc"),
                                  F.avg((F.col("genre") == F.lit(top)).cast("double")).alias("base")).first()
    assert r["acc"] >= r["base"] + 0.10


def _attributes(spark, publishers):
    rows = [(f"t{i}", "PC", "PC", "Action", f"p{i % publishers}", 2000 + i % 20, float(i % 7), float(i % 9)) for i in range(400)]
    return spark.createDataFrame(rows, "title string, platform_code string, platform_family string, genre string, "
                                       "publisher_group string, release_year int, total_sales double, critic_score double")


def test_score_model_does_not_widen_with_the_publishers(spark):
    few, many = (models.fit_score_model(models.score_training_rows(_attributes(spark, n))) for n in (3, 200))
    assert few.forest.stages[-1].numFeatures == many.forest.stages[-1].numFeatures


def test_sales_model_does_not_widen_with_the_publishers(spark):
    few, many = (models.fit_sales_model(models.sales_training_rows(_attributes(spark, n))) for n in (3, 200))
    assert few.forest.stages[-1].numFeatures == many.forest.stages[-1].numFeatures


def test_rows_with_equal_features_are_learned_as_one_weighted_row(spark):
    rows = spark.createDataFrame([(1.0, 2000.0, 3.0), (1.0, 2000.0, 5.0), (2.0, 2000.0, 7.0)] * 50, "a double, b double, y double")
    merged = models.merge_alike(rows, ["a", "b"], "y").collect()
    assert sorted(tuple(r) for r in merged) == [(1.0, 2000.0, 4.0, 100.0), (2.0, 2000.0, 7.0, 50.0)]
