"""Model checks: score ranges, a planted signal, single-class refusal, AUC ties, regression."""

import itertools

import pytest
from pyspark.sql import functions as F

from tickframe.operators import model as M
from tickframe.plans import model as P
from tickframe.plans.backfill import history_frame


@pytest.fixture(scope="module")
def labelled(spark, sf_dir):
    return M.direction_labels(history_frame(spark, sf_dir)).persist()


def test_scores_cover_test_rows_with_probabilities(spark, labelled):
    scored = M.score_direction(labelled)
    split = M.train_test_split(labelled)
    assert scored.count() == split.where("split = 'test'").count()
    bounds = scored.agg(F.min("prob_up"), F.max("prob_up")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_planted_signal_is_learned(spark, labelled):
    split = M.with_split(labelled)
    median = split.where("split = 'train'").agg(F.percentile("volume", 0.5)).first()[0]
    planted = split.withColumn("label", (F.col("volume") > median).cast("int"))
    train = planted.where("split = 'train'").select("product_id", "time", *M.FEATURES, "label")
    test = planted.where("split = 'test'").select("product_id", "time", *M.FEATURES, "label")
    auc = M.auc(M.score(M.fit_direction_model(train), test)).first()["auc"]
    assert auc >= 0.9


def test_single_class_training_is_refused(spark, labelled):
    one = M.feature_table(labelled).withColumn("label", F.lit(1))
    with pytest.raises(M.SingleClassError):
        M.fit_direction_model(one)


def test_no_target_among_features(spark, labelled):
    assert not set(M.TARGETS) & set(M.feature_table(labelled).columns)


def test_auc_counts_ties_as_half(spark):
    rows = [(i, a, p) for i, (a, p) in enumerate([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.2)])]
    scored = spark.createDataFrame(rows, "i INT, actual_direction INT, prob_up DOUBLE")
    pos = [p for _, a, p in rows if a == 1]
    neg = [p for _, a, p in rows if a == 0]
    brute = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(pos, neg)) / (
        len(pos) * len(neg))
    got = M.auc(scored).first()
    assert (got["test_rows"], got["test_up"]) == (6, 3)
    assert got["auc"] == pytest.approx(brute)
    one_class = spark.createDataFrame([(1, 1, 0.3)], "i INT, actual_direction INT, prob_up DOUBLE")
    assert M.auc(one_class).first()["auc"] is None


def test_regression_beats_the_mean(spark, labelled):
    pred = M.next_close_regression(labelled).toPandas()
    split = M.with_split(labelled)
    mean = split.where("split = 'train'").agg(F.avg("target_next_close")).first()[0]
    mae = (pred.actual_next_close - pred.predicted_next_close).abs().mean()
    assert pred.predicted_next_close.notna().all()
    assert mae < (pred.actual_next_close - mean).abs().mean()


def test_whole_model_job_writes_its_stages(spark, sf_dir, tmp_path):
    paths = P.direction_model_job(spark, sf_dir, str(tmp_path / "model"))
    predictions = spark.read.parquet(paths["predictions"])
    metrics = spark.read.parquet(paths["metrics"]).first()
    assert metrics["test_rows"] == predictions.count() > 0
    assert spark.read.parquet(paths["labelled"]).count() == M.direction_labels(history_frame(spark, sf_dir)).count()
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(paths["model"]).stages[-1].getNumTrees == 100


def test_the_model_that_does_best_later_is_chosen(spark):
    """Made-up candles: open and close tell the next move, but only to trees that look at both."""
    import datetime as dt
    import random

    draw, rows = random.Random(3), []
    for product in "PQ":
        for h in range(400):
            a, b = draw.random(), draw.random()
            rows.append((product, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), a, 1.0, 1.0, 1.0, b, 1.0, int((a > 0.5) != (b > 0.4))))
    columns = "product_id string, time timestamp, open double, high double, low double, close double, volume double, target_next_close double, target_up int"
    candidates = {"flat": M.forest_pipeline(numTrees=5, maxDepth=0), "deep": M.forest_pipeline(numTrees=20), "same": M.forest_pipeline(numTrees=20)}
    model, about = M.select_direction_model(spark.createDataFrame(rows, columns), candidates)
    flat, deep, same = about.collect()
    assert (flat["chosen"], deep["chosen"], same["chosen"]) == (False, True, False)
    assert flat["valid_auc"] == 0.5 and deep["valid_auc"] == same["valid_auc"] > 0.9 < deep["test_auc"]
    assert flat["test_auc"] is None and flat["valid_rows"] == deep["valid_rows"] == 480
    assert model.stages[-1].getNumTrees == 20


def test_choosing_a_model_refuses_a_single_class(spark, labelled):
    with pytest.raises(M.SingleClassError):
        M.select_direction_model(labelled.withColumn("target_up", F.lit(0)), M.direction_candidates())


def _hours(spark, products=2, hours=120):
    rows = spark.range(products * hours).select(
        F.concat(F.lit("P"), (F.col("id") % products).cast("string")).alias("product_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("time"),
        *[(F.xxhash64("id", F.lit(c)) % 100 + 200).cast("double").alias(c) for c in M.FEATURES],
    )
    return rows.withColumn("target_next_close", F.col("close") + 1).withColumn("target_up", (F.col("close") > 200).cast("int"))


def test_each_product_has_its_own_scores(spark):
    labelled = _hours(spark).unionByName(_hours(spark, 1, 20).withColumn("product_id", F.lit("short")))
    scored = M.per_product_models(labelled)
    want = M.train_test_split(labelled).where("split = 'test' AND product_id <> 'short'").select("product_id", "time")
    assert sorted(map(tuple, scored.select("product_id", "time").collect())) == sorted(map(tuple, want.collect()))
    assert M.per_product_models(labelled.where("product_id = 'short'")).count() == 0


def test_a_fitted_forest_makes_its_trees_only_when_asked(spark):
    forest = M.fit_direction_model(M.feature_table(_hours(spark))).stages[-1]
    assert "trees" not in vars(forest)
    assert len(forest.trees) == M.FOREST["numTrees"]
