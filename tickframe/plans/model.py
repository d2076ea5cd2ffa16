"""Model jobs: labels, features, splits, profiles, the direction forest and its evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import model as M
from tickframe.operators import trades as TR
from tickframe.operators.profile import describe
from tickframe.plans.backfill import BACKFILL_CHAIN, history_frame
from tickframe.session import scratch_path
from tickframe.sources.table_sets import published
from tickframe.sources.tables import read_table


def label_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles from trades, each labelled with whether the next one closed higher."""
    return M.label_next_move(TR.trade_candles(read_table(spark, data_dir, "trades"), 3600))


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly candles labelled with the next close and the up flag, written as a table."""
    labelled = M.direction_labels(history_frame(spark, data_dir))
    return published(labelled, scratch_path(spark, "direction_labels"), "labels")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed features and the direction label, no target among them."""
    return M.feature_table(direction_labels(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash split of the labelled candles into train and test."""
    return M.train_test_split(direction_labels(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the latest fifth of labelled candles as test."""
    return M.chronological_split(direction_labels(spark, data_dir))


def describe_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of features and targets per product."""
    labelled = direction_labels(spark, data_dir)
    return describe(labelled, ["product_id"], [*M.FEATURES, *M.TARGETS])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and up share per product and split."""
    return M.label_balance(direction_labels(spark, data_dir))


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test candles scored by the forest fitted on the train split."""
    return M.score_direction(direction_labels(spark, data_dir))


def direction_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test size, up rows and ROC AUC of the direction model."""
    return M.auc(score_direction(spark, data_dir))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retrain-and-test evaluation on earlier months only."""
    return M.walk_forward_evaluation(feature_table(spark, data_dir))


def per_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest per product with enough two-class train rows, scored on its test rows."""
    return M.per_product_models(direction_labels(spark, data_dir))


def predict_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each product's latest hourly candle is followed by a higher close."""
    history = history_frame(spark, data_dir)
    return M.predict_next_move(M.direction_labels(history), history)


def next_close_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear prediction of the next hourly close for the test rows."""
    return M.next_close_regression(direction_labels(spark, data_dir))


def backtest_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What acting on the direction model would have returned on the latest fifth of the candles."""
    return M.backtest_direction(direction_labels(spark, data_dir))


def select_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among direction models on later data and test the winner once; the model and all settings are written."""
    path = scratch_path(spark, "selected_model")
    model, about = M.select_direction_model(direction_labels(spark, data_dir), M.direction_candidates())
    model.write().save(f"{path}/model")
    return published(about, f"{path}/candidates", "candidates").drop("settings")


def fit_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the train rows and describe it: one row per tree with its weight and size."""
    labelled = direction_labels(spark, data_dir)
    split = M.with_split(labelled)
    train = split.where(F.col("split") == "train").select(
        "product_id", "time", *M.FEATURES, F.col("target_up").alias("label")
    )
    forest = M.fit_direction_model(train).stages[-1]
    rows = [
        (i, float(w), t.depth, t.numNodes)
        for i, (w, t) in enumerate(zip(forest.treeWeights, forest.trees))
    ]
    return spark.createDataFrame(rows, "tree INT, weight DOUBLE, depth INT, nodes INT")


# Reference SQL (DuckDB dialect), built on the backfill chain's ``hist`` step.
_LABELLED = BACKFILL_CHAIN + """
, h AS (SELECT * FROM hist WHERE granularity = 3600),
l0 AS (SELECT product_id, "time", "open", high, low, "close", volume,
              lead("close") OVER (PARTITION BY product_id ORDER BY "time") AS target_next_close FROM h),
lab AS (SELECT *, (target_next_close > "close")::INT AS target_up FROM l0
        WHERE target_next_close IS NOT NULL AND NOT isnan(target_next_close))
"""

DIRECTION_LABELS_SQL = _LABELLED + "SELECT * FROM lab"

FEATURE_TABLE_SQL = _LABELLED + """
SELECT product_id, "time", "open", high, low, "close", volume, target_up AS label FROM lab
"""

_SPLIT = """
, sp AS (SELECT *, CASE WHEN ('0x' || substr(md5('42|' || product_id || '|' || strftime("time", '%Y-%m-%d %H:%M:%S')), 1, 8))::BIGINT % 100 < 20
                        THEN 'test' ELSE 'train' END AS split FROM lab)
"""

TRAIN_TEST_SPLIT_SQL = _LABELLED + _SPLIT + 'SELECT product_id, "time", split FROM sp'

CHRONOLOGICAL_SPLIT_SQL = _LABELLED + """
SELECT product_id, "time",
       CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY "time" DESC)
                 <= ceil(0.2 * count(*) OVER (PARTITION BY product_id)) THEN 'test' ELSE 'train' END AS split
FROM lab
"""

LABEL_BALANCE_SQL = _LABELLED + _SPLIT + """
SELECT product_id, split, count(*) AS n_rows, sum(target_up)::BIGINT AS up, sum(target_up) / count(*) AS up_share
FROM sp GROUP BY 1, 2
"""

DESCRIBE_LABELLED_SQL = _LABELLED + """
, u AS (UNPIVOT (SELECT product_id, "open", high, low, "close", volume, target_next_close,
                        target_up::DOUBLE AS target_up FROM lab)
        ON "open", high, low, "close", volume, target_next_close, target_up INTO NAME measure VALUE value)
SELECT product_id, measure, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM u GROUP BY 1, 2
"""

LABEL_CANDLES_SQL = """
WITH t AS (SELECT DISTINCT trade_id, product_id, timezone('UTC', ts) AS ts, price, size FROM trades),
c AS (SELECT product_id, date_trunc('hour', ts) AS "time", first(price ORDER BY ts, trade_id) AS "open",
             max(price) AS high, min(price) AS low, last(price ORDER BY ts, trade_id) AS "close", sum(size) AS volume
      FROM t WHERE price > 0 AND NOT isnan(price) GROUP BY 1, 2),
l AS (SELECT *, lead("close") OVER (PARTITION BY product_id ORDER BY "time") AS target_next_close FROM c)
SELECT *, (target_next_close > "close")::INT AS target_up FROM l WHERE target_next_close IS NOT NULL
"""


def direction_model_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The whole model job, writing every stage under ``out_dir``.

    Stores the candle history, writes the labelled table, splits it by hash,
    refuses a single-class training set, fits and saves the forest, writes the
    test predictions and a one-row metrics table (rows, class balance, AUC).
    Returns the paths written.
    """
    from tickframe.plans.backfill import backfill as backfill_stages
    from tickframe.plans.backfill import candle_history_job, read_history

    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("history", "labelled", "model", "predictions", "metrics")}
    candle_history_job(backfill_stages(spark, data_dir), paths["history"])
    history = read_history(spark, paths["history"])
    M.direction_labels(history).write.mode("overwrite").parquet(paths["labelled"])
    labelled = spark.read.parquet(paths["labelled"])
    split = M.with_split(labelled)
    feats = M.feature_table(split).join(split.select("product_id", "time", "split"), ["product_id", "time"])
    assert not set(M.TARGETS) & set(M.FEATURES), "a target is listed among the features"
    train = feats.where(F.col("split") == "train").drop("split")
    test = feats.where(F.col("split") == "test").drop("split")
    model = M.fit_direction_model(train)
    model.write().overwrite().save(paths["model"])
    M.score(model, test).write.mode("overwrite").parquet(paths["predictions"])
    predictions = spark.read.parquet(paths["predictions"])
    metrics = M.auc(predictions).crossJoin(
        train.agg(F.count(F.lit(1)).alias("train_rows"), F.sum("label").cast("long").alias("train_up"))
    )
    metrics.write.mode("overwrite").parquet(paths["metrics"])
    return paths


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole model job into a fresh folder and return its test predictions."""
    paths = direction_model_job(spark, data_dir, scratch_path(spark, "direction_model"))
    return spark.read.parquet(paths["predictions"])
