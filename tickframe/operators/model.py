"""Direction model: labels, features, repeatable splits, a random forest and its evaluation.

The label of a candle says whether the next candle of the same product closed
strictly higher. Features come from an allow-list (open, high, low, close,
volume), so no target can leak into them. Splits are a deterministic hash of
(seed, product, time), which gives the same rows whatever the partitioning.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.candles import hourly
from tickframe.session import scratch_path, stored

FEATURES = ["open", "high", "low", "close", "volume"]
TARGETS = ["target_next_close", "target_up"]
LABELLED_COLUMNS = ["product_id", "time", *FEATURES, *TARGETS]

FOREST = {"numTrees": 100, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 42}
SPLIT_SEED = 42
TEST_PERCENT = 20


def label_next_move(candles: DataFrame) -> DataFrame:
    """Label each candle with the next row's close and whether it is strictly higher.

    The next row, not the next hour, so labels reach across gaps; both targets
    drop the same rows (any null or NaN), which removes each product's last row.
    """
    w = Window.partitionBy("product_id").orderBy("time")
    labelled = candles.select("product_id", "time", *FEATURES).withColumn(
        "target_next_close", F.lead("close").over(w)
    ).withColumn("target_up", F.when(F.col("target_next_close") > F.col("close"), 1).otherwise(0).cast("int"))
    complete = F.lit(True)
    for c in [*FEATURES, "target_next_close"]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return labelled.where(complete).select(*LABELLED_COLUMNS)


def direction_labels(history: DataFrame) -> DataFrame:
    """Labelled hourly candles of the stored history."""
    return label_next_move(hourly(history))


def feature_table(labelled: DataFrame) -> DataFrame:
    """Features by allow-list and ``label`` = target_up; the regression target never appears."""
    table = labelled.select("product_id", "time", *FEATURES, F.col("target_up").alias("label"))
    assert not set(TARGETS) & set(table.columns), "a target leaked into the feature table"
    return table


def split_hash(seed: int = SPLIT_SEED) -> F.Column:
    """Bucket 0..99 of a row from the MD5 of ``seed|product_id|yyyy-MM-dd HH:mm:ss``."""
    key = F.concat_ws("|", F.lit(str(seed)), F.col("product_id"), F.date_format("time", "yyyy-MM-dd HH:mm:ss"))
    first8 = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(first8, 16, 10).cast("long"), F.lit(100))


def train_test_split(labelled: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Hash split: product_id, time, split (train or test), about ``test_percent``% test."""
    split = F.when(split_hash(seed) < test_percent, F.lit("test")).otherwise(F.lit("train"))
    return labelled.select("product_id", "time", split.alias("split"))


def chronological_split(labelled: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Per product, the latest ceil(fraction * n) rows are test, so training never sees the future."""
    latest_first = Window.partitionBy("product_id").orderBy(F.col("time").desc())
    whole = Window.partitionBy("product_id")
    staged = labelled.select(
        "product_id", "time",
        F.row_number().over(latest_first).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    test = F.col("_rn") <= F.ceil(F.col("_n") * F.lit(test_fraction))
    return staged.select("product_id", "time", F.when(test, "test").otherwise("train").alias("split"))


def with_split(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled rows with their hash split (train or test) as a column."""
    split = F.when(split_hash(seed) < TEST_PERCENT, F.lit("test")).otherwise(F.lit("train"))
    return labelled.withColumn("split", split)


def label_balance(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows and share of up labels per product and split."""
    return (
        with_split(labelled, seed)
        .groupBy("product_id", "split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("target_up").cast("long").alias("up"))
        .withColumn("up_share", F.col("up") / F.col("n_rows"))
    )


class SingleClassError(ValueError):
    """The training rows hold one class only, so no classifier can be fitted."""


def _require_two_classes(train: DataFrame, label: str) -> None:
    classes = train.agg(F.countDistinct(label).alias("k")).first()["k"]
    if classes < 2:
        raise SingleClassError(f"training rows hold {classes} class(es) of {label}; refusing to fit")


class ForestModel(RandomForestClassificationModel):
    """A fitted forest that makes Python objects of its trees only when they are asked for.

    PySpark looks at every attribute of a new model that isn't a plain property. Its own ``trees``
    isn't one, which costs each fit several seconds for a hundred trees.
    """

    @property
    def trees(self) -> list:
        return super().trees


class Forest(RandomForestClassifier):
    """Spark's random forest, fitted to a ``ForestModel``."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def forest_pipeline(label: str = "label", **overrides) -> Pipeline:
    """Assembler plus random forest with the direction model's settings."""
    params = {**FOREST, **overrides}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    forest = Forest(featuresCol="features", labelCol=label, **params)
    return Pipeline(stages=[assembler, forest])


def fit_direction_model(train: DataFrame, label: str = "label", pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit the up-versus-not-up forest, or another ``pipeline``, on feature rows (refuses a single-class set)."""
    leaked = set(TARGETS) & set(c for c in train.columns if c in FEATURES)
    assert not leaked, f"target among the features: {leaked}"
    data = train.select(*FEATURES, F.col(label).cast("double").alias(label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _require_two_classes(data, label)
        # The forest reads its input several times (metadata, split candidates,
        # bagging); the persisted rows spare re-deriving them from the sources.
        return (pipeline or forest_pipeline(label)).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, rows: DataFrame, label: str = "label") -> DataFrame:
    """Probability of class 1 beside the actual direction: product_id, time, actual_direction, prob_up."""
    scored = model.transform(rows)
    return scored.select(
        "product_id", "time",
        F.col(label).cast("int").alias("actual_direction"),
        vector_to_array("probability")[1].alias("prob_up"),
    )


def score_direction(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit on the train rows of the hash split and score its test rows."""
    split = with_split(labelled, seed)
    feats = split.select("product_id", "time", *FEATURES, F.col("target_up").alias("label"), "split")
    train = feats.where(F.col("split") == "train").drop("split")
    test = feats.where(F.col("split") == "test").drop("split")
    model = fit_direction_model(train)
    return score(model, test)


def auc(scored: DataFrame) -> DataFrame:
    """Test size, up rows and ROC AUC (ties count one half; null when a class is absent).

    Spark's evaluator with ``numBins=0`` builds the exact ROC curve from a
    distributed sort of the scores; a tie block becomes a diagonal segment,
    which is the half-credit rule.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.coalesce(F.sum("actual_direction"), F.lit(0)).cast("long").alias("test_up"),
    ).first()
    rows, up = counts["test_rows"], counts["test_up"]
    value = None
    if 0 < up < rows:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="prob_up", labelCol="_label", metricName="areaUnderROC", numBins=0
        )
        value = float(evaluator.evaluate(
            scored.select(F.col("prob_up").cast("double"), F.col("actual_direction").cast("double").alias("_label"))
        ))
    spark = scored.sparkSession
    return spark.createDataFrame([(rows, up, value)], "test_rows BIGINT, test_up BIGINT, auc DOUBLE")


def walk_forward_evaluation(features: DataFrame) -> DataFrame:
    """Month by month: train on all earlier months, score the month, report its AUC.

    One forest per month; the loop runs over calendar months (bounded by the
    covered time), each fit being a distributed job over the rows before it.
    """
    staged = features.withColumn("_month", F.trunc("time", "month")).persist(StorageLevel.MEMORY_AND_DISK)
    months = [r["_month"] for r in staged.select("_month").distinct().orderBy("_month").collect()]
    spark = features.sparkSession
    out = []
    try:
        out = _walk(staged, months)
    finally:
        staged.unpersist()
    return spark.createDataFrame(out, "month DATE, train_rows BIGINT, test_rows BIGINT, test_up BIGINT, auc DOUBLE")


def _walk(staged: DataFrame, months: list) -> list:
    out = []
    for month in months[1:]:
        train = staged.where(F.col("_month") < F.lit(month)).drop("_month")
        test = staged.where(F.col("_month") == F.lit(month)).drop("_month")
        train_rows = train.count()
        try:
            model = fit_direction_model(train)
        except SingleClassError:
            test_rows = test.count()
            test_up = test.agg(F.sum("label")).first()[0] or 0
            out.append((month, train_rows, test_rows, int(test_up), None))
            continue
        r = auc(score(model, test)).first()
        out.append((month, train_rows, r["test_rows"], r["test_up"], r["auc"]))
    return out


def per_product_models(labelled: DataFrame, min_train_rows: int = 50, parallelism: int = 4,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """One forest per product with enough two-class train rows; scores that product's test rows.

    Eligibility is one aggregation; the fits run as concurrent Spark jobs from a
    small thread pool, one per eligible product (at most the product list). Each
    writes its scores as it ends, so neither models nor plans pile up.
    """
    split = with_split(labelled, seed)
    feats = split.select("product_id", "time", *FEATURES, F.col("target_up").alias("label"), "split").persist(
        StorageLevel.MEMORY_AND_DISK)
    eligible = (
        feats.where(F.col("split") == "train")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("k"))
        .where((F.col("n") >= min_train_rows) & (F.col("k") == 2))
    )
    products = sorted(r["product_id"] for r in eligible.select("product_id").collect())
    path = scratch_path(labelled.sparkSession, "product_scores")

    def fit_one(numbered: tuple[int, str]) -> str:
        i, product = numbered
        rows = feats.where(F.col("product_id") == product)
        model = fit_direction_model(rows.where(F.col("split") == "train").drop("split"))
        score(model, rows.where(F.col("split") == "test").drop("split")).write.parquet(f"{path}/{i}")
        return f"{path}/{i}"

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            parts = list(pool.map(fit_one, enumerate(products)))
    finally:
        feats.unpersist()
    schema = "product_id STRING, time TIMESTAMP, actual_direction INT, prob_up DOUBLE"
    spark = labelled.sparkSession
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def predict_next_move(labelled: DataFrame, history: DataFrame) -> DataFrame:
    """Fit on every labelled row; score each product's latest hourly candle."""
    feats = feature_table(labelled)
    model = fit_direction_model(feats)
    h = hourly(history)
    latest = h.groupBy("product_id").agg(F.max("time").alias("time"))
    rows = h.join(latest, ["product_id", "time"]).select("product_id", "time", *FEATURES, F.lit(0).alias("label"))
    scored = model.transform(rows)
    return scored.select("product_id", "time", "close", vector_to_array("probability")[1].alias("prob_up"))


def next_close_regression(labelled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Linear regression of the next close on the current candle, fitted on the train rows."""
    split = with_split(labelled, seed)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="target_next_close", predictionCol="predicted_next_close")
    model = Pipeline(stages=[assembler, reg]).fit(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    return model.transform(test).select(
        "product_id", "time", F.col("target_next_close").alias("actual_next_close"), "predicted_next_close"
    )


def backtest_direction(labelled: DataFrame) -> DataFrame:
    """What holding a product only when the model expects a rise would have returned, and holding it always.

    The forest is fitted on the earlier rows of ``chronological_split`` and judged on the later
    ones. Growth is the running product of 1 + return over a product's rows in time order; a
    return that can't be computed counts as none. Fees and fills are left out.
    """
    rows = stored(labelled.join(chronological_split(labelled), ["product_id", "time"]), "split_labels")
    features = rows.withColumnRenamed("target_up", "label")
    model = fit_direction_model(features.where(F.col("split") == "train").drop(*TARGETS))
    scored = model.transform(features.where(F.col("split") == "test")).select(
        "product_id", "time", F.col("label").alias("actual_direction"),
        (F.try_divide("target_next_close", "close") - 1).alias("next_return"),
        vector_to_array("probability")[1].alias("prob_up"),
    )
    scored = stored(scored, "scored_tests").withColumn("position", F.when(F.col("prob_up") > 0.5, 1).otherwise(0))
    so_far = Window.partitionBy("product_id").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = lambda share: F.product(F.coalesce(1 + share * F.col("next_return"), F.lit(1.0))).over(so_far)
    return scored.withColumn("strategy_growth", growth(F.col("position"))).withColumn("hold_growth", growth(F.lit(1)))


def direction_candidates() -> dict[str, Pipeline]:
    """Models to choose from, the preferred one first: forests of several depths and boosted trees."""
    boosted = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, minInstancesPerNode=5, stepSize=0.1, seed=FOREST["seed"])
    forest = forest_pipeline()
    return {
        "forest_6": forest,
        "forest_3": forest_pipeline(maxDepth=3),
        "forest_10": forest_pipeline(maxDepth=10),
        "boosted": Pipeline(stages=[forest.getStages()[0], boosted]),
    }


CANDIDATE_SCHEMA = "candidate STRING, valid_rows BIGINT, valid_auc DOUBLE, chosen BOOLEAN, test_auc DOUBLE, settings STRING"


def select_direction_model(labelled: DataFrame, candidates: dict[str, Pipeline], parallelism: int = 4) -> tuple[PipelineModel, DataFrame]:
    """The candidate that does best on later data, fitted on all train rows, and a row about each candidate.

    The train rows of ``chronological_split`` are cut into four equally long stretches of time.
    Each candidate is fitted on all stretches before the second, third and fourth, and judged on
    that one; stretches without both classes before them are left out. The mean AUC decides, ties
    go to the earlier candidate. Only the winner is scored on the test rows. Raises
    ``SingleClassError`` where the train rows hold a single class.
    """
    features = feature_table(labelled).join(chronological_split(labelled), ["product_id", "time"])
    train, test = features.where("split = 'train'").drop("split"), features.where("split = 'test'").drop("split")
    micros, every = F.unix_micros("time"), train.agg(F.min(F.unix_micros("time")).alias("first"), F.max(F.unix_micros("time")).alias("last")).first()
    first, span = every["first"] or 0, (every["last"] or 0) - (every["first"] or 0)
    # A row on a cut belongs to the later stretch; the last row of all to the fourth.
    stretch = F.lit(1) + sum((F.lit(4) * (micros - first) >= k * span).cast("int") for k in (1, 2, 3))
    train = stored(train.withColumn("stretch", stretch), "train_rows")
    _require_two_classes(train, "label")

    def judge(fit: tuple[int, str]) -> tuple[str, int, float | None]:
        k, name = fit
        fitted = fit_direction_model(train.where(F.col("stretch") < k), pipeline=candidates[name])
        result = auc(stored(score(fitted, train.where(F.col("stretch") == k)), "validation")).first()
        return name, result["test_rows"], result["auc"]

    able = [k for k in (2, 3, 4) if train.where(F.col("stretch") < k).select("label").distinct().count() == 2]
    with ThreadPoolExecutor(parallelism) as pool:
        judged = list(pool.map(judge, [(k, name) for k in able for name in candidates]))
    rows = {name: sum(n for other, n, _ in judged if other == name) for name in candidates}
    aucs = {name: [found for other, _, found in judged if other == name and found is not None] for name in candidates}
    means = {name: sum(found) / len(found) if found else None for name, found in aucs.items()}
    best = max(candidates, key=lambda name: -1.0 if means[name] is None else means[name])  # the first of equals
    model = fit_direction_model(train, pipeline=candidates[best])
    tested = auc(stored(score(model, test), "test_scores")).first()["auc"]
    about = [(name, rows[name], means[name], name == best, tested if name == best else None, _settings(pipeline)) for name, pipeline in candidates.items()]
    return model, labelled.sparkSession.createDataFrame(about, CANDIDATE_SCHEMA)


def _settings(pipeline: Pipeline) -> str:
    classifier = pipeline.getStages()[-1]
    return json.dumps({"model": type(classifier).__name__, **{p.name: value for p, value in classifier.extractParamMap().items()}}, sort_keys=True)
