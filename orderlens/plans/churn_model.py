"""The churn model: split, weights, training, scoring, persistence, evaluation.

The model is a Spark ML ``PipelineModel``: a SQL stage that names a
missing category or state ``unknown``, the category and seller-state
indexers (fitted once on all feature rows, alphabetical codes, unseen values
kept), a SQL stage that turns the feature columns into the eight ordered
numeric features, a vector assembler and a random forest.  Saving the
pipeline saves the encoders with the forest, so a reloaded model scores
exactly as the original.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from orderlens.operators.sampling import class_weights, stratified_split
from orderlens.plans.base import sorted_small
from orderlens.session import cut_lineage
from orderlens.plans.churn_features import FEATURE_COLUMNS, FEATURE_KEY

NUM_TREES = 100
MAX_DEPTH = 6
SEED = 42
TEST_FRACTION = 0.2
THRESHOLD = 0.5
CLASS_NAMES = ("Returned", "Churned")

SCORE_COLUMNS = (
    "unique_customer_id",
    "total_price",
    "total_freight",
    "delivery_days",
    "days_early_or_late",
    "review_score",
    "item_count",
    "category",
    "seller_state",
    "churned",
)


def split_features(features: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Feature rows with ``split`` = train/test, stratified by ``churned``."""
    return stratified_split(features, "churned", list(FEATURE_KEY), test_fraction, seed)


# Encoder keys: a missing category or state is encoded as the text "unknown".
_ENCODER_KEYS_SQL = (
    "SELECT *, coalesce(category, 'unknown') AS category_key, "
    "coalesce(seller_state, 'unknown') AS seller_state_key FROM __THIS__"
)


def _assemble_sql() -> str:
    # Indexer outputs carry nominal metadata, which would make the forest
    # treat codes as categories (and fail above maxBins); adding 0 drops the
    # metadata so codes act as ordered numbers.  A basket whose freight is
    # entirely unknown counts as zero freight, like a missing delivery gap.
    return (
        "SELECT *, "
        "CAST(total_price AS DOUBLE) AS f_total_price, "
        "CAST(coalesce(total_freight, 0) AS DOUBLE) AS f_total_freight, "
        "CAST(item_count AS DOUBLE) AS f_item_count, "
        "CAST(delivery_days AS DOUBLE) AS f_delivery_days, "
        "CAST(coalesce(days_early_or_late, 0) AS DOUBLE) AS f_days_early_or_late, "
        "CAST(review_score AS DOUBLE) AS f_review_score, "
        "category_idx + 0.0 AS f_category_encoded, "
        "seller_state_idx + 0.0 AS f_seller_state_encoded "
        "FROM __THIS__"
    )


def churn_pipeline(
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED, weight_col: str | None = "weight"
) -> tuple[Pipeline, Pipeline]:
    """(encoder pipeline, forest pipeline) as unfitted stages."""
    encoders = Pipeline(
        stages=[
            SQLTransformer(statement=_ENCODER_KEYS_SQL),
            StringIndexer(
                inputCols=["category_key", "seller_state_key"],
                outputCols=["category_idx", "seller_state_idx"],
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        ]
    )
    forest_args = dict(
        featuresCol="feature_vector",
        labelCol="churned",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="sqrt",
        # Room for more node statistics per pass: fewer passes over the data.
        maxMemoryInMB=1024,
    )
    if weight_col:
        forest_args["weightCol"] = weight_col
    model = Pipeline(
        stages=[
            SQLTransformer(statement=_assemble_sql()),
            VectorAssembler(
                inputCols=[f"f_{c}" for c in FEATURE_COLUMNS], outputCol="feature_vector"
            ),
            RandomForestClassifier(**forest_args),
        ]
    )
    return encoders, model


@dataclass
class TrainedChurnModel:
    """The fitted pipeline with the data it was trained and tested on."""

    model: PipelineModel
    split: DataFrame
    train_rows: int

    @property
    def forest(self):
        return self.model.stages[-1]


def train_churn_model(
    features: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> TrainedChurnModel:
    """Fit encoders on all feature rows, then the forest on the training rows.

    Training rows carry balanced class weights, joined from a table of one
    row per class.  The encoded training rows are checkpointed before the
    fit: the forest reads them once per tree level, and each read would
    otherwise recompute the split.
    """
    split = split_features(features, seed)
    encoders_spec, forest_spec = churn_pipeline(num_trees, max_depth, seed)
    encoders = encoders_spec.fit(split)
    train = split.where(F.col("split") == "train")
    weights = class_weights(train, "churned").select("churned", "weight")
    weighted = cut_lineage(encoders.transform(train.join(F.broadcast(weights), "churned")))
    forest = forest_spec.fit(weighted)
    model = PipelineModel(stages=list(encoders.stages) + list(forest.stages))
    return TrainedChurnModel(model=model, split=split, train_rows=train.count())


def backtest_churn_model(features: DataFrame, returns: DataFrame, end: DataFrame, horizon: int = 90) -> DataFrame:
    """Scores of recent first orders by a model that saw older ones only.

    ``returns`` has unique_customer_id and returned, the date of the second order;
    ``end`` is one row with the last date of the data.  Here a person churned if
    they did not return within ``horizon`` days.  The model learns from orders whose
    horizon ended before the scored ones began, and every scored order's horizon
    has ended too, so all labels are known for certain.  Encoders and class
    weights come from the training rows alone; values they have not seen get a
    code of their own.  If all training rows fall in one class, that class is
    certain; without training rows the probability is null.
    """
    back = F.lit(-horizon)
    within = F.datediff("returned", "purchase_date") <= horizon
    labelled = cut_lineage(
        features.drop("churned")
        .join(returns.select("unique_customer_id", "returned"), "unique_customer_id", "left")
        .withColumn("churned", F.when(within, 0).otherwise(1))
        .withColumn("_known", F.date_add(end.scalar(), back))
    )
    cut_off = F.date_add("_known", back)
    train = labelled.where(F.col("purchase_date") <= F.date_add(cut_off, back))
    recent = labelled.where((F.col("purchase_date") > cut_off) & (F.col("purchase_date") <= F.col("_known")))
    columns = (*FEATURE_KEY, "purchase_date", "churned", "churn_probability")
    weights = class_weights(train, "churned").select("churned", "weight")
    classes = [row["churned"] for row in weights.collect()]  # one row per class
    if len(classes) < 2:
        certain = float(classes[0]) if classes else None
        return recent.withColumn("churn_probability", F.lit(certain).cast("double")).select(*columns)
    encoders_spec, forest_spec = churn_pipeline()
    encoders = encoders_spec.fit(train)
    forest = forest_spec.fit(cut_lineage(encoders.transform(train.join(F.broadcast(weights), "churned"))))
    return score(PipelineModel(stages=encoders.stages + forest.stages), recent).select(*columns)


def training_summary(spark: SparkSession, trained: TrainedChurnModel) -> DataFrame:
    forest = trained.forest
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.getOrDefault("maxDepth"), forest.numFeatures, trained.train_rows)],
        "num_trees int, max_depth int, feature_count int, train_rows bigint",
    )


def score(model: PipelineModel, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows with ``churn_probability`` (class 1) and ``churn_prediction``."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.withColumn("churn_probability", p).withColumn(
        "churn_prediction", (F.col("churn_probability") > threshold).cast("int")
    )


def churn_scores(trained: TrainedChurnModel) -> DataFrame:
    """Probability and prediction for every feature row, training and test alike."""
    return score(trained.model, trained.split).select(
        *SCORE_COLUMNS, "churn_probability", "churn_prediction"
    )


def test_scores(trained: TrainedChurnModel) -> DataFrame:
    """Scored test rows: ``churned`` and ``churn_probability``."""
    return score(trained.model, trained.split.where(F.col("split") == "test")).select(
        "churned", "churn_probability", "churn_prediction"
    )


def calibrated_scores(trained: TrainedChurnModel) -> DataFrame:
    """Scores with the share of churners that they really stand for, learned from the test rows.

    Balanced class weights make the forest's probabilities too low or too high,
    though their order is right.  Isotonic regression replaces them by the rising
    steps that fit the test rows best; scores between two test scores are
    interpolated.  The test rows are first reduced to one row per distinct score.
    ``calibrated_probability`` is null when there are no test rows.
    """
    scores = cut_lineage(
        score(trained.model, trained.split).select(*FEATURE_KEY, "split", "churned", "churn_probability")
    )
    points = cut_lineage(
        scores.where("split = 'test'")
        .groupBy("churn_probability")
        .agg(F.avg("churned").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    if points.isEmpty():
        return scores.withColumn("calibrated_probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(
        featuresCol="churn_probability", labelCol="label", weightCol="weight", predictionCol="calibrated_probability"
    ).fit(points)
    return curve.transform(scores)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the pipeline (encoders and forest together), replacing any earlier copy."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importance(spark: SparkSession, trained: TrainedChurnModel) -> DataFrame:
    """Mean impurity decrease share of each of the eight features, largest first."""
    imp = trained.forest.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(FEATURE_COLUMNS, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), "feature"
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts by (actual, predicted) class, all four cells present."""
    counts = scored.groupBy(
        F.col("churned").cast("int").alias("actual"),
        F.col("churn_prediction").cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("row_count"))
    cells = scored.sparkSession.createDataFrame(
        [(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int"
    )
    return (
        cells.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
        .transform(lambda df: sorted_small(df, "actual", "predicted"))
    )


def _safe_div(a, b):
    return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class; accuracy; macro and weighted means."""
    t = scored.agg(
        F.count(F.when((F.col("churned") == 1) & (F.col("churn_prediction") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("churned") == 0) & (F.col("churn_prediction") == 1), 1)).alias("fp"),
        F.count(F.when((F.col("churned") == 1) & (F.col("churn_prediction") == 0), 1)).alias("fn"),
        F.count(F.when((F.col("churned") == 0) & (F.col("churn_prediction") == 0), 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    # Class 1 ("Churned") and class 0 ("Returned", whose positives are the 0s).
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _safe_div(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )

    def wavg(a, b):
        return _safe_div(a * s0 + b * s1, n)

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return t.select(F.explode(rows).alias("r")).select("r.*")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    Computed from per-score class counts: for every distinct probability,
    positives at that score win against all negatives scored lower and tie
    with negatives at the same score.  The distinct scores are ranked with a
    range-partitioned sort, not a single-partition window.
    """
    spark = scored.sparkSession
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("churned") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("churned") == 0, 1)).alias("neg"),
    ).first()
    n, pos, neg = counts["n"], counts["pos"], counts["neg"]
    if pos == 0 or neg == 0:
        return spark.createDataFrame([(None, n)], "auc double, test_rows bigint")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="churned", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(scored.select(F.col("churn_probability").cast("double"), F.col("churned").cast("double")))
    return spark.createDataFrame(
        [(float(auc), n)], StructType([StructField("auc", DoubleType()), StructField("test_rows", LongType())])
    )


def churn_risk_by_category(scores: DataFrame) -> DataFrame:
    """Mean predicted churn probability per first-order category, highest first."""
    return (
        scores.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("feature_rows"),
            F.avg("churn_probability").alias("avg_churn_probability"),
        )
        .transform(lambda df: sorted_small(df, F.desc("avg_churn_probability"), "category"))
    )


def high_risk_customers(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` people with the highest churn probability, ranked 1..n.

    A top-n report: per-person maxima, then Spark's ordered take of ``n``
    rows (``TakeOrderedAndProject``); the window that numbers them runs over
    those ``n`` rows only.
    """
    per_person = scores.groupBy("unique_customer_id").agg(
        F.max("churn_probability").alias("max_churn_probability")
    )
    top = per_person.orderBy(F.desc("max_churn_probability"), "unique_customer_id").limit(n)
    w = Window.orderBy(F.desc("max_churn_probability"), "unique_customer_id")
    return top.select(
        "unique_customer_id",
        "max_churn_probability",
        F.row_number().over(w).cast("int").alias("risk_rank"),
    )
