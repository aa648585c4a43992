"""Models over staged web sessions: behaviour segments and purchase intent.

Both use Spark ML pipelines, so feature preparation, training (iterative
tree-aggregated passes over the partitions) and scoring all run on the
executors; nothing is collected to the driver but the model coefficients.

Numeric features are the page counts and durations (durations on a log
scale, since they are heavy-tailed), the bounce, exit and page-value rates
and the special-day closeness; blank values become 0 with a missing flag.
Segments use the browsing measures; which ones the purchase model uses is
decided within its training sessions.  The purchase label, ``Revenue``, is never a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

COUNTS = ("Administrative", "Informational", "ProductRelated")
DURATIONS = ("Administrative_Duration", "Informational_Duration", "ProductRelated_Duration")
RATES = ("BounceRates", "ExitRates", "PageValues", "SpecialDay")
PROFILED = COUNTS + DURATIONS + ("BounceRates", "ExitRates")
# Segments are fitted so many times from different starts, and the closest fit counts.
FITS = 4
BEHAVIOUR = COUNTS + DURATIONS + ("BounceRates", "ExitRates", "PageValues")


def numeric_features(sessions: DataFrame) -> DataFrame:
    """Add ``f_*`` numeric columns: nulls as 0 with a missing flag, durations as log1p."""
    cols = []
    for c in COUNTS + RATES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
    value = F.coalesce(F.col("PageValues").cast("double"), F.lit(0.0))
    cols.append(F.log1p(F.greatest(value, F.lit(0.0))).alias("f_log_PageValues"))
    cols.append((value > 0).cast("double").alias("f_has_PageValues"))
    for c in DURATIONS:
        v = F.col(c).cast("double")
        cols.append(F.log1p(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0))).alias(f"f_{c}"))
        cols.append(v.isNull().cast("double").alias(f"f_{c}_missing"))
    return sessions.select("*", *cols)


def purchase_label(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("label", (F.col("Revenue") == "TRUE").cast("double"))


# What the purchase model may look at: how much the visited pages are worth and how
# sessions end, or also how many pages of each kind were seen and for how long.
ENDINGS = ("f_log_PageValues", "f_has_PageValues", "f_PageValues", "f_ExitRates", "f_BounceRates")
PURCHASE_FEATURES = (ENDINGS, ENDINGS + tuple(f"f_{c}" for c in COUNTS + DURATIONS + ("SpecialDay",)))
PURCHASE_PENALTIES = (0.001, 0.1)
FOLDS = 3


def fit_purchase_model(train: DataFrame, max_iter: int = 200) -> CrossValidatorModel:
    """Logistic regression on standardized features, which are chosen within the given sessions.

    Each choice of features and penalty is judged by the sessions of one fold after
    learning from the others; the best is then fitted to all.  Folds follow from
    the session ids and training starts from zero weights, so the same input gives
    the same scores.
    """
    fold = F.pmod(F.xxhash64("event_id"), F.lit(FOLDS)).cast("int")
    prepared = numeric_features(purchase_label(train)).withColumn("fold", fold)
    assembler = VectorAssembler(outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter)
    choices = ParamGridBuilder().addGrid(assembler.inputCols, list(map(list, PURCHASE_FEATURES))).addGrid(lr.regParam, PURCHASE_PENALTIES).build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return CrossValidator(estimator=Pipeline(stages=[assembler, scaler, lr]), estimatorParamMaps=choices, evaluator=evaluator, numFolds=FOLDS, foldCol="fold", parallelism=4).fit(prepared)


def score_purchase(model, sessions: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus p_purchase, the predicted purchase probability."""
    scored = model.transform(numeric_features(sessions))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p_purchase"))


def segment_sessions(sessions: DataFrame, k: int = 5, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """Assign every session to one of ``k`` behaviour segments (k-means on scaled features)."""
    prepared = numeric_features(sessions)
    names = [f"f_{c}" for c in BEHAVIOUR]
    assembler = VectorAssembler(inputCols=names, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    model = Pipeline(stages=[assembler, scaler, km]).fit(prepared)
    out = model.transform(prepared)
    return out.select(*(keep or []), F.col("segment").cast("int").alias("segment"))


def segment_profiles(sessions: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Segments of sessions with similar page counts, durations and rates, each by its size and means.

    Segments are numbered from 1 by falling size.  Sessions are compared by their
    measures over each one's standard deviation, missing ones as the mean; a measure
    that never varies is left out.  A session is in the segment whose means are
    nearest.  Rows are laid out by id before fitting, so that the same sessions give
    the same segments.  Fewer different sessions than segments give fewer segments.
    """
    value = lambda c: F.col(c).cast("double")
    spread = sessions.agg(*[F.struct(F.avg(value(c)).alias("mean"), F.stddev_pop(value(c)).alias("std")).alias(c) for c in PROFILED]).first()
    varying = [c for c in PROFILED if spread[c].std]
    scaled = [F.coalesce((value(c) - spread[c].mean) / spread[c].std, F.lit(0.0)).alias(f"z_{c}") for c in varying]
    rows = sessions.select("event_id", F.coalesce(F.col("Revenue") == "TRUE", F.lit(False)).cast("double").alias("bought"), *[value(c).alias(c) for c in PROFILED], *scaled)
    if varying:
        checkpoint_root(sessions.sparkSession)
        partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid = VectorAssembler(inputCols=[f"z_{c}" for c in varying], outputCol="features").transform(rows)
        laid = laid.repartition(partitions, "event_id").sortWithinPartitions("event_id").checkpoint()
        fits = [KMeans(k=segments, seed=seed + i, maxIter=100, tol=1e-6, predictionCol="group").fit(laid) for i in range(FITS)]
        rows = min(fits, key=lambda fit: fit.summary.trainingCost).transform(laid)
    else:
        rows = rows.withColumn("group", F.lit(0))
    means = [F.avg(c).alias(f"mean_{c}") for c in PROFILED]
    profiles = rows.groupBy("group").agg(F.count(F.lit(1)).alias("sessions"), F.avg("bought").alias("purchase_share"), *means)
    order = Window.orderBy(F.desc("sessions"), *[f"mean_{c}" for c in PROFILED])  # a row for each segment
    return profiles.select(F.row_number().over(order).alias("segment"), *profiles.columns[1:])
