"""Which visitors will lose interest: a forecast learned from the log and judged on what followed.

Visitors are described as they were at some time by how often they came, since
when, and how long they have stayed away. The model learns from the log's first
half what such visitors did in the second, and is then applied to how visitors
are at the end, the *cut*. Nothing later than the cut takes part.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.columns import DEFAULT_IDLE_DAYS, DEFAULT_NOW, SECONDS_PER_DAY
from linkstats.session import new_folder, report_measures, written

CUT = DEFAULT_NOW - DEFAULT_IDLE_DAYS * SECONDS_PER_DAY

#: What the model sees, from a visitor's number of accesses ``n`` and days since the first (``known``) and last one (``idle``).
FEATURES = {
    "idle_log": "ln(1 + 24 * idle)",
    "n_log": "ln(1 + n)",
    "both": "ln(1 + 24 * idle) * ln(1 + n)",
    "missed": "least(idle * n / known, 50)",
    "missed_log": "ln(1 + idle * n / known)",
    "known_log": "ln(1 + known)",
}


def _visitors_at(access_log: DataFrame, time: int, until: int) -> DataFrame:
    """Per visitor who came up to ``time``: how they were then, and whether they stayed away from then to ``until``."""
    times = access_log.where("access_time IS NOT NULL").select("by_who", F.greatest("access_time", F.lit(0)).alias("time")).where(F.col("time") <= until)
    before = F.col("time") <= time
    seen = times.groupBy("by_who").agg(
        F.count_if(before).alias("n"), F.min("time").alias("first"), F.max(F.when(before, F.col("time"))).alias("last"), F.max("time").alias("latest")
    )
    day = float(SECONDS_PER_DAY)
    described = seen.where("n > 0").select(
        "by_who",
        "n",
        ((time - F.col("last")) / day).alias("idle"),
        ((time - F.col("first") + 1) / day).alias("known"),
        (F.col("latest") <= time).alias("lost"),
    )
    return described.select("by_who", "idle", "lost", *[F.expr(feature).alias(name) for name, feature in FEATURES.items()])


def ranking_quality(scored: DataFrame, score: str) -> float:
    """How often a random lost visitor has a higher ``score`` than a random remaining one; ties count half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", numBins=0)
    return evaluator.evaluate(scored.withColumn("label", F.col("lost").cast("double")).withColumn(score, F.col(score).cast("double")))


def lost_interest_forecast(access_log: DataFrame, cut: int = CUT, folder: str | None = None) -> DataFrame:
    """Per visitor with an access up to ``cut``: the chance ``score`` that they have ``lost`` interest, and whether they had.

    ``lost`` is true without an access after the cut. Accesses without a time are
    left out and negative times act as 0. Visitors of whom nothing can be
    learned, as the log's first half is empty, get 0.5.

    How well the score ranks lost visitors above the others, and how well the time since their last
    access alone does, is written to ``quality`` in ``folder`` (a new one if none is given) and logged.
    """
    folder = folder or new_folder(access_log.sparkSession, "forecast")
    learned_from = written(_visitors_at(access_log, cut // 2, cut), f"{folder}/learned-from")
    forecast_for = _visitors_at(access_log, cut, 2**63 - 1)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if learned_from.isEmpty():
        scored = forecast_for.withColumn("score", F.lit(0.5))
    else:
        labelled = features.transform(learned_from).select("features", F.col("lost").cast("double").alias("label"))
        model = LogisticRegression(regParam=1e-4, probabilityCol="chances").fit(labelled)
        scored = model.transform(features.transform(forecast_for)).withColumn("score", vector_to_array("chances")[1])
    scored = written(scored.select("by_who", "score", "lost", "idle"), f"{folder}/forecast")
    quality = (ranking_quality(scored, "score"), ranking_quality(scored, "idle")) if not scored.isEmpty() else (None, None)
    report_measures(access_log.sparkSession.createDataFrame([quality], "score DOUBLE, idle_time DOUBLE"), f"{folder}/quality")
    return scored.select("by_who", "score", "lost")
