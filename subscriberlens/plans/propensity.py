"""Paywall propensity: how likely a visit is to end in a B2C order."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_table

SCORE_FROM = "2023-08-04"
BARRIERS = ("trial", "registration", "premium")
LABELS = ("cohort", "traffic_group", "device_type")


def visit_features(pageviews: DataFrame) -> DataFrame:
    """One row per visit: its first day and what is known from its views.

    Replayed copies of a view count once. Labels are compared without case and
    surrounding spaces; the visit takes the greatest of its values.
    """
    def cleaned(column: str):
        return F.lower(F.trim(F.col(column)))

    views = pageviews.dropDuplicates(["event_id"])
    visits = views.groupBy("visit_id").agg(
        F.min("view_day").alias("visit_day"), F.log(F.count(F.lit(1))).alias("views"),
        F.max(F.coalesce(F.trim("user_id") != "", F.lit(False)).cast("double")).alias("logged_in"),
        *[F.coalesce(F.max((cleaned("barrier") == b).cast("double")), F.lit(0.0)).alias(f"saw_{b}") for b in BARRIERS],
        *[F.coalesce(F.nullif(F.max(cleaned(c)), F.lit("")), F.lit("unknown")).alias(c) for c in LABELS])
    return visits.withColumns({f"{b}_views": F.col(f"saw_{b}") * F.col("views") for b in BARRIERS})


def order_probabilities(pageviews: DataFrame, conversions: DataFrame, folder: str, score_from=SCORE_FROM) -> DataFrame:
    """Probability of a B2C order for every visit from ``score_from`` on.

    A logistic regression learns from all earlier visits; orders of scored visits are
    never read into it. Visits are stored under ``folder``, since training passes
    over them several times. Without an earlier visit of each outcome there is
    nothing to tell visits apart, and all get the smoothed share of orders.
    """
    visits = materialize(visit_features(pageviews), f"{folder}/visits")
    day = F.lit(score_from).cast("date")
    ordered = (conversions.filter(F.col("is_b2c")).select(F.col("conversion_visit_id").alias("visit_id")).distinct()
               .withColumn("ordered", F.lit(1.0)))
    earlier = materialize(visits.filter(F.col("visit_day") < day).join(ordered, "visit_id", "left")
                          .fillna(0.0, ["ordered"]), f"{folder}/earlier_visits")
    scored = visits.filter(F.col("visit_day") >= day)

    n, orders = earlier.agg(F.count(F.lit(1)), F.coalesce(F.sum("ordered"), F.lit(0.0))).first()
    if orders in (0, n):
        return scored.select("visit_id", "visit_day", F.lit((orders + 1) / (n + 2)).alias("order_probability"))
    numbers = ["views", "logged_in", *[f"saw_{b}" for b in BARRIERS], *[f"{b}_views" for b in BARRIERS]]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(LABELS), outputCols=[f"{c}_index" for c in LABELS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in LABELS], outputCols=[f"{c}_flags" for c in LABELS]),
        VectorAssembler(inputCols=[*numbers, *[f"{c}_flags" for c in LABELS]], outputCol="features"),
        LogisticRegression(labelCol="ordered", regParam=1e-4, maxIter=50),
    ]).fit(earlier)
    return model.transform(scored).select(
        "visit_id", "visit_day", vector_to_array("probability")[1].alias("order_probability"))


def run_paywall_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the order probability of every visit to score."""
    with new_run(spark, tables_dir, "paywall_propensity") as folder:
        scores = order_probabilities(scan_table(spark, tables_dir, "pageviews"),
                                     scan_table(spark, tables_dir, "conversions"), folder)
        return materialize(scores, f"{folder}/scores")
