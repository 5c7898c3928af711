"""Identity: browsers, devices and user ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import is_blank
from ..operators.components import connected_components
from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_table


def persons(pageviews: DataFrame, conversions: DataFrame, devices: DataFrame, folder: str) -> DataFrame:
    """Per identifier: the person it belongs to and how many identifiers that person has.

    Identifiers that stand in one row belong together, and so does everything
    connected through them. ``person_id`` is the person's smallest ``kind:id``.
    Blank and missing ids identify nobody. Rows are reduced to distinct pairs
    before they are linked, so a busy browser counts once per user id, and stored under ``folder``.
    """
    def pairs(df: DataFrame, kind: str, column: str) -> DataFrame:
        user = F.when(~is_blank("user_id"), F.concat(F.lit("user:"), "user_id"))
        return df.select(F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).alias("a"), user.alias("b")).distinct()

    links = materialize(
        pairs(pageviews, "visitor", "visitor_id").unionByName(pairs(conversions, "visitor", "visitor_id"))
        .unionByName(pairs(devices, "device", "device_id")).distinct(),
        f"{folder}/links")
    nodes = (links.select(F.explode(F.array("a", "b")).alias("node")).filter(F.col("node").isNotNull()).distinct())
    members = (nodes.join(connected_components(links), "node", "left")
               .select("node", F.coalesce("root", "node").alias("person_id")))
    sizes = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("identifiers"))
    colon = F.instr("node", ":")
    return members.join(sizes, "person_id").select(
        F.substring("node", F.lit(1), colon - 1).alias("kind"),
        F.substring("node", colon + 1, F.length("node")).alias("id"), "person_id", "identifiers")


def run_person_identity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the person of every identifier."""
    tables = [scan_table(spark, tables_dir, n) for n in ("pageviews", "conversions", "experiment_devices")]
    with new_run(spark, tables_dir, "persons") as folder:
        return materialize(persons(*tables, folder), f"{folder}/persons")
