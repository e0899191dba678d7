"""Sequences of features that many sessions share, with any other steps in between.

Sessions with the same features in the same order are counted once, with a weight, so that the search works on
the different journeys instead of all sessions. It grows patterns by one name at a time. Of every journey that
contains a pattern it only keeps where the pattern's earliest occurrence ends; what can follow is found from the
steps behind that place. Names and patterns below the threshold are dropped at once, because no longer pattern
with them can reach it.

A session of very many steps, such as one that was never closed, is never gathered in one row. Its steps stay
rows of their own, dealt over PARTS parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagescope.operators.sequences import HOT_ROWS, hot_groups
from usagescope.sources.storage import checkpoint_root

PARTS = 64


def _journeys(steps: DataFrame, hot_rows: int) -> tuple[DataFrame, int]:
    """One row per step of each different journey (session, weight, parts, part, at, name), and the number of sessions."""
    rows = steps.where("login_id is not null").select("login_id", "step_id", "feature_name")
    # At most rows / hot_rows sessions are that long.
    long_ids = [r.login_id for r in hot_groups(rows, ["login_id"], hot_rows).collect()]
    is_long = F.col("login_id").isin(long_ids) if long_ids else F.lit(False)
    # Repeated deliveries of a step are full copies.
    told = F.array_sort(F.collect_set(F.struct("step_id", "feature_name")))
    names = F.filter(F.transform(told, lambda s: s["feature_name"]), lambda n: n.isNotNull())
    whole = rows.where(~is_long).groupBy("login_id").agg(names.alias("names"))
    journeys = whole.groupBy("names").agg(F.min("login_id").alias("session"), F.count(F.lit(1)).alias("weight")).checkpoint()
    sessions = (journeys.agg(F.sum("weight")).first()[0] or 0) + len(long_ids)
    found = journeys.select("session", "weight", F.lit(1).alias("parts"), F.lit(0).alias("part"), F.posexplode("names").alias("at", "name"))
    if long_ids:
        part = F.pmod("step_id", F.lit(PARTS)).cast("int")
        found = found.unionByName(
            rows.where(is_long & F.col("feature_name").isNotNull()).distinct().select(
                F.col("login_id").alias("session"), F.lit(1).alias("weight"), F.lit(PARTS).alias("parts"), part.alias("part"), F.col("step_id").alias("at"), F.col("feature_name").alias("name")
            )
        )
    return found, sessions


def frequent_session_patterns(steps: DataFrame, min_percent: float = 1.0, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Lists of two or more features that at least `min_percent` of all sessions open in this order.

    `sessions` counts the sessions that contain the pattern, each once. Sessions are counted whether or not their
    steps have names; names count as stored.
    """
    checkpoint_root(steps.sparkSession)
    rows, sessions = _journeys(steps, hot_rows)

    def supported(found: DataFrame, by: str) -> DataFrame:
        enough: Column = F.col("sessions") * 100 >= F.lit(float(min_percent) * sessions)
        return found.groupBy(by).agg(F.sum("weight").cast("long").alias("sessions")).where(enough)

    names = supported(rows.select("session", "weight", "name").distinct(), "name")
    rows = rows.join(names.select("name"), "name").checkpoint()
    journey = ["session", "weight", "parts"]
    ends = rows.groupBy(*journey, F.array("name").alias("pattern")).agg(F.min("at").alias("end"))
    levels = []
    while True:
        parts = ends.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        behind = parts.join(rows.select("session", "part", "at", "name"), ["session", "part"]).where("at > end")
        longer = behind.groupBy(*journey, "pattern", "name").agg(F.min("at").alias("end"))
        longer = longer.select(*journey, F.concat("pattern", F.array("name")).alias("pattern"), "end").checkpoint()
        frequent = supported(longer, "pattern").checkpoint()
        levels.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        ends = longer.join(frequent.select("pattern"), "pattern")
