"""Past values of customer attributes with the days on which they held, merged from dated deliveries.

A delivery is a full customers table that was true from some day on. The history keeps, for each customer, only
the days on which a value changed. A delivery that comes late is fitted in between: it can change what held from
its own day on, but not what the next delivery said. So only the entries of these two days are ever made anew,
and a delivery that comes again finds nothing to change.

Each merge stores the changes as a new version `<root>/changes/batch=<n>`. The days of all deliveries are stored
first, under `<root>/days`, so a version that is whole has both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagescope.sources.incremental import complete_batches

#: Attributes whose past is kept.
TRACKED = ("province", "account_type")


def merge_delivery(customers: DataFrame, true_from: str, root: str, tracked: tuple[str, ...] = TRACKED) -> None:
    """Merge the table `customers`, true from the day `true_from` on, into the history stored under `root`.

    A customer who is missing from a delivery is unknown from its day until the next one. Of several rows for a
    customer the smallest values count; rows without a customer_id are left out. Run one merge at a time.
    """
    spark, day = customers.sparkSession, dt.date.fromisoformat(true_from)
    state = F.struct(*tracked)
    told = customers.where("customer_id is not null").groupBy("customer_id").agg(F.min(state).alias("told"))
    versions = complete_batches(spark, f"{root}/changes")
    days, following = {day}, None
    if versions:
        changes = spark.read.parquet(f"{root}/changes/batch={versions[-1]}")
        days |= {r["day"] for r in spark.read.parquet(f"{root}/days/batch={versions[-1]}").collect()}
        following = min((d for d in days if d > day), default=None)
    else:
        changes = told.select("customer_id", F.lit(day).alias("day"), F.col("told").alias("state")).limit(0)

    def in_force(until: F.Column) -> F.Column:
        return F.max_by(F.when(until, F.col("state")), F.when(until, F.col("day")))

    held = changes.groupBy("customer_id").agg(
        in_force(F.col("day") < F.lit(day)).alias("before"), in_force(F.col("day") <= F.lit(following).cast("date")).alias("after")
    )
    entries = [F.when(~F.col("told").eqNullSafe(F.col("before")), F.struct(F.lit(day).alias("day"), F.col("told").alias("state")))]
    if following:
        entries.append(F.when(~F.col("after").eqNullSafe(F.col("told")), F.struct(F.lit(following).alias("day"), F.col("after").alias("state"))))
    made = held.join(told, "customer_id", "full").select("customer_id", F.inline(F.array_compact(F.array(*entries))))
    kept = changes.where(~F.col("day").isin([d for d in (day, following) if d]))
    version = versions[-1] + 1 if versions else 0
    spark.createDataFrame([(d,) for d in sorted(days)], "day date").coalesce(1).write.mode("overwrite").parquet(f"{root}/days/batch={version}")
    kept.unionByName(made).write.mode("overwrite").parquet(f"{root}/changes/batch={version}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer and unbroken run of days with the same values; valid_to is null for the run that still holds."""
    changes = spark.read.parquet(f"{root}/changes/batch={complete_batches(spark, f'{root}/changes')[-1]}")
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    runs = changes.withColumn("valid_to", F.date_sub(following, 1)).where("state is not null")
    return runs.select("customer_id", "state.*", F.col("day").alias("valid_from"), "valid_to")
