"""One stored activity row per customer and day, kept current while events arrive late and in batches.

A batch's events are stored under `<root>/events/batch=<id>/month=<m>`. The months that it touches are then
computed anew from all of their events and stored under `<root>/days/batch=<id>/month=<m>`; readers take each
month from the newest batch that has it. A merge therefore costs the size of the months that it touches. No
file is changed once its batch is complete, so readers never meet a missing or half-written month. A checksum of
its events, stored last under `<root>/merged/batch=<id>`, tells a batch that is sent again: it changes nothing.
A batch that failed writes the same content when it is repeated, which must be done before the next one. Batch ids
must rise. Superseded months may be deleted when nobody reads them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from usagescope.functions import months_index
from usagescope.sources.incremental import complete_batches, read_batches
from usagescope.sources.storage import hadoop_path

EVENTS = "kind string, id long, customer_id long, day date, minutes int, amount decimal(18,2), feature string, batch long, month int"
DAYS = (
    "customer_id long, day date, logins long, minutes long, transactions long, amount decimal(28,2), "
    "feature_uses long, features long, batch long, month int"
)
CHECKSUM = "events long, hashes decimal(30,0)"


def _events(logins: DataFrame, transactions: DataFrame, uses: DataFrame) -> DataFrame:
    """The three typed event tables as rows of one shape; those without a customer or a valid day are left out."""
    minutes, amount, feature = F.col("session_minutes"), F.col("amount"), F.col("feature_name")
    no_minutes, no_amount, no_feature = F.lit(None).cast("int"), F.lit(None).cast("decimal(18,2)"), F.lit(None).cast("string")

    def shape(rows: DataFrame, kind: str, key: str, day: str, *measures) -> DataFrame:
        named = [m.alias(n) for m, n in zip(measures, ("minutes", "amount", "feature"), strict=True)]
        return rows.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "customer_id", F.col(day).alias("day"), *named)

    shaped = [
        shape(logins, "login", "login_id", "login_date", minutes, no_amount, no_feature),
        shape(transactions, "transaction", "transaction_id", "transaction_date", no_minutes, amount, no_feature),
        shape(uses, "use", "usage_id", "usage_date", no_minutes, no_amount, feature),
    ]
    return reduce(DataFrame.unionByName, shaped).where("customer_id is not null and day is not null")


def _days(events: DataFrame) -> DataFrame:
    """Activity per customer and day, each event once.

    Copies of an event share its customer and day, so one shuffle by these serves all steps. Features are first
    reduced to one row per name, so that an account with very many uses in a day gathers only its distinct names.
    """

    def number(kind: str):
        return F.count_if(F.col("kind") == kind)

    return (
        events.select("kind", "id", "customer_id", "day", "minutes", "amount", "feature")
        .repartition("customer_id", "day")
        .groupBy("customer_id", "day", "feature", "kind", "id")
        .agg(F.first("minutes").alias("minutes"), F.first("amount").alias("amount"))
        .groupBy("customer_id", "day", "feature")
        .agg(
            number("login").alias("logins"),
            F.sum("minutes").alias("minutes"),
            number("transaction").alias("transactions"),
            F.sum("amount").alias("amount"),
            number("use").alias("feature_uses"),
        )
        .groupBy("customer_id", "day")
        .agg(
            F.sum("logins").alias("logins"),
            F.sum("minutes").alias("minutes"),
            F.sum("transactions").alias("transactions"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.sum("feature_uses").alias("feature_uses"),
            F.count("feature").alias("features"),
        )
        .withColumn("month", months_index("day"))
    )


def _months(spark: SparkSession, folder: str, batch_id: int) -> list[int]:
    """Months that a batch stored under `folder` has rows of, told by the names of its folders."""
    fs, found = hadoop_path(spark, f"{folder}/batch={batch_id}")
    names = [status.getPath().getName() for status in fs.listStatus(found)]
    return sorted(int(n.removeprefix("month=")) for n in names if n.startswith("month="))


def _checksum(events: DataFrame) -> list[Column]:
    """Number of events and the sum of their hashes, whatever their order."""
    return [F.count(F.lit(1)).alias("events"), F.sum(F.xxhash64(*events.columns).cast("decimal(20,0)")).alias("hashes")]


def merge_customer_days(root: str, batch_id: int, logins: DataFrame, transactions: DataFrame, uses: DataFrame) -> None:
    """Merge one batch of typed events into the table under `root`; events that it already holds change nothing."""
    spark = logins.sparkSession
    batch = _events(logins, transactions, uses)
    if batch_id in complete_batches(spark, f"{root}/merged"):
        merged = spark.read.schema(CHECKSUM).parquet(f"{root}/merged/batch={batch_id}")
        if merged.collect() == batch.agg(*_checksum(batch)).collect():
            return
    # The checksum is taken while the events are stored, so that a new batch is read once. No shuffle comes after it,
    # so a task that is run again counts once.
    checksum = Observation()
    observed = batch.observe(checksum, *_checksum(batch))
    observed.withColumn("month", months_index("day")).write.mode("overwrite").partitionBy("month").parquet(f"{root}/events/batch={batch_id}")
    stored = read_batches(spark, f"{root}/events", complete_batches(spark, f"{root}/events"), EVENTS)
    # A list of months is as short as the history is long, so it prunes the folders that are read.
    days = _days(stored.where(F.col("month").isin(_months(spark, f"{root}/events", batch_id))))
    days.write.mode("overwrite").partitionBy("month").parquet(f"{root}/days/batch={batch_id}")
    merged = spark.createDataFrame([(checksum.get["events"], checksum.get["hashes"])], CHECKSUM)
    merged.coalesce(1).write.mode("overwrite").parquet(f"{root}/merged/batch={batch_id}")


def read_customer_days(spark: SparkSession, root: str) -> DataFrame:
    """The current table: customer_id, day, logins, minutes, transactions, amount, feature_uses and features."""
    folder = f"{root}/days"
    # Batches come in rising order, so the newest one that has a month stays.
    newest = {month: batch for batch in complete_batches(spark, folder) for month in _months(spark, folder, batch)}
    if newest:
        days = spark.read.schema(DAYS).option("basePath", folder).parquet(*[f"{folder}/batch={b}/month={m}" for m, b in newest.items()])
    else:
        days = spark.createDataFrame([], DAYS)
    return days.drop("month", "batch")
