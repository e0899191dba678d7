"""How many logins lead to a transaction by the next day, from a stream of logins and one of transactions.

A join of two streams forgets rows once they are too old, but here a row that comes months late must still count.
So the stream keeps no state. Each micro-batch stores its rows by the month of their day, and then counts anew
only the login days that they touch. Rows mostly come within weeks of their day, so a micro-batch reads a few
months of stored rows, however long the history is; a very late row adds its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagescope.functions import iso_day, months_index
from usagescope.sources.incremental import complete_batches, read_batches
from usagescope.sources.storage import hadoop_path, path_exists
from usagescope.streaming.jobs import store_first

_ROWS = "customer_id long, day date, login_id long, month int, batch long"
_COUNTS = "day date, logins long, converted long"


def login_conversion(rows: DataFrame) -> DataFrame:
    """Distinct logins per day, and those whose customer has a transaction on that day or the next.

    `rows` hold customer_id, day and login_id, which is null for a transaction.
    """
    logins = rows.where("login_id is not null").dropDuplicates(["login_id"]).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    paid = rows.where("login_id is null").select("customer_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
    # Both sides have one row per customer and day, so a busy account can't skew the join.
    counted = logins.join(paid.withColumn("paid", F.lit(True)), ["customer_id", "day"], "left")
    return counted.groupBy("day").agg(F.sum("n").alias("logins"), F.coalesce(F.sum(F.when(F.col("paid"), F.col("n"))), F.lit(0)).alias("converted"))


def _count_touched_days(root: str):
    def run(spark: SparkSession, batch_id: int) -> None:
        fs, found = hadoop_path(spark, f"{root}/rows/month=*/batch={batch_id}")
        stored = [status.getPath().toString() for status in fs.globStatus(found) or []]
        if not stored:
            return
        reader = spark.read.schema(_ROWS).option("basePath", f"{root}/rows")
        # A transaction also touches the day before it. There are no more such days than the calendar has. They are held as
        # numbers, because Python has no year 0.
        days = reader.parquet(*stored).select(F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
        # Transactions of the day after a touched day are needed too, and may lie in the next month.
        touched = days.select(F.unix_date("day"), months_index("day"), months_index(F.date_add("day", 1))).collect()
        months = sorted({month for _, *around in touched for month in around})
        rows = reader.parquet(*[p for p in (f"{root}/rows/month={m}" for m in months) if path_exists(spark, p)])
        days = spark.range(1).select(F.explode(F.lit([day for day, *_ in touched])).alias("day")).select(F.date_from_unix_date("day").alias("day"))
        login_conversion(rows).join(F.broadcast(days), "day", "left_semi").write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    return run


def stream_login_conversion(logins: DataFrame, transactions: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts under `root` current while raw logins and transactions stream in; either may run ahead.

    Rows without a readable day or a customer are left out. Repeated rows change nothing.
    """
    visits = logins.select("customer_id", iso_day("login_date").alias("day"), "login_id").where("login_id is not null")
    paid = transactions.select("customer_id", iso_day("transaction_date").alias("day"), F.lit(None).cast("long").alias("login_id"))
    rows = visits.unionByName(paid).where("customer_id is not null and day is not null").withColumn("month", months_index("day"))
    writer = rows.writeStream.foreachBatch(store_first(rows, f"{root}/rows", _count_touched_days(root), by="month")).option("checkpointLocation", checkpoint).queryName("login_conversion")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")).start()


def read_login_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of each login day: day, logins and converted."""
    counts = read_batches(spark, f"{root}/counts", complete_batches(spark, f"{root}/counts"), f"{_COUNTS}, batch long")
    return counts.groupBy("day").agg(F.max_by(F.struct("logins", "converted"), "batch").alias("_n")).select("day", "_n.*")
