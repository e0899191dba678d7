"""An extract of the tables for outside analysts: keys in place of identities, rare profiles held back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagescope.sources.tables import TABLE_KEYS, read_bank_tables, table_path

#: What outsiders learn about a customer; a combination that few share could give the person away.
PROFILE = ["age_band", "gender", "province", "account_type"]


def customer_key(salt: str) -> Column:
    """SHA-256 of '<salt>:<customer_id>'. Whoever knows the salt can find the id again, so keep it secret."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), F.col("customer_id").cast("string")), 256)


def common_customers(customers: DataFrame, k: int) -> DataFrame:
    """customer_id and profile of the customers whose profile at least k rows share; nulls equal each other."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    profiles = customers.select("customer_id", band.alias("age_band"), *PROFILE[1:])
    rare = profiles.groupBy(*PROFILE).agg(F.count("*").alias("n")).where(F.col("n") < k).drop("n").alias("rare")
    same = [F.col(f"c.{p}").eqNullSafe(F.col(f"rare.{p}")) for p in PROFILE]
    return profiles.alias("c").join(rare, same, "left_anti")


def _by_customer(events: DataFrame, key: str) -> DataFrame:
    """Each event once, in the order of customers and then of `key`.

    Copies of an event share its customer, so they meet in one range, while the events of a very busy account fill
    several. Long customer keys take little room in files where equal ones follow each other.
    """
    return events.repartitionByRange("customer_id", key).dropDuplicates(["customer_id", key]).sortWithinPartitions("customer_id", key)


def pseudonymised_extract(spark: SparkSession, source_root: str, target_root: str, salt: str = "extract", k: int = 5) -> DataFrame:
    """Write the extract's four tables under the new folder `target_root` and return its customers.

    Events of customers who are held back or unknown stay out; repeated logins and feature uses count once.
    The link between ids and keys is never stored.
    """
    tables = read_bank_tables(spark, source_root)
    kept = common_customers(tables.customers, k)
    events = {"login_activity": tables.logins, "transactions": tables.transactions, "feature_usage": tables.uses}
    for name, rows in events.items():
        known = rows.join(kept.select("customer_id"), "customer_id", "left_semi").select(rows.columns)
        keyed = _by_customer(known, TABLE_KEYS[name]).withColumn("customer_id", customer_key(salt))
        keyed.withColumnRenamed("customer_id", "customer_key").write.parquet(table_path(target_root, name))
    path = table_path(target_root, "customers")
    kept.select(customer_key(salt).alias("customer_key"), *PROFILE).write.parquet(path)
    return spark.read.parquet(path)
