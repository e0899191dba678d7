"""The four raw tables as the source system delivers them, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from usagescope.sources.storage import hadoop_path

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(
        [
            StructField("customer_id", LongType()),
            StructField("age", IntegerType()),
            StructField("gender", StringType()),
            StructField("province", StringType()),
            StructField("account_type", StringType()),
            StructField("signup_date", StringType()),
        ]
    ),
    "login_activity": StructType(
        [
            StructField("login_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("login_date", StringType()),
            StructField("session_minutes", IntegerType()),
        ]
    ),
    "transactions": StructType(
        [
            StructField("transaction_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("transaction_date", StringType()),
            StructField("amount", DoubleType()),
        ]
    ),
    "feature_usage": StructType(
        [
            StructField("usage_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("feature_name", StringType()),
            StructField("usage_date", StringType()),
        ]
    ),
}

# The tracker's steps within login sessions; a table of its own beside the four of the analyses.
STEPS_SCHEMA = StructType(
    [
        StructField("step_id", LongType()),
        StructField("login_id", LongType()),
        StructField("feature_name", StringType()),
        StructField("outcome", StringType()),
        StructField("transaction_id", LongType()),
    ]
)

# Primary key of each table.
TABLE_KEYS = {
    "customers": "customer_id",
    "login_activity": "login_id",
    "transactions": "transaction_id",
    "feature_usage": "usage_id",
}

# The date column of each table, stored as ISO text.
DATE_COLUMNS = {
    "customers": "signup_date",
    "login_activity": "login_date",
    "transactions": "transaction_date",
    "feature_usage": "usage_date",
}

TABLE_NAMES = tuple(RAW_SCHEMAS)

# A task gets so much of a shuffle at most. Compressed rows take up to fifty times more memory once they are sorted.
SHUFFLE_SHARE = 4 << 20
# A task reads so much of a table at most. Rows take far more memory once they are grouped than in their files.
READ_SHARE = 8 << 20
# Shuffles have a partition for so much of the largest table read, before small ones are joined again. Shuffled rows take
# about four times the room that they have in their files.
TABLE_SHARE = 1 << 20

# The five features of the app, as its event log names them, and the provinces that customers live in.
APP_FEATURES = ["Transfer Money", "Buy Airtime", "Pay Bills", "Investments", "Loan Applications"]
PROVINCES = ["Gauteng", "Western Cape", "KZN", "Eastern Cape", "Limpopo", "Free State"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Let the session's reads and shuffles have more partitions the larger the table at `path` is.

    Otherwise the memory of one task would grow with the table. Partition sizes that the session has set itself stay,
    and so does a higher number of partitions.
    """
    fs, found = hadoop_path(spark, path)
    if not fs.exists(found):
        return
    share, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for size, most in ((share, SHUFFLE_SHARE), ("spark.sql.files.maxPartitionBytes", READ_SHARE)):
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, str(most))
    wanted = fs.getContentSummary(found).getLength() // TABLE_SHARE
    if wanted > int(spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(number, str(wanted))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, so a drifted file fails loudly."""
    fit_shuffles(spark, table_path(root, name))
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class BankTables:
    """The four raw tables, untouched: date text and float money as stored."""

    customers: DataFrame
    logins: DataFrame
    transactions: DataFrame
    uses: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "login_activity": self.logins,
            "transactions": self.transactions,
            "feature_usage": self.uses,
        }


def read_bank_tables(spark: SparkSession, root: str) -> BankTables:
    """Read the four tables under a root folder holding <name>.parquet for each table."""
    return BankTables(
        customers=read_table(spark, root, "customers"),
        logins=read_table(spark, root, "login_activity"),
        transactions=read_table(spark, root, "transactions"),
        uses=read_table(spark, root, "feature_usage"),
    )


def read_session_steps(spark: SparkSession, root: str) -> DataFrame:
    """The features opened within login sessions, from session_steps.parquet under the root folder."""
    fit_shuffles(spark, table_path(root, "session_steps"))
    return spark.read.schema(STEPS_SCHEMA).parquet(table_path(root, "session_steps"))
