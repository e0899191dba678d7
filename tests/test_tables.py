"""Reading a table fits the session's reads and shuffles to its size."""

from pyspark.sql import functions as F

from usagescope.sources import tables


def test_a_larger_table_gets_more_shuffle_partitions(spark, sf0001, monkeypatch):
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    session.conf.unset(number)
    tables.read_table(session, sf0001, "login_activity")
    assert session.conf.get(number, None) is None
    monkeypatch.setattr(tables, "TABLE_SHARE", 100)
    tables.read_table(session, sf0001, "login_activity")
    most = int(session.conf.get(number))
    assert most > int(session.conf.get("spark.sql.shuffle.partitions"))
    # A small table read later takes none of them away.
    monkeypatch.setattr(tables, "TABLE_SHARE", 1 << 30)
    tables.read_table(session, sf0001, "customers")
    assert int(session.conf.get(number)) == most


def test_a_task_reads_a_bounded_share_of_a_table(spark, sf0001):
    share = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    session.conf.unset(share)
    tables.read_table(session, sf0001, "login_activity")
    assert int(session.conf.get(share)) == tables.READ_SHARE
    session.conf.set(share, "1000")
    tables.read_table(session, sf0001, "login_activity")
    assert session.conf.get(share) == "1000"


def test_a_task_gets_a_bounded_share_of_a_shuffle(spark, sf0001):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    tables.read_table(session, sf0001, "login_activity")
    rows = session.range(3_000_000).repartition("id").select(F.spark_partition_id().alias("task"))
    assert rows.groupBy("task").count().agg(F.max("count")).first()[0] < 1_500_000
