"""Rows at given positions of a random order, found from counts, equal those of a sort."""

from pyspark.sql import functions as F

from usagescope.functions import unit_draw
from usagescope.operators.cuts import NOTHING, cuts_after
from usagescope.operators.sampling import sample_per_group


def test_all_positions_at_once_equal_a_sort(spark):
    rows = spark.range(20_000).withColumn("u", unit_draw(1, "cuts", "id"))
    rows = rows.unionByName(rows.where("id < 10"))  # repeated rows count as often as they come
    ordered = [(r.u, r.id) for r in rows.orderBy("u", "id").collect()]
    wanted = [1, 2, 500, 0.25, len(ordered), 10**9, 0]
    found = cuts_after(rows, "u", "id", wanted)
    places = [1, 2, 500, len(ordered) // 4, len(ordered), len(ordered)]
    assert [(c.draw, c.key) for c in found[:-1]] == [ordered[p - 1] for p in places]
    assert found[-1] == NOTHING and cuts_after(rows.limit(0), "u", "id", [5]) == [NOTHING]


def test_up_to_k_per_group_is_cut_before_the_shuffle(spark):
    rows = spark.range(5000).select(F.col("id"), F.lit("one group").alias("g"))
    kept = sample_per_group(rows.unionByName(rows), "g", "id", 3)
    assert kept.count() == 3
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")
