"""Repeatable sampling and assignment: cohorts, samples, test cells and gap-free ids.

Every random choice comes from `unit_draw(seed, operator, key)`, a hash of the row's key, so results do
not depend on partitioning, row order or cluster size, and a rerun gives the same rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagescope.functions import unit_draw
from usagescope.operators.cuts import cuts_after
from usagescope.operators.ranking import global_rank
from usagescope.sources.storage import checkpoint_root


def split_cohorts(
    df: DataFrame,
    key: str,
    sizes: list[tuple[str, int]] | None = None,
    rest: str = "regular",
    seed: int = 42,
) -> DataFrame:
    """Disjoint random cohorts of exact sizes, in order; everything else gets `rest`.

    Rows are ordered by (draw, key). Keys and draws are stored once. One search over them finds the rows at which
    the cohorts end, so labelling is one comparison per cohort, whatever the sizes.
    """
    sizes = sizes if sizes is not None else [("never_engaged", 12), ("dormant", 12)]
    checkpoint_root(df.sparkSession)
    rows = df.select(key).withColumn("_u", unit_draw(seed, "split_cohorts", key)).checkpoint()
    label = F
    for (name, _), cut in zip(sizes, cuts_after(rows, "_u", key, list(accumulate(n for _, n in sizes))), strict=True):
        label = label.when(cut.includes(F.col("_u"), F.col(key)), F.lit(name))
    return rows.select(key, (label.otherwise(F.lit(rest)) if sizes else F.lit(rest)).alias("cohort"))


def sample_fraction(df: DataFrame, key: str, p: float = 0.45, seed: int = 42) -> DataFrame:
    """Keep each distinct key independently with probability p."""
    return df.dropDuplicates([key]).where(unit_draw(seed, "sample_fraction", key) < F.lit(p))


def sample_exact(df: DataFrame, key: str, fraction: float = 0.6, seed: int = 42) -> DataFrame:
    """Keep exactly floor(n * fraction) of the n distinct keys: those with the smallest (u, key).

    The last of them is found from the keys alone, which are stored once with their draws; the rows are then
    filtered by comparing with it.
    """
    draw = unit_draw(seed, "sample_exact", key)
    checkpoint_root(df.sparkSession)
    (cut,) = cuts_after(df.select(key).distinct().withColumn("_u", draw).checkpoint(), "_u", key, [float(fraction)])
    return df.where(cut.includes(draw, F.col(key))).dropDuplicates([key])


def sample_per_group(df: DataFrame, group: str, key: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Keep up to k distinct keys per group, those with the smallest (u, key).

    A rank filter lets Spark keep only the first k keys per group inside every map task before the shuffle, so
    even a group holding a large share of the rows sends little data. Copies of a key share its rank, and are
    dropped from the few rows that are left.
    """
    w = Window.partitionBy(group).orderBy(unit_draw(seed, "sample_per_group", key), key)
    first = df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= F.lit(k))
    return first.drop("_rank").dropDuplicates([key])


def assign_weighted(
    df: DataFrame, key: str, weights: list[tuple[str, float]] | None = None, seed: int = 42, label: str = "cell"
) -> DataFrame:
    """Give each row the first label whose cumulative weight exceeds its draw."""
    weights = weights if weights is not None else [("control", 0.7), ("treatment", 0.3)]
    u = unit_draw(seed, "assign_weighted", key)
    expr = None
    cumulative = 0.0
    for name, w in weights:
        cumulative += w
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(weights[-1][0]))
    return df.select(key, expr.alias(label))


def assign_row_ids(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Gap-free sequential ids from `start`, in ascending key order, one per distinct key."""
    keys = df.select(key).distinct()
    ranked = global_rank(keys, [F.col(key).asc()], "_rank")
    return ranked.select(key, (F.col("_rank") + F.lit(start - 1)).alias("row_id"))
