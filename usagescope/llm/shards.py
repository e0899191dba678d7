"""Placing rows in shards by a weighted hash tree of regions, racks and shards.

A row descends the tree. At each level every child draws a number from the row's key and its own name, scaled
by the weight below it, and the best draw wins, so that children receive rows in proportion to their weights.
A draw depends on nothing but key, child and weight: when weights change, rows move only into or out of
subtrees whose weights changed. A shard added as a region of its own therefore only receives rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagescope.sources.storage import checkpoint_root


@dataclass(frozen=True)
class Tree:
    """Regions, each a tuple of racks, each a tuple of (shard, weight)."""

    regions: tuple[tuple[tuple[tuple[int, float], ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> Tree:
        """Shards of weight 1, numbered from 0."""
        number = iter(range(regions * racks * shards))
        return cls(tuple(tuple(tuple((next(number), 1.0) for _ in range(shards)) for _ in range(racks)) for _ in range(regions)))

    def grown(self, weight: float = 1.0) -> Tree:
        """With one more shard, in a region of its own: no other subtree changes, so rows only move into it."""
        number = 1 + max(shard for region in self.regions for rack in region for shard, _ in rack)
        return Tree((*self.regions, (((number, weight),),)))

    def shard_of(self, key: Column) -> Column:
        """The shard of a key, by one draw at each level."""
        racks = [[sum(w for _, w in rack) for rack in region] for region in self.regions]
        region = _draw(key, "region", F.lit(0), _numbers([[sum(r) for r in racks]]))
        rack = _draw(key, "rack", region, _numbers(racks))
        widest = max(map(len, self.regions))
        flat = [[w for _, w in region[k]] if k < len(region) else [] for region in self.regions for k in range(widest)]
        names = [[s for s, _ in region[k]] if k < len(region) else [] for region in self.regions for k in range(widest)]
        # The draws nest, so the place in the tree is computed once and then used twice.
        place = F.transform(F.array(region * widest + rack), lambda at: F.get(F.get(_numbers(names, "int"), at), _draw(key, "shard", at, _numbers(flat))))
        return F.get(place, F.lit(0))


def _numbers(rows: list[list[float]], kind: str = "double") -> Column:
    return F.array(*(F.array(*map(F.lit, row)).cast(f"array<{kind}>") for row in rows))


def _draw(key: Column, level: str, parent: Column, weights: Column) -> Column:
    """The number of the child of `parent` with the smallest exponential draw; `weights` are listed by parent."""

    def best(at: Column) -> Column:
        def draw(weight: Column, child: Column) -> Column:
            # 52 bits of the hash as a number between 0 and 1, neither included.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), at, child), 12) + 0.5) / F.lit(2.0**52)
            return F.struct(F.when(weight > 0, -F.ln(uniform) / weight).otherwise(F.lit(float("inf"))).alias("draw"), child.alias("child"))

        return F.array_min(F.transform(F.get(weights, at), draw))["child"]

    return F.get(F.transform(F.array(parent), best), F.lit(0))


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """`rows` with a number in each group, from 0 without gaps, in the order in which the rows lie.

    Rows are numbered within their group and input partition, and each partition starts where the ones before
    it end, so a group of any size is numbered by many tasks. The rows are written to the checkpoint folder
    once, because their numbers must not change between the two steps.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.withColumns({"_row": F.monotonically_increasing_id()}).checkpoint()
    part = F.shiftright("_row", 33)
    counts = placed.groupBy(group, part.alias("_part")).agg(F.count("*").alias("_count"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    numbered = placed.withColumn("_part", part).withColumn("_within", within).join(offsets, [group, "_part"])
    return numbered.withColumn(name, F.col("_before") + F.col("_within")).drop("_row", "_part", "_within", "_before")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """The shard of every row of `docs` (doc_id, text), its slot there, and its shard in the grown tree.

    Columns: doc_id, size (bytes of the text and 16 more), text_crc32, shard, slot, grown_shard. A null text
    has no bytes. Rows without a doc_id share one shard, as repeated ids do.
    """
    key, text = F.col("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        tree.shard_of(key).alias("shard"),
        grown.shard_of(key).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot")
