"""Near-copies of documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; each is set if it is set in more than half of the hashes of the
document's word shingles. Two documents are linked if their fingerprints differ in at most `radius` bits.

Copies share a fingerprint, so only distinct fingerprints are compared. They are dealt into shards: the 64
bits are cut into blocks, two more than the radius, and fingerprints that agree in two of the blocks meet in
the shard of these two. Fingerprints within the radius differ in at most `radius` blocks, so every linked pair
meets. Each shard is indexed by a BK-tree, in which a node's children are keyed by their distance from it, and
is searched by following only the edges whose key is within the radius of the query's own distance.

Shards travel to the tasks that search them through a shuffle, and a task holds a bounded number of fingerprints
at a time. A shard with more is dealt into parts, and every two parts are searched together by some task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns
from usagescope.llm.components import components
from usagescope.sources.storage import checkpoint_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42

#: Four counters of 16 bits lie in a word; none overflows below this number of shingles.
_LANES = np.uint64(0x0001000100010001)
_AT_ONCE = 65_535

#: Fingerprints of a shard that are searched together.
SHARD = 200_000

#: Query and node pairs that a search compares at once.
_FRONTIER = 1 << 20


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over runs of `words` words, repeats included; 0 for a text without words."""
    found = WORD.findall(text.encode().translate(LOWER)) if text else []
    if not found:
        return 0
    size = min(words, len(found))
    # The words with single spaces between them; a shingle is then a slice.
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in spans), np.uint64, len(found) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at : at + _AT_ONCE]
        for k in range(16):
            lanes = int(((part >> np.uint64(k)) & _LANES).sum())
            for lane in range(4):
                ones[k + 16 * lane] += (lanes >> (16 * lane)) & 0xFFFF
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(hashes)).tolist())


def add_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """The columns of `docs` but its text, and `bits`: the fingerprint as a signed 64-bit number."""

    def make(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

    return add_columns(docs, "text", T.StructType([T.StructField("bits", T.LongType())]), make)


class Trees:
    """A BK-tree for each shard, all built and searched together, level by level.

    Nodes are numbered in the order in which they are placed. The children of a node stand next to each other,
    sorted by their distance from it, so the edges within a range are a slice.
    """

    def __init__(self, shard: np.ndarray, bits: np.ndarray):
        """`shard`: numbers from 0; every shard has at least one of the fingerprints `bits`."""
        order = np.argsort(shard, kind="stable")
        group, rest = shard[order], order
        self.roots = int(shard.max()) + 1 if len(shard) else 0
        placed, edges = [], []
        while len(rest):
            first = np.concatenate([[True], group[1:] != group[:-1]])
            node = np.cumsum(first) - 1
            heads = rest[first]
            placed.append(heads)
            away = np.bitwise_count(bits[rest] ^ bits[heads][node]).astype(np.int64)
            keep = ~first
            # What stands below a node is split by its distance from the node; 128 is more than any distance.
            group, rest = (node * 128 + away)[keep], rest[keep]
            order = np.argsort(group, kind="stable")
            group, rest = group[order], rest[order]
            edges.append(group[np.concatenate([[True], group[1:] != group[:-1]])] if len(group) else group)
        base = np.cumsum([0, *map(len, placed)])
        self.item = np.concatenate(placed) if placed else rest
        self.bits = bits[self.item]
        # An edge's number tells its parent and its key; the edge at place k leads to node k + roots.
        self.edges = np.concatenate([e + 128 * b for e, b in zip(edges, base[:-1], strict=True)]) if edges else rest

    def search(self, shard: np.ndarray, bits: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index of the query, index of the fingerprint) at most `radius` apart, a bounded number at a time."""
        waiting = [(np.arange(at, min(len(shard), at + _FRONTIER)), shard[at : at + _FRONTIER]) for at in range(0, len(shard), _FRONTIER)]
        while waiting:
            query, node = waiting.pop()
            away = np.bitwise_count(bits[query] ^ self.bits[node]).astype(np.int64)
            near = away <= radius
            yield query[near], self.item[node[near]]
            low = np.searchsorted(self.edges, 128 * node + np.maximum(away - radius, 0))
            high = np.searchsorted(self.edges, 128 * node + away + radius, side="right")
            found = high - low
            cuts = np.searchsorted(np.cumsum(found), np.arange(_FRONTIER, found.sum() + _FRONTIER, _FRONTIER), side="right")
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)], strict=True):
                if total := int(found[i:j].sum()):
                    n = found[i:j]
                    steps = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                    waiting.append((np.repeat(query[i:j], n), np.repeat(low[i:j], n) + steps + self.roots))


def _spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the smallest one that the pairs tie it to, directly or through others."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(radius: int, held_least: int):
    def links(table: pa.Table) -> pa.RecordBatch:
        bits = table["bits"].to_numpy().view(np.uint64)
        _, shard = np.unique(table["shard"].to_numpy(), return_inverse=True)
        root = _spanning(len(bits), Trees(shard, bits).search(shard, bits, radius))
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (tied, root[tied])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches are sorted by shard; all shards but the last one held are complete."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= held_least:
                table = pa.Table.from_batches(held)
                shard = table["shard"].to_numpy()
                if last := int(np.searchsorted(shard, shard[-1])):
                    yield links(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _split(dealt: DataFrame, most: int) -> DataFrame:
    """`dealt` (bits, shard) with shards of over `most` rows split, so that any two rows of one still meet somewhere."""
    large = dealt.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > most)
    parts = large.select("shard", F.ceil(2 * F.col("n") / most).alias("parts"))
    own = F.pmod(F.xxhash64("bits", F.lit("part")), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != own)
    pairs = F.transform(others, lambda x: F.xxhash64("shard", F.least(x, own), F.greatest(x, own)))
    return dealt.join(parts, "shard", "left").select("bits", F.explode(F.coalesce(pairs, F.array("shard"))).alias("shard"))


def link_fingerprints(distinct: DataFrame, radius: int = 2, most: int = SHARD) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints `bits` that tie together all that are within the radius.

    A pair of fingerprints within the radius need not be a row itself, but a path of rows joins the two.
    Shards of over `most` fingerprints are split.
    """
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(1 << k for i in two for k in range(cuts[i], cuts[i + 1])) for two in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)))
    dealt = distinct.select("bits", F.explode(shards).alias("shard"))
    sorted_shards = _split(dealt, most).repartition("shard").sortWithinPartitions("shard")
    return sorted_shards.mapInArrow(_links(radius, most), "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """The columns of `docs` (doc_id, text, any others) but its text, with bits, group and component_id.

    A group holds all documents that links can reach from each other. `group` is a fingerprint that stands for it,
    and component_id the smallest doc_id in it, which is null if no row there has one. Null and empty texts have
    the fingerprint 0 and are copies of each other. Repeated rows stay. Input columns with the names of added ones
    are replaced.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs.drop("group", "component_id"), words).checkpoint()
    lowest = marked.groupBy("bits").agg(F.min("doc_id").alias("low"))
    roots = components(link_fingerprints(lowest.select("bits"), radius))
    grouped = lowest.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "low", F.coalesce("root", "bits").alias("group"))
    first = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    return marked.join(grouped.join(first, "group").select("bits", "group", "component_id"), "bits")
