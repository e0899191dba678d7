"""Alignment of two tokenizers on the same texts, and how often the corpus links their tokens.

Both tokenizers cut the bytes of a text, each in its own places. For every token start an as-of join, keyed by
document, finds the token of the other side that covers it. The two directions together give all overlaps, and
overlapping tokens that end at the same byte close a group: the shortest runs of tokens of both sides that
stand for the same bytes. All tokens of a group are linked with those of the other side.

Links of the whole corpus tell which tokens stand for each other. The pairs that most documents hold are few,
so their counts go to every executor as a table of bounded size; the many rare ones meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns, free_name, text_slices
from usagescope.llm.tokens import encoder, piece_encoder, read_ranks
from usagescope.sources.storage import shared_dir

#: At most so many pairs, the most common ones, are sent to every executor with their counts.
COMMON = 1 << 18
#: A pair of ids is one number: the id of side a times this, plus the id of side b.
B_IDS = 1 << 20
#: A group with more links than this is counted by its distinct ids.
_SMALL = 64
#: Bytes of text that are aligned at once.
_TEXT_BYTES = 1 << 20

ALIGNED = T.StructType(
    [*(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), T.StructField("groups", T.StringType())]
    + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("pairs", "times")]
)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (side a) with those of a piece vocabulary (side b)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = encoder(ranks), piece_encoder(model)
        by_id = {i: token for token, i in read_ranks(ranks).items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)], self.b.tokens
        self.sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in tokens]
        n, m = map(len, tokens)
        self._written = np.array([f"{i}{mark}" for size, marks in ((n, ",|"), (m, ",;")) for mark in marks for i in range(size)], "S")

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each text's ids on both sides; none for an empty text and for one that side b does not keep byte for byte."""
        b = [ids if t else b"" for t, ids in zip(texts, self.b.after_space([t or "" for t in texts]), strict=True)]
        a = self.a.after_space([t if ids else "" for t, ids in zip(texts, b, strict=True)])
        return [np.frombuffer(x if y else b"", "<u4") for x, y in zip(a, b, strict=True)], [np.frombuffer(y, "<u4") for y in b]

    def align(self, texts: list[str | None]) -> list:
        """The columns ALIGNED for some texts."""
        found = self.tokens(texts)
        ids = [np.concatenate(found[side]).astype(np.int64) for side in (0, 1)]
        count = [np.array(list(map(len, found[side]))) for side in (0, 1)]
        size = [s[i] for s, i in zip(self.sizes, ids, strict=True)]
        end = [np.cumsum(s) for s in size]
        group = close_groups([e - s for e, s in zip(end, size, strict=True)], end)

        groups = int(group[0][-1]) + 1 if len(ids[0]) else 0
        held = [np.bincount(g, minlength=groups) for g in group]  # tokens of each group
        first = [np.cumsum(h) - h for h in held]
        of = np.repeat(np.arange(len(texts)), count[0])[first[0]]  # text of each group
        n_groups = np.bincount(of, minlength=len(texts))
        n_links = np.bincount(of, weights=held[0] * held[1], minlength=len(texts)).astype(np.int64)
        pairs, times = self._pairs(len(texts), ids, of, held, first)
        return [*count, n_groups, n_links, self._write(count, ids, group, first, held), pairs, times]

    def _write(self, count, ids, group, first, held) -> list[str]:
        """Each text's groups as `a1,a2|b1;a3|b2`."""
        n, m = map(len, self.sizes)
        last = [np.append(np.diff(g) > 0, True) if len(g) else np.zeros(0, bool) for g in group]
        out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        out[np.arange(len(ids[0])) + first[1][group[0]]] = ids[0] + n * last[0]
        out[np.arange(len(ids[1])) + (first[0] + held[0])[group[1]]] = ids[1] + m * last[1] + 2 * n
        letters = self._written[out].view(np.uint8).reshape(len(out), self._written.itemsize)
        used = letters != 0
        data = letters[used].tobytes().decode("ascii")
        ends = np.append(0, np.cumsum(used.sum(axis=1)))[np.cumsum(count[0] + count[1])].tolist()
        return [data[i : max(i, j - 1)] for i, j in zip([0, *ends], ends, strict=False)]

    def _pairs(self, docs: int, ids, of, held, first) -> tuple[list, list]:
        """Each text's distinct linked pairs of ids, and how often it links each."""
        links, (a, b) = held[0] * held[1], ids
        every = len(self.sizes[0]) * B_IDS
        small = np.flatnonzero(links <= _SMALL)
        group = np.repeat(small, links[small])
        k = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        row = k // held[1][group]
        pair = a[first[0][group] + row] * B_IDS + b[first[1][group] + k - row * held[1][group]]
        key, times = np.unique(of[group] * every + pair, return_counts=True)
        large = np.flatnonzero(links > _SMALL).tolist()
        if large:
            keys, counts = [key], [times]
            for g in large:
                (x, nx), (y, ny) = (np.unique(i[f[g] : f[g] + h[g]], return_counts=True) for i, f, h in zip(ids, first, held, strict=True))
                keys.append((of[g] * every + x[:, None] * B_IDS + y).ravel())
                counts.append((nx[:, None] * ny).ravel())
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.zeros(len(key), np.int64)
            np.add.at(times, at, np.concatenate(counts))
        cuts = np.searchsorted(key, np.arange(1, docs) * every)
        return np.split(key % every, cuts), np.split(times, cuts)


def close_groups(start: list[np.ndarray], end: list[np.ndarray]) -> list[np.ndarray]:
    """The group of every token of both sides, from the tokens' starts and ends.

    The bytes of all documents are numbered through, so that a place names its document too: both sides begin
    and end a document at the same places, and no token is covered by one of another document.
    """
    sides = [pd.DataFrame({"at": s, side: np.arange(len(s))}) for side, s in zip("ab", start, strict=True)]
    last = [np.zeros(len(s), bool) for s in start]
    for one, other in (sides, sides[::-1]):
        overlap = pd.merge_asof(one, other, on="at")
        a, b = overlap["a"].to_numpy(np.int64), overlap["b"].to_numpy(np.int64)
        closing = end[0][a] == end[1][b]
        last[0][a[closing]] = last[1][b[closing]] = True
    return [np.cumsum(x) - x for x in last]


@cache
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner for the contents of both vocabulary files; one for each process."""
    return Aligner(ranks, model)


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """`docs` without the column text, with the columns ALIGNED; `ranks` and `model` are the vocabulary files' contents.

    `n_a`, `n_b`, `n_groups` and `n_links` count tokens, groups and links; `groups` lists the ids of each group;
    `pairs` are the distinct linked pairs of ids (a id times B_IDS, plus b id), and `times` tells how often each is
    linked. Null and empty texts, and those that a tokenizer does not keep byte
    for byte, have no tokens. Input columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    return add_columns(docs, "text", ALIGNED, lambda texts: aligner(*shared.value).align(texts), limit=_TEXT_BYTES)


def _documents_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, docs = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(docs)], names=["pair", "docs"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many rows of `aligned` link each pair: pair, docs, and whether no pair of its a id has more (best)."""
    counts = aligned.select("pairs").mapInArrow(_documents_per_pair, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    path = shared_dir(aligned.sparkSession, "token-pairs")
    counts.write.parquet(path)
    counts = aligned.sparkSession.read.parquet(path).withColumn("a", F.floor(F.col("pair") / B_IDS))
    # One row for each token of a vocabulary, whatever the size of the corpus.
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _common(counts: DataFrame) -> pa.Table:
    """The most common pairs, COMMON at most: those with at least some power of two of documents."""
    power = F.floor(F.log2("docs"))
    sizes = dict(counts.groupBy(power.alias("power")).count().collect())
    floor, held = max(sizes, default=0) + 1, 0
    while floor and held + sizes.get(floor - 1, 0) <= COMMON:
        floor -= 1
        held += sizes.get(floor, 0)
    return counts.where(power >= floor).toArrow().sort_by("pair")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """`aligned` without pairs and times, with n_best and count_sum over each row's links.

    A link counts as many rows as hold its pair anywhere in `aligned`. `count_sum` adds these counts up, and
    `n_best` is the number of links whose count is the highest of their a id. The rows are stored once in the
    session's shared folder, so that texts are not encoded twice.
    """
    spark = aligned.sparkSession
    row = free_name(aligned, "row")
    path = shared_dir(spark, "aligned-tokens")
    aligned.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = pair_counts(stored)
    common = _common(counts)
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "docs", "best")])

    def split(batch: pa.RecordBatch) -> tuple:
        """Each pair's row, times and place among the common ones, and whether it is one."""
        owner = np.repeat(np.arange(len(batch)), np.diff(batch.column("pairs").offsets.to_numpy()))
        pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        known = shared.value[0]
        at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
        return owner, pair, times, at, known[at] == pair if len(known) else np.zeros(len(pair), bool)

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, docs, best = shared.value
        for batch in batches:
            owner, _, times, at, common = split(batch)
            owner, times, at = owner[common], times[common], at[common]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], owner, times * best[at])
            np.add.at(sums[1], owner, times * docs[at])
            yield pa.RecordBatch.from_arrays([batch.column(row), *map(pa.array, sums)], names=[row, "n_best", "count_sum"])

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pair, times, _, common = split(batch)
            columns = [batch.column(row).take(pa.array(owner[~common])), pa.array(pair[~common]), pa.array(times[~common])]
            yield pa.RecordBatch.from_arrays(columns, names=[row, "pair", "times"])

    linked = stored.select(row, "pairs", "times")
    rare = linked.mapInArrow(list_rare, f"`{row}` long, pair long, times long").join(counts, "pair")
    sums = linked.mapInArrow(add_common, f"`{row}` long, n_best long, count_sum long").unionByName(
        rare.select(row, (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    )
    sums = sums.groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop("pairs", "times", "n_best", "count_sum").join(sums, row).drop(row)
