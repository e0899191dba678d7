"""Verbatim benchmark text in training documents, found with suffix arrays over the documents.

Each task turns the documents that it reads, a bounded number of bytes at a time, into a shard: one sequence
of word numbers with a suffix array over it. Every suffix of every benchmark item is then looked up in the
shard by binary search. A window is a run of `words` words of an item, or the whole item if it is shorter; a
suffix of the corpus that starts with a window is an occurrence, and neighbouring occurrences of one item add
up to a longest match.

Words that no item uses can't take part in a match. They end a suffix, and suffixes that end before the
shortest window are left out of the array, which therefore stays small however large the corpus is.

Items go to the executors in blocks of bounded size. A benchmark of several blocks is looked up one block after
the other, so that neither the driver nor an executor ever holds more than one. Documents are read once for each
block, and shuffled only if there are several.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns, free_name
from usagescope.sources.storage import checkpoint_root

#: Characters of benchmark text that a block has on average. Items are dealt by a hash and never cut.
BLOCK_CHARS = 16 << 20

#: ASCII letters in lower case and digits stay, other ASCII characters part words, all further characters stay.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

MATCHES = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORDS).split() if text else []


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one after the other."""
    return np.repeat(starts - _starts(sizes), sizes) + np.arange(sizes.sum())


def _suffixes(ids: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The first `depth` words from each place, as bytes that sort like the numbers; 0 follows the last word."""
    padded = np.concatenate([ids, np.zeros(depth, ids.dtype)]).astype(">u4")
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[at]).view(f"S{4 * depth}").ravel()


@dataclass
class Items:
    """Benchmark items of one block, ready to be looked up."""

    vocabulary: dict[bytes, int]
    ids: np.ndarray  # word numbers from 1, with a 0 after each item
    depth: int
    windows: dict[int, np.ndarray]  # places in `ids` where windows of a length start
    item: np.ndarray  # item_id of each place

    @classmethod
    def of(cls, rows: list[Row], depth: int) -> Items:
        vocabulary: dict[bytes, int] = {}
        ids, item, windows = [], [], {}
        for row in rows:
            words = words_of(row.text)
            if words:
                size = min(depth, len(words))
                windows.setdefault(size, []).append(np.arange(len(words) - size + 1) + len(ids))
                ids += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words] + [0]
                item += [row.item_id] * (len(words) + 1)
        return cls(vocabulary, np.array(ids, np.int64), depth, {k: np.concatenate(v) for k, v in windows.items()}, np.array(item, np.int64))

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in the shard `ids` and in the items where equal windows start, and the windows' lengths."""
        if not self.windows:
            return (np.zeros(0, np.int64),) * 3
        ends = np.flatnonzero(ids == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(ids))
        kept = np.flatnonzero(left >= min(self.windows))
        keys = _suffixes(ids, kept, self.depth)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = kept[order], keys[order]
        found = []
        for size, places in self.windows.items():
            prefix = _suffixes(self.ids, places, size)
            low = np.searchsorted(keys, prefix)
            high = np.searchsorted(keys, np.array([p.ljust(4 * size, b"\0") + b"\xff" * 4 * (self.depth - size) for p in prefix.tolist()], keys.dtype), side="right")
            n = high - low
            found.append((suffix_array[_ranges(low, n)], np.repeat(places, n), np.full(n.sum(), size)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def matches(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
        """For each document its longest matches: item_id, first word in the document, and number of words."""
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        number = self.vocabulary.get
        ids = np.fromiter((number(w, 0) for t in texts for w in (*t, b"")), np.int64, sizes.sum())
        place, at, size = self.occurrences(ids)
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if len(place):
            # Occurrences at one distance between document and items, at places that follow each other, are one match.
            order = np.lexsort((place, place - at))
            place, at, size = place[order], at[order], size[order]
            new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(at) != 1)])
            last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])
            first = _starts(sizes)
            doc = np.searchsorted(first, place[new], side="right") - 1
            long = place[last] + size[last] - place[new]
            for d, *match in zip(*(x.tolist() for x in (doc, self.item[at[new]], place[new] - first[doc], long)), strict=True):
                out[d].append(tuple(match))
        return [sorted(set(m)) for m in out]


def _hit(matches: F.Column) -> F.Column:
    """Number of words inside any of the matches."""

    def add(seen: F.Column, x: F.Column) -> F.Column:
        hit = seen["hit"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(x["start"], seen["end"]))
        return F.struct(hit.alias("hit"), F.greatest(seen["end"], x["end"]).alias("end"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, none, add, lambda seen: seen["hit"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, words: int = 10, keep_text: bool = True, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with the longest verbatim matches of `benchmark` (item_id, text) in each document.

    Adds n_words, n_hit (words inside any match), item_ids (of the matching items, each once) and matches
    (item_id, start, words; places count words from 0). Case and punctuation are ignored. A null or empty text
    has no words. Items without an id or a text take no part; repeated items count once. Input columns with the
    names of added ones are replaced.
    """
    session = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", MATCHES)])
    docs = docs.drop("n_words", "n_hit", "item_ids", "matches")

    def look_up(docs: DataFrame, block: int, keep_text: bool) -> tuple[DataFrame, Broadcast]:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = session.sparkContext.broadcast(Items.of(rows, words))

        def make(texts: list[str | None]) -> list[list]:
            split = [words_of(t) for t in texts]
            found = shared.value.matches(split)
            return [list(map(len, split)), [[dict(zip(("item_id", "start", "words"), m, strict=True)) for m in matches] for matches in found]]

        return add_columns(docs, "text", added, make, keep_text), shared

    if blocks == 1:
        found, _ = look_up(docs, 0, keep_text)
    else:
        # What a text matches does not depend on its document, so a digest of the text ties the blocks' results together.
        checkpoint_root(session)
        digest = free_name(docs, "text_digest")
        keyed = docs.withColumn(digest, F.sha2("text", 256))
        earlier = None
        for block in range(1, blocks):
            found, shared = look_up(keyed.select(digest, "text"), block, False)
            hits = found.where(F.size("matches") > 0).select(digest, F.explode("matches").alias("match")).distinct().checkpoint()
            shared.destroy()
            earlier = earlier.unionByName(hits) if earlier else hits
        more = earlier.groupBy(digest).agg(F.collect_set("match").alias("more"))
        found, _ = look_up(keyed, 0, keep_text)
        joined = found.join(more.withColumnRenamed("more", name := free_name(found, "more")), digest, "left")
        both = F.array_sort(F.concat("matches", F.coalesce(name, F.array().cast(MATCHES))))
        found = joined.withColumn("matches", both).drop(digest, name)
    ids = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    kept = [F.col(f"`{c}`") for c in found.columns if c not in ("n_words", "matches")]
    return found.select(*kept, "n_words", _hit(F.col("matches")).alias("n_hit"), ids.alias("item_ids"), "matches")


def ids_digest(ids: str) -> F.Column:
    """SHA-256 of the ids in the array column `ids`, sorted as strings and joined with commas."""
    return F.sha2(F.array_join(F.array_sort(F.col(ids).cast("array<string>")), ","), 256)
