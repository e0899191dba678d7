"""Ranked lexical search over whole documents: exact top k by MaxScore with bounds for pairs of terms.

The index is a table of segments. Each holds the posting lists of some documents, and a segment is searched by
itself, so that the index spreads over the cluster as its documents do. A document's score is the sum of its
terms' impacts, and a list whose largest impact can't lift a document among the best so far need not be walked.
Two frequent terms rarely have their largest impacts in the same document. The terms of each query are therefore
posted in pairs, whose joint lists give the largest impact of both together, and these bounds, which are tighter
than the sum of single ones, decide what is skipped. A task carries the best results from segment to segment.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import text_slices
from usagescope.sources.storage import shared_dir

#: Bytes of text whose postings make one segment; a single longer text makes its own.
SEGMENT_BYTES = 8 << 20
#: Queries that are searched for at once, about.
BLOCK = 2_000

#: ASCII letters in lower case, digits and all bytes beyond ASCII make terms; everything else parts them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_SEGMENT = "n_docs long, n_terms long, ids binary, lengths binary, terms binary, starts binary, docs binary, times binary"


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split() if text else []


class _Segment:
    """Collects documents and turns them into one row of posting lists."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.postings: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: str | None) -> None:
        words = terms_of(text)
        if words:
            found = Counter(words)
            self.postings.append(np.array([list(map(self.terms.__getitem__, found)), list(found.values())], np.int32))
            self.ids.append(doc_id)
            self.lengths.append(len(words))
            self.size += len(text)

    def row(self) -> pa.RecordBatch:
        term, times = np.concatenate(self.postings, axis=1)
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), [p.shape[1] for p in self.postings])
        order = np.argsort(term, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(term))).astype(np.int32)
        data = [np.array(self.ids, np.int64), np.array(self.lengths, np.int32), b" ".join(self.terms), starts, doc[order], times[order]]
        values = [len(self.ids), sum(self.lengths), *(d if isinstance(d, bytes) else d.tobytes() for d in data)]
        return pa.RecordBatch.from_pylist([dict(zip(_NAMES, values, strict=True))], schema=_ARROW)


_NAMES = [c.split()[0] for c in _SEGMENT.split(", ")]
_ARROW = pa.schema([(c, pa.int64() if c.startswith("n_") else pa.binary()) for c in _NAMES])


def _index(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment()
        for batch in batches:
            for part in text_slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    segment.add(doc_id, text)
                    if segment.size >= size:
                        yield segment.row()
                        segment = _Segment()
        if segment.ids:
            yield segment.row()

    return run


def index_documents(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The segments of `docs` (doc_id, text), stored in the session's shared folder.

    Documents without an id or without any term take no part.
    """
    path = shared_dir(docs.sparkSession, "postings")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    rows.mapInArrow(_index(segment_bytes), _SEGMENT).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _postings(row: dict, wanted: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """Where the lists of the wanted terms stand in a segment, by the number of the term."""
    starts = np.frombuffer(row["starts"], np.int32)
    return {wanted[t]: (int(starts[k]), int(starts[k + 1])) for k, t in enumerate(row["terms"].split(b" ")) if t in wanted}


@dataclass
class Queries:
    """A block of queries: the terms of each by number, and each term's weight."""

    terms: dict[bytes, int]
    of: list[list[int]]
    weights: np.ndarray
    n_docs: int = 0
    n_terms: int = 0


class Lists:
    """The impacts of a segment's documents for a block of queries, by term."""

    def __init__(self, row: dict, queries: Queries):
        self.ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int32).astype(np.int64)
        damping = 20 * (50 + 50 * lengths * queries.n_docs // max(1, queries.n_terms))
        docs, times = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["times"], np.int32)
        self.docs, self.impacts, self.most = {}, {}, {}
        for term, (i, j) in _postings(row, queries.terms).items():
            if queries.weights[term]:
                tf = times[i:j].astype(np.int64)
                self.docs[term] = docs[i:j]
                self.impacts[term] = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + damping[docs[i:j]]))
                self.most[term] = int(self.impacts[term].max())
        self._scores = np.zeros(len(self.ids), np.int64)
        # The longest lists of a query are paired with each other, as they gain most from being skipped.
        self.pairs = [self._in_pairs(terms) for terms in queries.of]
        self.bounds = {pair: self._bound(pair) for pair in set().union(*self.pairs)}

    def _in_pairs(self, terms: list[int]) -> list[tuple[int, ...]]:
        found = sorted((t for t in terms if t in self.docs), key=lambda t: (-len(self.docs[t]), t))
        return [tuple(found[i : i + 2]) for i in range(0, len(found), 2)]

    def _bound(self, pair: tuple[int, ...]) -> int:
        """The largest impact of a pair in any document, from the list of those that have both and from single ones."""
        if len(pair) == 1:
            return self.most[pair[0]]
        a, b = pair
        self._scores[self.docs[a]] = self.impacts[a]
        other = self._scores[self.docs[b]]
        joint = (other + self.impacts[b])[other > 0]
        self._scores[self.docs[a]] = 0
        return max(self.most[a], self.most[b], int(joint.max(initial=0)))

    def search(self, query: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score at least `floor`, which is above 0."""
        pairs = sorted(self.pairs[query], key=self.bounds.__getitem__, reverse=True)
        # What the pairs from each one on can add together.
        rest = np.append(np.cumsum([self.bounds[p] for p in pairs][::-1])[::-1], 0)
        needed = int(np.searchsorted(-rest, -floor, side="right"))
        scores = self._scores
        for pair in pairs[:needed]:
            for term in pair:
                scores[self.docs[term]] += self.impacts[term]
        found = np.flatnonzero(scores)
        total = scores[found]
        scores[found] = 0
        for k in range(needed, len(pairs)):
            likely = total + rest[k] >= floor
            found, total = found[likely], total[likely]
            for term in pairs[k]:
                docs = self.docs[term]
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total += np.where(docs[at] == found, self.impacts[term][at], 0)
        best = total >= floor
        return self.ids[found[best]], total[best]


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _block(items: DataFrame, block: int, segments: DataFrame) -> tuple[list, Queries]:
    """The ids of a block of items, and their terms with the weights that the index gives them."""
    rows = items.where(F.col("block") == block).select("item", "texts").collect()
    sets = [set().union(*map(terms_of, r.texts)) for r in rows]
    terms = {t: k for k, t in enumerate(sorted(set().union(*sets)))}
    shared = segments.sparkSession.sparkContext.broadcast(terms)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for term, (i, j) in _postings(row, shared.value).items():
                    held[term] += j - i
        known = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(held[known])], names=["term", "docs"])

    held = segments.select("terms", "starts").mapInArrow(count_documents, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    n_docs, n_terms = (x or 0 for x in segments.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    weights = np.zeros(len(terms), np.int64)
    for term, docs in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    return [r.item for r in rows], Queries(terms, [sorted(map(terms.__getitem__, s)) for s in sets], weights, n_docs, n_terms)


def rank_documents(segments: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` documents of an index with the highest scores above 0 for each of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id. Rows of `items` with the
    same id are one query with the terms of all their texts. Items without a term that a document holds get no
    rows. Items are searched for in blocks of bounded size, one after the other.
    """
    spark = segments.sparkSession
    texts = items.groupBy(F.col("item_id").alias("item")).agg(F.collect_set(F.col("text").cast("string")).alias("texts"))
    blocks = max(1, -(-texts.count() // BLOCK))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    schema = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    path = shared_dir(spark, "ranked")
    for block in range(blocks):
        names, queries = _block(texts, block, segments)
        shared = spark.sparkContext.broadcast(queries)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value.of]
            for batch in batches:
                for i in range(len(batch)):
                    lists = Lists(batch.slice(i, 1).to_pylist()[0], shared.value)
                    for q, (ids, scores) in enumerate(best):
                        more = lists.search(q, int(scores[-1]) if len(scores) == k else 1)
                        if len(more[0]):
                            best[q] = best_first(np.append(ids, more[0]), np.append(scores, more[1]), k)
            item = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
            columns = [item, *(np.concatenate([np.zeros(0, np.int64), *(b[c] for b in best)]) for c in (0, 1))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=schema.names)

        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = segments.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # One row for each item of the block.
        ids = spark.createDataFrame(list(enumerate(names)), T.StructType([schema["item"], T.StructField("item_id", items.schema["item_id"].dataType)]))
        ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
        shared.unpersist()
    return spark.read.parquet(path)
