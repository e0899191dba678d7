"""Toxic phrases made of ordinary words: runs of two and three words that toxic documents share.

Words that are harmless by themselves tell nothing, so phrases are counted as they stand in the running text. A
phrase's evidence is the difference between its log-likelihoods in toxic and in ordinary documents, divided by its
length. Discounted counts keep a phrase that few documents hold from weighing much. Phrases are told apart by
64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope.llm.batches import text_slices
from usagescope.llm.grams import words_of

#: Toxic documents that a phrase must stand in.
LEAST_DOCS = 3
DISCOUNT = 0.75
_REMEMBERED = 1 << 20
_SHIFT = 40
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of words, each made once."""

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def phrases_of(words: list[str]) -> np.ndarray:
    """The phrases of a text's words; the lowest bit is set for those of three words."""
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    with np.errstate(over="ignore"):
        two = (h[:-1] * _STEP) ^ (h[1:] >> np.uint64(1))
        three = ((two[:-1] * _STEP) ^ (h[2:] >> np.uint64(1))) | np.uint64(1)
    return np.concatenate([two & ~np.uint64(1), three])


@dataclass
class Phrases:
    """Phrases that toxic documents share, with the documents of each class (ordinary, toxic) that hold them."""

    keys: np.ndarray
    counts: np.ndarray
    docs: np.ndarray

    @cached_property
    def _likely(self) -> np.ndarray:
        """Whether any phrase begins with these bits, so that most others need no search."""
        likely = np.zeros(1 << (64 - _SHIFT), bool)
        likely[self.keys >> np.uint64(_SHIFT)] = True
        return likely

    def places(self, words: list[str]) -> np.ndarray:
        """Where the known phrases among a text's words stand in `keys`."""
        found = phrases_of(words)
        found = found[self._likely[found >> np.uint64(_SHIFT)]]
        if not len(found):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        return np.unique(at[self.keys[at] == found])

    def evidence(self, words: list[str], label: int | None = None) -> float:
        """The strongest evidence of a text's phrases, at least 0; with its `label`, by the counts of all other documents."""
        at = self.places(words)
        if not len(at):
            return 0.0
        counts, docs = self.counts[:, at].astype(float), self.docs.astype(float)
        if label is not None:
            counts[label] -= 1
            docs[label] -= 1
        # Without this document some phrases would not have been learnt.
        learnt = counts[1] >= LEAST_DOCS
        likelihood = np.log(np.maximum(counts[:, learnt], DISCOUNT) / np.maximum(docs, 1)[:, None])
        length = np.where(self.keys[at[learnt]] & np.uint64(1), 3, 2)
        return float(((likelihood[1] - likelihood[0]) / length).max(initial=0.0))

    def telling(self) -> Phrases:
        """Only the phrases that toxic documents hold at least twice as often as ordinary ones."""
        kept = self.counts[1] * max(1, self.docs[0]) >= 2 * self.counts[0] * max(1, self.docs[1])
        return Phrases(self.keys[kept], self.counts[:, kept], self.docs)


def learn_phrases(sample: DataFrame) -> Phrases:
    """Learn from `sample` (label: 0 or 1, text), a bounded number of documents; their phrases bound the result."""

    def list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = np.concatenate([np.zeros(0, np.uint64), *(np.unique(phrases_of(words_of(t))) for t in part.column("text").to_pylist())])
                key, docs = np.unique(found.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(docs)], names=["phrase", "docs"])

    toxic = sample.where("label = 1").select("text").mapInArrow(list_phrases, "phrase long, docs long")
    shared = toxic.groupBy("phrase").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS).toArrow()
    keys = np.sort(shared["phrase"].to_numpy().view(np.uint64))
    known = sample.sparkSession.sparkContext.broadcast(Phrases(keys, np.zeros((2, 0), np.int64), np.zeros(2, np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros((2, len(known.value.keys)), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist(), strict=True):
                    docs[label] += 1
                    counts[label, known.value.places(words_of(text))] += 1
        # The documents themselves are counted under the place behind the last phrase.
        label, at = np.nonzero(np.column_stack([counts, docs]))
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(at), pa.array(np.column_stack([counts, docs])[label, at])], names=["label", "at", "docs"])

    rows = sample.select("label", "text").mapInArrow(count, "label long, at long, docs long").groupBy("label", "at").agg(F.sum("docs").alias("docs")).toArrow()
    table = np.zeros((2, len(keys) + 1), np.int64)
    table[rows["label"].to_numpy(), rows["at"].to_numpy()] = rows["docs"].to_numpy()
    return Phrases(keys, table[:, :-1], table[:, -1]).telling()
