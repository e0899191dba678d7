"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary documents.

Both models predict the characters of a word from the three before them. They differ only in the counts of
the highest order; below it they share one backoff distribution, built from how many different contexts a
character follows. An expression that neither class has shown therefore scores the same in both, and variants
of a known expression inherit its evidence. An expression's evidence is the difference of its two
log-likelihoods divided by its length, and a document is as toxic as its most toxic expression, so that one
insult counts the same in a note and in a book. Phrases whose words are harmless by themselves are a second
kind of evidence, counted over the running text (see `phrases`). A logistic curve weighs both.

The counts cover every labelled document. They live in 2**BITS hashed slots, which bounds the model that is
sent to the executors whatever the corpus holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns, text_slices
from usagescope.llm.calibration import logistic_curve
from usagescope.llm.grams import blocks, slots, word_grams, words_of
from usagescope.llm.phrases import Phrases, learn_phrases

ORDER = 4
BITS = 20
DISCOUNT = 0.75
#: At most so many documents of each class are scored by the counts of all others, to learn what evidence means.
#: Their phrases are those that the model knows.
CALIBRATION_DOCS = 20_000

_COUNTS = ["ordinary", "toxic"]


@dataclass
class Ratios:
    """Log-likelihood of toxic over ordinary, by slot of a character with its context, or of the context."""

    seen: np.ndarray
    known: np.ndarray
    unseen: np.ndarray

    def evidence(self, texts: list[list[str]]) -> np.ndarray:
        """Of the words of each text, the largest ratio for a character; 0 for a text without words."""
        words = list(map(set, texts))
        of: dict[str, float] = {}
        for block in blocks(set().union(*words)):
            grams, owner = word_grams(block, ORDER)
            at = slots(grams, BITS)
            ratio = np.where(self.known[at], self.seen[at], self.unseen[slots(grams[:, :-1], BITS)])
            total = np.bincount(owner, weights=ratio, minlength=len(block))
            of.update(zip(block, (total / np.bincount(owner)).tolist(), strict=True))
        return np.array([max(map(of.__getitem__, w), default=0.0) for w in words])


@dataclass
class ToxicityModel:
    ratios: Ratios
    phrases: Phrases
    slopes: np.ndarray
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        words = list(map(words_of, texts))
        evidence = np.stack([self.ratios.evidence(words), np.array(list(map(self.phrases.evidence, words)))], axis=1)
        return 1 / (1 + np.exp(-np.clip(evidence @ self.slopes + self.offset, -50, 50)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that use each character in its context, by class, summed over a whole partition."""
    counts = np.zeros((len(_COUNTS), 1 << BITS), np.int64)
    gram = np.zeros((1 << BITS, ORDER), np.uint32)
    for batch in batches:
        for part in text_slices(batch, "text"):
            used = [Counter() for _ in _COUNTS]
            for text, label in zip(*(part.column(c).to_pylist() for c in ("text", "label")), strict=True):
                used[label].update(set(words_of(text)))
            for block in blocks(set().union(*used)):
                grams, owner = word_grams(block, ORDER)
                at = slots(grams, BITS)
                gram[at] = grams
                for k, by_word in enumerate(used):
                    n = np.array([by_word[w] for w in block])
                    counts[k] += np.bincount(at, weights=n[owner], minlength=1 << BITS).astype(np.int64)
    at = np.flatnonzero(counts.any(axis=0))
    columns = [pa.array(at), *(pa.array(gram[at, j].astype(np.int64)) for j in range(ORDER)), *(pa.array(c[at]) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, names=["slot", *(f"c{j}" for j in range(ORDER)), *_COUNTS])


def _shared_backoff(grams: np.ndarray) -> np.ndarray:
    """Probability of a character after shorter and shorter contexts, from the variety of what precedes it."""
    n = 1 << BITS
    lower = np.full(len(grams), 1.0 / max(1, len(np.unique(grams[:, -1]))))
    for k in range(1, ORDER):
        # Distinct windows one longer than k: each is one context in which the k last characters occur.
        _, first = np.unique(slots(grams[:, -k - 1 :], BITS), return_index=True)
        variety = np.bincount(slots(grams[first, -k:], BITS), minlength=n)
        here, context = slots(grams[:, -k:], BITS), slots(grams[:, -k:-1], BITS)
        shorter, at = np.unique(here, return_index=True)
        total = np.bincount(context[at], weights=variety[shorter], minlength=n)
        kinds = np.bincount(context[at], minlength=n)
        lower = (np.maximum(variety[here] - DISCOUNT, 0) + DISCOUNT * kinds[context] * lower) / np.maximum(total[context], 1)
    return np.maximum(lower, 1e-12)


def _probability(counts: np.ndarray, total: np.ndarray, kinds: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Of characters counted so often in contexts with these totals and so many kinds of followers."""
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + _left(total, kinds) * shared


def _left(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)


@dataclass
class Counts:
    """What the labelled documents show, by slot; the first axis of counts, total and kinds is the class."""

    known: np.ndarray
    context: np.ndarray  # slot of the character's context
    shared: np.ndarray
    counts: np.ndarray
    total: np.ndarray  # by slot of a context, as are kinds
    kinds: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, by_class: np.ndarray) -> Counts:
        n = 1 << BITS
        at, before = slots(grams, BITS), slots(grams[:, :-1], BITS)
        known, context, shared, counts = np.zeros(n, bool), np.zeros(n, np.int32), np.ones(n), np.zeros((2, n), np.int64)
        known[at], context[at], shared[at], counts[:, at] = True, before, _shared_backoff(grams), by_class
        total = np.stack([np.bincount(before, weights=c, minlength=n) for c in by_class])
        kinds = np.stack([np.bincount(before[c > 0], minlength=n) for c in by_class])
        return cls(known, context, shared, counts, total, kinds)

    def ratios(self) -> Ratios:
        ordinary, toxic = (np.log(_probability(c, t[self.context], k[self.context], self.shared)) for c, t, k in zip(self.counts, self.total, self.kinds, strict=True))
        unseen = np.log(_left(self.total[1], self.kinds[1])) - np.log(_left(self.total[0], self.kinds[0]))
        return Ratios((toxic - ordinary).astype(np.float32), self.known, unseen.astype(np.float32))

    def evidence_without(self, words: list[str], label: int) -> float:
        """The evidence of a counted document, by the counts of all others."""
        words = list(set(words))
        if not words:
            return 0.0
        grams, owner = word_grams(words, ORDER)
        slot, window, own = np.unique(slots(grams, BITS), return_inverse=True, return_counts=True)
        context = self.context[slot]
        _, group = np.unique(context, return_inverse=True)
        logs = []
        for k in range(2):
            counts, total, kinds = self.counts[k, slot], self.total[k, context], self.kinds[k, context]
            if k == label:
                counts = counts - own
                total = total - np.bincount(group, weights=own)[group]
                kinds = kinds - np.bincount(group, weights=counts == 0)[group]
            logs.append(np.log(_probability(counts, total, kinds, self.shared[slot])))
        return float((np.bincount(owner, weights=(logs[1] - logs[0])[window]) / np.bincount(owner)).max())


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic: 0 or 1).

    Rows without a doc_id, a text or a label teach nothing. Without labelled rows of both classes the model
    gives every document the score of the class that it knows, or 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    # Labels grow with the corpus, so the join shuffles at every size instead of sending them to all executors.
    labelled = texts.join(known.hint("merge"), "doc_id").select("text", "label")

    schema = ", ".join(f"{c} long" for c in ["slot", *(f"c{j}" for j in range(ORDER)), *_COUNTS])
    counted = labelled.mapInArrow(_count, schema)
    summed = counted.groupBy("slot").agg(
        F.min(F.struct(*(f"c{j}" for j in range(ORDER)))).alias("gram"), *(F.sum(c).alias(c) for c in _COUNTS)
    )
    # At most 2**BITS rows come to the driver, whatever the size of the corpus.
    rows = summed.select(*(F.col(f"gram.c{j}").cast("int") for j in range(ORDER)), *_COUNTS).toArrow()
    columns = [c.to_numpy() for c in rows.columns]
    grams = np.stack(columns[:ORDER], axis=1).astype(np.uint32)
    counts = Counts.of(grams, np.stack(columns[ORDER:]))

    # The sample is drawn from ids alone, by class, so that it has toxic documents however rare they are.
    ids = texts.select("doc_id").distinct().join(known.hint("merge"), "doc_id")
    size = {r.label: r["count"] for r in ids.groupBy("label").count().collect()}
    drawn = [ids.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(CALIBRATION_DOCS) for k in (0, 1)]
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("label", "text")
    phrases = learn_phrases(sample)
    seen = _calibration(sample, counts, phrases).toArrow()
    evidence = np.stack([seen[c].to_numpy() for c in ("words", "phrases")], axis=1)
    slopes, offset = logistic_curve(evidence, seen["label"].to_numpy().astype(float))
    if len(size) == 2:
        # The curve knows the classes by their shares of the sample; their shares of all labelled documents count.
        offset += float(np.log(size[1] / min(size[1], CALIBRATION_DOCS)) - np.log(size[0] / min(size[0], CALIBRATION_DOCS)))
    return ToxicityModel(counts.ratios(), phrases, slopes, offset)


def _calibration(sample: DataFrame, counts: Counts, phrases: Phrases) -> DataFrame:
    """The label of each document of `sample` (label, text), and its evidence by the counts of all others."""
    shared = sample.sparkSession.sparkContext.broadcast((counts, phrases))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, phrases = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = list(zip(map(words_of, part.column("text").to_pylist()), part.column("label").to_pylist(), strict=True))
                evidence = [pa.array([of(*row) for row in rows], pa.float64()) for of in (counts.evidence_without, phrases.evidence)]
                yield pa.RecordBatch.from_arrays([part.column("label"), *evidence], names=["label", "words", "phrases"])

    return sample.mapInArrow(run, "label int, words double, phrases double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """`docs` (text and any other columns) with the column toxicity, from 0 to 1.

    Null and empty texts hold no expression and get the score of no evidence. The text itself is returned only
    if `keep_text`. An input column named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("toxicity", T.DoubleType())])
    return add_columns(docs, "text", added, lambda texts: [shared.value.scores(texts)], keep_text)
