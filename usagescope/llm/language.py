"""Language of a text by multinomial naive Bayes over hashed character n-grams.

The n-grams lie within words and count their start and end as characters. Counts cover every text that has a
language. They live in 2**BITS slots for each language, so the matrix of log-probabilities that is sent to the
executors has a fixed number of columns however large the corpus is.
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
from usagescope.llm.grams import blocks, slots, word_grams, words_of

ORDER = 3
BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    logs: np.ndarray  # a row for each slot, a column for each language

    def scores(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        words = [words_of(t) for t in texts]
        place = {w: k for k, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        by_word = np.zeros((len(place) + 1, len(self.languages)))
        at = 0
        for block in blocks(place):
            grams, owner = word_grams(block, ORDER)
            first = np.searchsorted(owner, np.arange(len(block)))
            by_word[at : at + len(block)] = np.add.reduceat(self.logs[slots(grams, BITS)], first, dtype=np.float64)
            at += len(block)
        found, sure = [], np.zeros(len(texts))
        for k, (text, ws) in enumerate(zip(texts, words, strict=True)):
            if not self.languages or not any(map(str.isalpha, text or "")):
                found.append(UNKNOWN)
                continue
            total = self.prior + by_word[np.fromiter(map(place.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
            best = int(total.argmax())
            found.append(self.languages[best])
            sure[k] = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
        return found, sure


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by language and slot, summed over a whole partition; slot -1 counts texts."""
    counts: dict[str, np.ndarray] = {}
    texts: Counter[str] = Counter()
    for batch in batches:
        for part in text_slices(batch, "text"):
            used: dict[str, Counter[str]] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist(), strict=True):
                used.setdefault(lang, Counter()).update(words_of(text))
                texts[lang] += 1
            for lang, times in used.items():
                total = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for block in blocks(times):
                    grams, owner = word_grams(block, ORDER)
                    weights = np.array([times[w] for w in block])[owner]
                    total += np.bincount(slots(grams, BITS), weights=weights, minlength=1 << BITS).astype(np.int64)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        slot, n = np.append(at, -1), np.append(total[at], texts[lang])
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot), pa.array(n)], names=["lang", "slot", "n"])


def fit_language(docs: DataFrame) -> LanguageModel:
    """Learn from `docs` (text, lang). Rows without a text or a language teach nothing."""
    known = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    summed = known.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    # At most 2**BITS + 1 rows for each language come to the driver.
    table = summed.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    row = {lang: k for k, lang in enumerate(languages)}
    lang = np.array([row[x] for x in table["lang"].to_pylist()], np.int64)
    slot, n = table["slot"].to_numpy(), table["n"].to_numpy()
    grams = slot >= 0
    counts = np.full((1 << BITS, len(languages)), SMOOTHING)
    counts[slot[grams], lang[grams]] += n[grams]
    texts = np.zeros(len(languages))
    texts[lang[~grams]] = n[~grams]
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """`docs` (text and any other columns) with lang_pred and its probability lang_score.

    A text that is null or has no letter, and any text if the model knows no language, is `und` with score 0.
    Equally likely languages are decided by name. Input columns with the names of added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return add_columns(docs, "text", added, lambda texts: list(shared.value.scores(texts)), keep_text)
