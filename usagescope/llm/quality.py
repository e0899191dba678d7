"""Quality of documents by attention over their passages.

A document is a bag of passages, and only the bag has a label. Every passage is encoded as figures about its
characters, words and repetitions. Words that good or bad documents prefer add to this: how much each is worth is
learnt from one half of the labelled documents for the other, so that no document vouches for its own words. Gated attention gives each passage a weight, and the weighted mean of the
passages, with the weights learnt from the document labels, is scored. A few bad passages can therefore
decide on a long text, and every passage of a text takes part.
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

PASSAGE_WORDS = 100
#: Labelled documents that the model is fitted on, at most; they are drawn by a hash of doc_id.
SAMPLE_DOCS = 6_000
#: A word is worth something if so many of them hold it.
WORD_DOCS = 5
HIDDEN = 16
STEPS = 600
RATE = 0.02
PULL = 1e-4

#: Classes of bytes whose shares describe a passage: upper case, lower case, digits, line ends, beyond ASCII, and signs.
_SIGNS = b"""!?.,;:'"-|#*&%$@=+<>(){}[]/\\_~^`"""
_CLASS = np.zeros(256, np.int64)
_CLASS[[*range(65, 91)]] = 1
_CLASS[[*range(97, 123)]] = 2
_CLASS[[*range(48, 58)]] = 3
_CLASS[10] = 4
_CLASS[128:] = 5
for _k, _sign in enumerate(_SIGNS):
    _CLASS[_sign] = 6 + _k
CLASSES = 6 + len(_SIGNS)
FEATURES = CLASSES + 10


def encode(texts: list[str | None], worth: dict[bytes, np.ndarray], halves: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A row of figures for every passage of every text, and the number of passages of each text (1 at least).

    `worth` has two values for each word, one from either half of the labelled documents. `halves` names the one
    that each text may use; without it both count.
    """
    split = [t.encode().split() if t else [] for t in texts]
    words = [w for ws in split for w in ws]
    sizes = np.array([len(ws) for ws in split], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    total = int(passages.sum())
    out = np.zeros((total, FEATURES))
    if not words:
        return out, passages
    before = np.cumsum(sizes) - sizes
    within = np.arange(len(words)) - np.repeat(before, sizes)
    passage = np.repeat(np.cumsum(passages) - passages, sizes) + within // PASSAGE_WORDS
    n = np.maximum(np.bincount(passage, minlength=total), 1)

    chars = np.frombuffer(b"".join(words), np.uint8)
    long = np.fromiter(map(len, words), np.int64, len(words))
    kinds = np.bincount(np.repeat(passage, long) * CLASSES + _CLASS[chars], minlength=total * CLASSES).reshape(total, CLASSES)
    out[:, :CLASSES] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))

    mean = np.bincount(passage, weights=long, minlength=total) / n
    spread = np.sqrt(np.maximum(np.bincount(passage, weights=long**2, minlength=total) / n - mean**2, 0))
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    together = passage[1:] == passage[:-1]
    same = np.bincount(passage[1:][together & (ids[1:] == ids[:-1])], minlength=total) / n
    # Words that the passage or the whole text has already used.
    doc = np.repeat(np.arange(len(texts)), sizes)
    again = []
    for owner in (passage, doc):
        _, first = np.unique(owner * len(number) + ids, return_index=True)
        new = np.zeros(len(words), bool)
        new[first] = True
        again.append(1 - np.bincount(passage[new], minlength=total) / n)
    # Words of one or two bytes, and the passage's length.
    short = np.bincount(passage[long <= 2], minlength=total) / n
    nothing = np.zeros(2)
    values = np.array([worth.get(w, nothing) for w in number])
    value = values.mean(axis=1)[ids] if halves is None else values[ids, np.array(halves)[doc]]
    usual, best, worst = np.bincount(passage, weights=value, minlength=total) / n, np.zeros(total), np.zeros(total)
    np.maximum.at(best, passage, value)
    np.minimum.at(worst, passage, value)
    out[:, CLASSES:] = np.stack([np.log1p(mean), np.log1p(spread), same, *again, short, np.log1p(n) / 5, usual, best, worst], axis=1)
    return out, passages


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    worth: dict[bytes, np.ndarray]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows, passages = encode(texts, self.worth)
        return _forward(self.weights, (rows - self.mean) / self.scale, np.cumsum(passages) - passages, passages)[0]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of the bags of passages that start at the rows `first`, and what their gradient needs."""
    hidden = np.maximum(x @ w["encode"] + w["encode_bias"], 0)
    content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-np.clip(hidden @ w["gate"], -30, 30)))
    raw = (content * gate) @ w["attend"]
    top = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), passages))
    share = top / np.repeat(np.add.reduceat(top, first), passages)
    bag = np.add.reduceat(share[:, None] * hidden, first)
    score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
    return score, bag, share, hidden, content, gate


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    first = np.cumsum(passages) - passages
    score, bag, share, hidden, content, gate = _forward(w, x, first, passages)
    error = (score - label) / len(label)
    to_bag = np.repeat(error[:, None] * w["score"], passages, axis=0)
    pull = (to_bag * hidden).sum(axis=1)
    raw = share * (pull - np.repeat(np.add.reduceat(share * pull, first), passages))
    to_content = raw[:, None] * w["attend"] * gate * (1 - content**2)
    to_gate = raw[:, None] * w["attend"] * content * gate * (1 - gate)
    to_hidden = (share[:, None] * to_bag + to_content @ w["content"].T + to_gate @ w["gate"].T) * (hidden > 0)
    return {
        "encode": x.T @ to_hidden,
        "encode_bias": to_hidden.sum(axis=0),
        "content": hidden.T @ to_content,
        "gate": hidden.T @ to_gate,
        "attend": (content * gate).T @ raw,
        "score": bag.T @ error,
        "score_bias": error.sum(keepdims=True),
    }


def _train(x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Adam over all bags at once, from fixed starting weights."""
    rng = np.random.default_rng(7)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": HIDDEN, "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": HIDDEN, "score": HIDDEN, "score_bias": 1}
    w = {k: rng.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in _gradient(w, x, passages, label).items():
            g = g + PULL * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            w[k] = w[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return w


def _worth_of_words(sample: DataFrame) -> dict[bytes, np.ndarray]:
    """How much more often good documents hold each word than bad ones, by half of `sample` (half, label, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                held: Counter[tuple[bytes, int]] = Counter()
                for half, label, text in zip(*(part.column(c).to_pylist() for c in ("half", "label", "text")), strict=True):
                    # The empty word stands for the document itself.
                    held.update((w, 2 * half + int(label)) for w in {b"", *text.encode().split()})
                word, part_of = zip(*held, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(part_of), pa.array(list(held.values()))], names=["word", "part", "docs"])

    parts = [F.sum(F.when(F.col("part") == k, F.col("docs")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    rows = sample.mapInArrow(count, "word binary, part long, docs long").groupBy("word").agg(*parts).where(F.col("n0") + F.col("n1") + F.col("n2") + F.col("n3") >= WORD_DOCS)
    table = rows.toArrow()
    counts = np.stack([table[f"n{k}"].to_numpy() for k in range(4)], axis=1).reshape(-1, 2, 2)
    words = table["word"].to_pylist()
    if b"" not in words:
        return {}
    share = np.log((counts + 1) / (counts[words.index(b"")] + 2))
    return dict(zip(words, share[:, :, 1] - share[:, :, 0], strict=True))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, quality: 0 or 1), at most SAMPLE_DOCS of them.

    Rows without a doc_id, a text or a label teach nothing. Without any labelled row every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    # The sample is drawn from ids alone; its size bounds what is joined with the texts.
    ids = docs.where("text is not null").select("doc_id").distinct()
    drawn = ids.join(known, "doc_id").orderBy(F.xxhash64("doc_id", F.lit("quality")), "doc_id").limit(SAMPLE_DOCS)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")

    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int").alias("half")
    sample = texts.join(F.broadcast(drawn), "doc_id").select(half, "label", "text")
    worth = _worth_of_words(sample)
    shared = docs.sparkSession.sparkContext.broadcast(worth)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, count = encode(part.column("text").to_pylist(), shared.value, [1 - h for h in part.column("half").to_pylist()])
                found = [p.ravel().tolist() for p in np.split(rows, np.cumsum(count)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.list_(pa.float64()))], names=["label", "passages"])

    table = sample.mapInArrow(passages, "label double, passages array<double>").toArrow()
    bags = [np.array(p).reshape(-1, FEATURES) for p in table["passages"].to_pylist()]
    if not bags:
        zero = {"encode": np.zeros((FEATURES, 1)), "encode_bias": np.zeros(1), "content": np.zeros((1, 1)), "gate": np.zeros((1, 1))}
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), zero | {"attend": np.zeros(1), "score": np.zeros(1), "score_bias": np.zeros(1)}, {})
    x = np.concatenate(bags)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-2
    return QualityModel(mean, scale, _train((x - mean) / scale, np.array(list(map(len, bags))), table["label"].to_numpy()), worth)


def score_quality(docs: DataFrame, model: QualityModel, keep_text: bool = False) -> DataFrame:
    """`docs` (text and any other columns) with the column quality, from 0 to 1.

    Null and empty texts are one passage without words. An input column named quality is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("quality", T.DoubleType())])
    return add_columns(docs, "text", added, lambda texts: [shared.value.scores(texts)], keep_text)
