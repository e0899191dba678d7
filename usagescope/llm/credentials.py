"""Secrets in texts: known forms by pattern, and others by a convolutional network over their characters.

Assigned passwords and tokens, access keys and long hexadecimal strings have forms of their own. Every other
long word is a candidate. A small network reads it with the characters around it and tells how much it looks
like a secret. The network learns from labelled findings, by default those that the known forms make in the
texts themselves. Half of what it learns from hides the surroundings, so that neither a telling name nor a
telling value is needed. It starts from a part of the findings that has as many of both classes as there are, and
is then fitted to all of them, group by group. A logistic curve, fitted on all findings kept aside, turns scores into
probabilities, and the threshold is one that finds a stated share of the secrets kept aside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns, text_slices
from usagescope.llm.calibration import logistic_curve
from usagescope.sources.storage import checkpoint_root

KINDS = ("assign", "access", "hex")
OTHER = "other"

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([a-z0-9+/_.=-]++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}+")
_HEX = re.compile(r"[0-9a-f]{16,}+")
_SHORTEST = 12
_CANDIDATE = re.compile(r"""[^\s"'`<>(){}\[\],;|=:]{12,}+={0,2}""")

#: Labelled findings of each class that the network starts from, at most, before it learns from all.
START = 8_192
_BUCKETS = 64
#: About so many findings are learnt from one after another; the networks of all such groups are averaged.
GROUP = 1 << 14
#: One in so many findings is kept aside.
_ASIDE = 4
#: Share of the known secrets kept aside that the threshold must find, and of ordinary words that may pass as well.
RECALL = 0.98
FALSE_ALARMS = 0.001

#: Characters before, in and behind a candidate that the network sees at once; longer candidates are read in parts.
BEFORE, INSIDE, BEHIND = 24, 48, 24
_WIDTH, _EMBED, _FILTERS = 5, 8, 32
_CLASSES = 129
#: Where the filters' maxima are taken: over the surroundings before, over the candidate, and behind it.
_REGIONS = (0, BEFORE - _WIDTH // 2, BEFORE + INSIDE - _WIDTH // 2, BEFORE + INSIDE + BEHIND - _WIDTH + 1)
_AT_ONCE = 1024


def known_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the value of every secret of a known form, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _SHORTEST]
    found += [(kind, *m.span(), m.start()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every long word, without the full stop or mark behind it."""
    for m in _CANDIDATE.finditer(text):
        end = m.end() - len(m[0]) + len(m[0].rstrip(".!?"))
        if end - m.start() >= _SHORTEST:
            yield m.start(), end


def _labelled(text: str) -> Iterator[tuple[int, int, bool]]:
    """The candidates of a text, and whether each overlaps the value of a secret of a known form."""
    values, k, reach = sorted((value, end) for _, _, end, value in known_secrets(text)), 0, 0
    for start, end in candidates(text):
        while k < len(values) and values[k][0] < end:
            reach = max(reach, values[k][1])
            k += 1
        yield start, end, reach > start


def windows(text: str, start: int, end: int) -> list[str]:
    """What the network sees of a candidate: each part of it between the characters before and behind the whole."""
    before, behind = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[end : end + BEHIND].ljust(BEHIND, "\0")
    return [before + text[i : min(end, i + INSIDE)].ljust(INSIDE, "\0") + behind for i in range(start, end, INSIDE)]


def _codes(seen: list[str]) -> np.ndarray:
    """One row of character classes for each window; all characters beyond ASCII are one class."""
    codes = np.frombuffer("".join(seen).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(codes, _CLASSES - 1).astype(np.int64).reshape(len(seen), BEFORE + INSIDE + BEHIND)


@dataclass
class CharacterNet:
    """Character embeddings, one layer of filters, their maxima in three regions, and a weighted sum of these."""

    embed: np.ndarray
    filters: np.ndarray  # width, embedding, filter
    bias: np.ndarray
    weights: np.ndarray  # region, filter
    offset: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharacterNet:
        shapes = ((_CLASSES, _EMBED), (_WIDTH, _EMBED, _FILTERS), (_FILTERS,), (3, _FILTERS), (1,))
        scales = (0.5, (_WIDTH * _EMBED) ** -0.5, 0.0, (3 * _FILTERS) ** -0.5, 0.0)
        return cls(*(scale * rng.standard_normal(shape) for shape, scale in zip(shapes, scales, strict=True)))

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.weights, self.offset]

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in each region, and its place."""
        answers = sum((self.embed @ f)[codes[:, k : k + _REGIONS[-1]]] for k, f in enumerate(self.filters))
        place = np.stack([a + answers[:, a:b].argmax(axis=1) for a, b in zip(_REGIONS, _REGIONS[1:], strict=False)], axis=1)
        return np.take_along_axis(answers, place, axis=1) + self.bias, place

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The log-odds of each window; positive if it looks like a secret."""
        parts = [codes[i : i + _AT_ONCE] for i in range(0, len(codes), _AT_ONCE)]
        return np.concatenate([np.zeros(0), *(np.einsum("nrf,rf->n", np.maximum(self._pooled(p)[0], 0), self.weights) + self.offset for p in parts)])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss, in the order of `parameters`."""
        pooled, place = self._pooled(codes)
        active = np.maximum(pooled, 0)
        wrong = (1 / (1 + np.exp(-np.clip(np.einsum("nrf,rf->n", active, self.weights) + self.offset, -30, 30))) - labels) / len(labels)
        back = wrong[:, None, None] * self.weights * (pooled > 0)
        seen = codes[np.arange(len(codes))[:, None, None, None], place[..., None] + np.arange(_WIDTH)]  # window, region, filter, width
        filters = np.einsum("nrf,nrfke->kef", back, self.embed[seen], optimize=True)
        # What each character class gets from each filter at each of its places.
        at = (seen * _WIDTH + np.arange(_WIDTH)) * _FILTERS + np.arange(_FILTERS)[:, None]
        pull = np.bincount(at.ravel(), np.broadcast_to(back[..., None], at.shape).ravel(), _CLASSES * _WIDTH * _FILTERS)
        embed = np.einsum("ckf,kef->ce", pull.reshape(_CLASSES, _WIDTH, _FILTERS), self.filters)
        return [embed, filters, back.sum(axis=(0, 1)), np.einsum("n,nrf->rf", wrong, active), wrong.sum(keepdims=True)]


def train(
    codes: np.ndarray, labels: np.ndarray, start: CharacterNet | None = None, epochs: int = 6, batch: int = 128, rate: float = 0.01
) -> CharacterNet:
    """A network fitted by Adam, from a random one or a copy of `start`; every second window is learnt with its surroundings hidden."""
    rng = np.random.default_rng(0)
    net = CharacterNet(*(p.copy() for p in start.parameters())) if start else CharacterNet.new(rng)
    first, second, step = *([np.zeros_like(p) for p in net.parameters()] for _ in range(2)), 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // batch)):
            seen = codes[at]
            seen[::2, :BEFORE] = seen[::2, BEFORE + INSIDE :] = 0
            step += 1
            for p, m, v, g in zip(net.parameters(), first, second, net.gradients(seen, labels[at]), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


@dataclass
class SecretModel:
    """`net` is None if there was nothing to learn from; then only known forms are found."""

    net: CharacterNet | None = None
    slope: float = 0.0
    offset: float = 0.0
    threshold: float = field(default=1.0)

    def probabilities(self, seen: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.net.scores(_codes(seen)) + self.offset, -50, 50)))


def label_findings(docs: DataFrame) -> DataFrame:
    """Labelled findings in `docs` (text): `seen` is a candidate with its surroundings, `secret` tells its class.

    A candidate is a secret if it has a known form, and else counts as an ordinary word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = {
                    (seen, int(secret))
                    for text in part.column("text").to_pylist()
                    for start, end, secret in _labelled(text or "")
                    for seen in windows(text, start, end)
                }
                hashes = [xxhash.xxh64_intdigest(seen.encode()) >> 1 for seen, _ in found]
                columns = [pa.array(hashes, pa.int64()), pa.array([s for s, _ in found], pa.string()), pa.array([k for _, k in found], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "seen", "secret"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "hash long, seen string, secret int")


def _first_net(learnt: DataFrame) -> CharacterNet:
    """A network fitted to the START findings of each class with the smallest hashes in their buckets."""
    bucket = F.pmod(F.expr(f"hash div {_ASIDE}"), F.lit(_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("secret", bucket).orderBy("hash", "seen"))
    drawn = learnt.withColumn("rank", rank).where(F.col("rank") <= START // _BUCKETS).select("hash", "seen", "secret").toArrow()
    drawn = drawn.sort_by([("hash", "ascending"), ("seen", "ascending"), ("secret", "ascending")])
    return train(_codes(drawn["seen"].to_pylist()), drawn["secret"].to_numpy())


def _fit_to_all(learnt: DataFrame, n: int, start: CharacterNet) -> CharacterNet:
    """The mean of the networks that groups of findings make of `start`, which together hold all `n` findings."""

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hash", "ascending"), ("seen", "ascending"), ("secret", "ascending")])
        net = train(_codes(group["seen"].to_pylist()), group["secret"].to_numpy(), start, epochs=1, rate=0.001)
        return pa.table({"n": pa.array([len(group)], pa.int64()), "net": pa.array([np.concatenate([p.ravel() for p in net.parameters()])], pa.list_(pa.float64()))})

    group = F.pmod(F.expr(f"hash div {_ASIDE}"), F.lit(1 + n // GROUP))
    nets = learnt.groupBy(group).applyInArrow(learn, "n long, net array<double>")
    # Rounded, because the order in which Spark adds up is not fixed.
    mean = F.round(F.sum(F.col("n") * F.col("value")) / F.sum("n"), 9).alias("mean")
    values = nets.select("n", F.posexplode("net").alias("place", "value")).groupBy("place").agg(mean).toArrow().sort_by("place")["mean"].to_numpy()
    shapes = [p.shape for p in start.parameters()]
    parts = np.split(values, np.cumsum([p.size for p in start.parameters()])[:-1])
    return CharacterNet(*(part.reshape(shape).astype(np.float32) for part, shape in zip(parts, shapes, strict=True)))


def _score_counts(aside: DataFrame, net: CharacterNet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores in hundredths, classes, and how many of the findings have both, by score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.rint(net.scores(_codes(batch.column("seen").to_pylist())) * 100).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column("secret")], names=["score", "secret"])

    counted = aside.select("seen", "secret").mapInArrow(run, "score long, secret int").groupBy("score", "secret").agg(F.count("*").alias("n"))
    counted = counted.toArrow().sort_by([("score", "ascending"), ("secret", "ascending")])
    return counted["score"].to_numpy() / 100, counted["secret"].to_numpy(), counted["n"].to_numpy()


def _quantile(values: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The smallest of the rising `values` that so large a share of all does not exceed."""
    total = np.cumsum(counts)
    return float(values[min(np.searchsorted(total, share * total[-1]), len(values) - 1)])


def fit_secrets(findings: DataFrame) -> SecretModel:
    """Learn from all `findings` (hash, seen, secret); copies count once.

    A quarter of them is kept aside for the curve and the threshold.
    """
    checkpoint_root(findings.sparkSession)
    findings = findings.select("hash", "seen", "secret").distinct().checkpoint()
    is_aside = F.col("hash") % _ASIDE == 0
    counts = {(r["aside"], r["secret"]): r["count"] for r in findings.groupBy(is_aside.alias("aside"), "secret").count().collect()}
    if len(counts) < 4 or min(counts[True, k] + counts[False, k] for k in (0, 1)) < 8:
        return SecretModel()
    learnt = findings.where(~is_aside)
    net = _fit_to_all(learnt, counts[False, 0] + counts[False, 1], _first_net(learnt))
    scores, labels, n = _score_counts(findings.where(is_aside), net)
    (slope,), offset = logistic_curve(scores[:, None], labels.astype(float), n)
    # Any lower threshold finds more of the secrets; between both bounds the middle is the safest.
    highest, lowest = (slope * _quantile(scores[labels == k], n[labels == k], share) + offset for k, share in ((1, 1 - RECALL), (0, 1 - FALSE_ALARMS)))
    threshold = min(highest, (highest + lowest) / 2)
    if lowest > highest:
        threshold = highest
    return SecretModel(net, float(slope), offset, float(1 / (1 + np.exp(-np.clip(threshold, -50, 50)))))


def find_all(texts: list[str | None], model: SecretModel) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end of all secrets of each text, by start and then kind."""
    found = [[(kind, start, end) for kind, start, end, _ in known_secrets(t)] for t in texts]
    if model.net is None:
        return found
    places = [(i, start, end) for i, t in enumerate(texts) if t for start, end, secret in _labelled(t) if not secret]
    seen = [windows(texts[i], start, end) for i, start, end in places]
    likely = model.probabilities([w for parts in seen for w in parts]) >= model.threshold
    at = 0
    for (i, start, end), parts in zip(places, seen, strict=True):
        if likely[at : at + len(parts)].any():
            found[i].append((OTHER, start, end))
        at += len(parts)
    order = {kind: k for k, kind in enumerate((*KINDS, OTHER))}
    return [sorted(spans, key=lambda x: (x[1], order[x[0]])) for spans in found]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """`docs` without the text, with the array column secrets: kind, start and end (code points, end exclusive).

    Spans are ordered by start and then kind (assign, access, hex, other). A null text has none. An input column
    named secrets is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts: list[str | None]) -> list[list]:
        return [[[{"kind": k, "start": i, "end": j} for k, i, j in spans] for spans in find_all(texts, shared.value)]]

    return add_columns(docs, "text", T.StructType([T.StructField("secrets", SPANS)]), make, limit=1 << 20)
