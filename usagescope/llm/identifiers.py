"""Personal identifiers in texts: known forms by pattern, and unseen ones by the contexts that they share.

E-mail addresses, IP addresses, card and phone numbers have a form of their own and are the seeds. The one or two
words before or behind them are lexical patterns ("write to ...", "... is my number"). Patterns and whatever stands
in them, identifiers or not, form a graph, in which confidence passes to and fro: a pattern is trusted as far as
the words in it are known to be personal, and a word as far as its patterns are trusted and it stands in them
rather than elsewhere. What stands in a strongly trusted pattern, or between two trusted ones, is found as an
identifier of no known form, whatever its characters. Ordinary words, which the graph tells by their other places,
are left alone.

Patterns are kept as text, and their number has no bound, so they stay in tables. Executors get a filter of fixed size
that passes all of them and little else. What it passes in the texts is then joined with the tables.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import add_columns, free_name, text_slices
from usagescope.sources.storage import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

# Runs of digits are taken whole, so that no text is scanned again from the middle of a run.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

_TOKEN = re.compile(r"\S+")

_EDGES = "\"'`.,;:!?()[]{}<>"
#: Marks a known identifier among the words; no word holds a line break.
_SEED = "\n"

#: A pattern has so many characters at most, and an identifier so many words.
_LONGEST = 64
_RUN = 4

ROUNDS = 3
#: A pattern needs so many different identifiers, and one in so many of its places must hold a known one.
SUPPORT = 5
RARELY = 20
#: From this confidence on a pattern is trusted together with one on the other side, or alone.
TRUST = 0.8
STRONG = 0.9
#: Bits of a filter. With more entries it passes more that is none, which costs time but changes no result.
FILTER_BITS = 1 << 26


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def known_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of every identifier of a known form, by kind and then place."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", at - local, end))
        # No address reaches back over an @.
        end = max(at + 1, end)
        at = text.find("@", end)
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


class Filter:
    """Passes every text that it was made of, and a few others."""

    def __init__(self, entries: DataFrame) -> None:
        """`entries` has one column of texts. However many there are, the driver gets FILTER_BITS at most."""
        place = F.xxhash64(entries[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
        bit = F.expr("shiftleft(1, cast(place % 8 as int))")
        cells = entries.select(place.alias("place")).groupBy(F.expr("cast(place div 8 as int)").alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.cells = np.zeros(FILTER_BITS // 8, np.uint8)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def passed(self, texts: Iterable[str]) -> set[str]:
        texts, last = list(texts), 8 * len(self.cells) - 1
        # The seed that Spark's own function has.
        places = np.fromiter((xxhash.xxh64_intdigest(t.encode(), 42) & last for t in texts), np.int64, len(texts))
        return set(compress(texts, (self.cells[places >> 3] >> (places & 7) & 1).tolist()))


@dataclass(frozen=True)
class Contexts:
    """What tells identifiers: `clues` (clue, trust) are trusted patterns, and ordinary words that stand in them too.

    An ordinary word is named by `_ordinary` and has no trust. Both are None if there is no trusted pattern.
    """

    clues: DataFrame | None = None
    likely: Filter | None = None


def _key(words: str) -> int:
    return xxhash.xxh64_intdigest(words.encode()) >> 1


def _ordinary(word: str) -> str:
    return f"={_key(word)}"


def _gaps(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Stretches of text without known identifiers, each with the end of the identifier that follows it."""
    at = 0
    for start, end in sorted((i, j) for _, i, j in known):
        if start >= at:
            yield at, start, end
        at = max(at, end)
    yield at, len(text), len(text)


def _words(text: str, known: list[tuple[str, int, int]]) -> list[str]:
    """The words in lower case without punctuation around them; a known identifier is one word, with a mark."""
    words = []
    for at, start, end in _gaps(text, known):
        words += [bare for w in text[at:start].lower().split() if (bare := w.strip(_EDGES))]
        if start < end:
            words.append(_SEED + text[start:end])
    return words


def _places(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Start and end of each of the `_words`."""
    places = []
    for at, start, end in _gaps(text, known):
        for token in _TOKEN.finditer(text, at, start):
            if bare := token[0].strip(_EDGES):
                left = token.start() + len(token[0]) - len(token[0].lstrip(_EDGES))
                places.append((left, left + len(bare)))
        if start < end:
            places.append((start, end))
    return places


def _before(words: list[str], i: int) -> list[str]:
    """The patterns that end before word i."""
    return _patterns("<", [words[k:i] for k in (i - 1, i - 2) if k >= 0])


def _behind(words: list[str], j: int) -> list[str]:
    """The patterns that start with word j."""
    return _patterns(">", [words[j:k] for k in (j + 1, j + 2) if k <= len(words)])


def _patterns(side: str, runs: list[list[str]]) -> list[str]:
    return [p for p in (side + " ".join(run) for run in runs) if len(p) <= _LONGEST and _SEED not in p]


def _anchor(pattern: Column) -> Column:
    """The word of a pattern that is next to what stands in it, behind two marks of its side."""
    side, words = F.substring(pattern, 1, 1), F.split(F.expr("substring(pattern, 2)"), " ")
    return F.concat(side, side, F.when(side == "<", F.element_at(words, -1)).otherwise(words[0]))


def _anchors(patterns: Iterable[str]) -> dict[str, set[str]]:
    """By side, the words of patterns that are next to what stands in them."""
    found: dict[str, set[str]] = {"<": set(), ">": set()}
    for p in patterns:
        found[p[0]].add(p[1:].split(" ")[-1 if p[0] == "<" else 0])
    return found


def _likely_anchors(texts: list[list[str]], likely: Filter) -> dict[str, set[str]]:
    """By side, the words that may be anchors of the patterns in the filter."""
    words = set(chain.from_iterable(texts))
    return {side: {w[2:] for w in likely.passed(2 * side + w for w in words)} for side in "<>"}


def _numeric(word: str) -> bool:
    return word[0] != _SEED and bool(_DIGITS.search(word))


def _runs(words: list[str], anchors: dict[str, set[str]]) -> Iterator[tuple[str, int, int]]:
    """What stands next to an anchor, with its side: one word, or up to _RUN words with digits, which are one number in groups."""
    for side, near in anchors.items():
        if near.isdisjoint(words):
            continue
        step = 1 if side == "<" else -1
        for k, word in enumerate(words):
            first = k + step
            if word in near and 0 <= first < len(words):
                last = first
                if _numeric(words[first]):
                    while abs(last + step - first) < _RUN and 0 <= last + step < len(words) and _numeric(words[last + step]):
                        last += step
                yield side, min(first, last), max(first, last) + 1


def _patterns_of(words: list[str], side: str, i: int, j: int) -> list[str]:
    """The patterns on one side of words i to j."""
    return _before(words, i) if side == "<" else _behind(words, j)


def _seed_contexts(texts: list[str]) -> Counter[tuple[str, int, int]]:
    """The patterns around known identifiers, with the hashes of the pattern's words and of the identifier."""
    counted: Counter[tuple[str, int, int]] = Counter()
    for text in texts:
        if "@" in text or _DIGITS.search(text):
            words = _words(text, known) if (known := known_spans(text)) else []
            for i, word in enumerate(words):
                if word[0] == _SEED:
                    counted.update((pattern, _key(pattern[1:]), _key(word)) for pattern in _before(words, i) + _behind(words, i + 1))
    return counted


def _phrase_counts(texts: list[str], pairs: Filter) -> Counter[tuple[int]]:
    """How often each word occurs, and each pair of words that passes the filter, by their hashes."""
    cut = [_words(text, known_spans(text)) for text in texts]
    words = Counter(chain.from_iterable(cut))
    first = {w[:-1] for w in pairs.passed(w + " " for w in words)}
    both = {" ".join(pair): n for pair, n in Counter(p for text in cut for p in zip(text, text[1:]) if p[0] in first).items()}
    counted = Counter({(_key(word),): n for word, n in words.items()})
    counted.update({(_key(pair),): both[pair] for pair in pairs.passed(both)})
    return counted


def _edges(texts: list[str], likely: Filter) -> Counter[tuple[str, int, int]]:
    """What stands in the patterns that pass the filter: the pattern, the hash of the words, and whether they are a known identifier."""
    cut = [_words(text, known_spans(text)) for text in texts]
    anchors = _likely_anchors(cut, likely)
    found: Counter[tuple[str, str]] = Counter()
    for words in cut:
        for side, i, j in _runs(words, anchors):
            word = " ".join(words[i:j])
            found.update((pattern, word) for pattern in _patterns_of(words, side, i, j))
    passed = likely.passed({pattern for pattern, _ in found})
    return Counter({(pattern, _key(word), int(word[0] == _SEED)): n for (pattern, word), n in found.items() if pattern in passed})


def _count(docs: DataFrame, make: Callable[..., Counter[tuple]], names: list[str], *filters: Filter) -> DataFrame:
    """How often each row occurs that `make` counts in the texts of a slice."""
    types = [T.StringType() if n == "pattern" else T.LongType() for n in names]
    schema = T.StructType([T.StructField(n, t) for n, t in zip([*names, "n"], [*types, T.LongType()], strict=True)])
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [(*row, n) for row, n in make(part.column("text").to_pylist(), *shared.value).items()]
                columns = zip(*rows, strict=True) if rows else [()] * len(schema)
                arrow = [pa.string() if n == "pattern" else pa.int64() for n in schema.names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow, strict=True)], names=schema.names)

    return docs.mapInArrow(run, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def learn_patterns(docs: DataFrame) -> Contexts:
    """The contexts in `docs` (text) that tell personal identifiers."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string")).where("text is not null")
    around = _count(texts, _seed_contexts, ["pattern", "key", "word"])
    induced = around.groupBy("pattern", "key").agg(F.count("*").alias("support"), F.sum("n").alias("hits")).where(F.col("support") >= SUPPORT).checkpoint()
    pairs = induced.select(F.expr("substring(pattern, 2)").alias("pair")).where("pair like '% %'")
    pairs = pairs.select(F.explode(F.array("pair", F.concat(F.substring_index("pair", " ", 1), F.lit(" ")))))
    phrases = _count(texts, _phrase_counts, ["key"], Filter(pairs)).withColumnRenamed("n", "everywhere").checkpoint()
    telling = induced.join(phrases, "key").where(F.col("hits") * RARELY >= F.col("everywhere")).select("pattern").checkpoint()
    if telling.isEmpty():
        return Contexts()

    likely = Filter(telling.select(F.explode(F.array("pattern", _anchor(F.col("pattern"))))))
    edges = _count(texts, _edges, ["pattern", "word", "seed"], likely).join(telling, "pattern", "left_semi").checkpoint()
    links = edges.select("pattern", "word")
    # A number in groups is counted nowhere else; it is taken to stand in its patterns only.
    inside = edges.groupBy("word").agg(F.max("seed").alias("seed"), F.max("n").alias("inside"))
    weighed = inside.join(phrases, inside["word"] == phrases["key"], "left").select(
        "word", "seed", "everywhere", F.coalesce(F.least(F.lit(1.0), F.col("inside") / F.col("everywhere")), F.lit(1.0)).alias("share")
    )
    words = weighed.checkpoint()
    belief = words.select("word", F.col("seed").cast("double").alias("belief"))
    for _ in range(ROUNDS):
        # One doubtful word more than were seen keeps rare patterns from being trusted.
        trust = links.join(belief, "word").groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("support"))
        trust = trust.checkpoint()
        told = links.join(trust, "pattern").groupBy("word").agg(F.avg("trust").alias("trust"))
        belief = words.join(told, "word").select("word", F.greatest("seed", F.col("trust") * F.col("share")).alias("belief")).checkpoint()
    trusted = trust.where((F.col("trust") >= TRUST) & (F.col("support") >= SUPPORT)).select("pattern", "trust")
    # Words that are seen more often elsewhere.
    ordinary = words.where((F.col("seed") == 0) & (F.col("share") < 0.5))
    met = ordinary.join(links.join(trusted, "pattern", "left_semi"), "word", "left_semi")
    named = met.select(F.concat(F.lit("="), F.col("word").cast("string")).alias("clue"), F.lit(None).cast("double").alias("trust"))
    clues = trusted.withColumnRenamed("pattern", "clue").unionByName(named).checkpoint()
    anchors = trusted.select(_anchor(F.col("pattern")).alias("clue"))
    return Contexts(clues, Filter(clues.select("clue").union(anchors)))


def _chances(words: list[str], trust: dict[str, float]) -> list[tuple[int, int]]:
    """Runs of words without known identifiers in a strongly trusted pattern or between two trusted ones, by start, the longest first."""

    def most(patterns: list[str]) -> float:
        return max((trust.get(p, 0.0) for p in patterns), default=0.0)

    runs = {(i, j) for _, i, j in _runs(words, _anchors(trust))}
    # Between patterns on both sides an identifier may have several words of any kind.
    left = {i for i, _ in runs if most(_before(words, i)) >= TRUST}
    right = {j for _, j in runs if most(_behind(words, j)) >= TRUST}
    runs |= {(i, j) for i in left for j in range(i + 1, i + _RUN + 1) if j in right}
    found = []
    for i, j in sorted(runs, key=lambda run: (run[0], -run[1])):
        sides = most(_before(words, i)), most(_behind(words, j))
        if (max(sides) >= STRONG or min(sides) >= TRUST) and not any(w[0] == _SEED for w in words[i:j]):
            found.append((i, j))
    return found


def _likely_clues(texts: list[str], likely: Filter) -> list[set[str]]:
    """For each text the clues in it that pass the filter."""
    cut = [_words(text, known_spans(text)) for text in texts]
    anchors = _likely_anchors(cut, likely)
    near = [{p for side, i, j in _runs(words, anchors) for p in _patterns_of(words, side, i, j)} for words in cut]
    passed = likely.passed(set().union(*near))
    found = []
    for words, patterns in zip(cut, near, strict=True):
        patterns &= passed
        ends = {_ordinary(words[k]) for i, j in _chances(words, dict.fromkeys(patterns, 1.0)) for k in (i, j - 1)} if patterns else set()
        found.append(patterns | likely.passed(ends))
    return found


def _with_clues(docs: DataFrame, contexts: Contexts, name: str) -> DataFrame:
    """`docs` with the map column `name`: the clues that occur in the text, with their trust. It is null if there are none."""
    if contexts.clues is None:
        return docs.withColumn(name, F.lit(None).cast("map<string,double>"))
    digest, shared = free_name(docs, "_digest"), docs.sparkSession.sparkContext.broadcast(contexts.likely)
    rows = docs.withColumn(digest, F.md5(F.col("text").cast("string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = dict(zip(part.column("digest").to_pylist(), _likely_clues(part.column("text").to_pylist(), shared.value), strict=True))
                pairs = [(digest, clue) for digest, clues in found.items() for clue in clues]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["digest", "clue"])

    texts = rows.where("text is not null").select(F.col("text").cast("string").alias("text"), F.col(digest).alias("digest"))
    met = texts.mapInArrow(run, "digest string, clue string").distinct().join(contexts.clues, "clue")
    told = met.groupBy(F.col("digest").alias(digest)).agg(F.map_from_entries(F.collect_list(F.struct("clue", "trust"))).alias(name))
    return rows.join(told, digest, "left").drop(digest)


def _unseen(text: str, known: list[tuple[str, int, int]], clues: dict[str, float | None]) -> list[tuple[int, int]]:
    """Places of what the clues tell to be personal; of overlapping runs of words the first and longest counts."""
    words = _words(text, known)
    places, found, at = None, [], 0
    for i, j in _chances(words, {clue: trust for clue, trust in clues.items() if trust is not None}):
        if i >= at and clues.keys().isdisjoint(map(_ordinary, (words[i], words[j - 1]))):
            places = places or _places(text, known)
            found.append((places[i][0], places[j - 1][1]))
            at = j
    return found


def all_spans(text: str | None, clues: list[tuple[str, float | None]] | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans of known forms, and those that only the text's clues tell."""
    known = known_spans(text)
    return known, [(OTHER, i, j) for i, j in _unseen(text, known, dict(clues))] if text and clues else []


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_identifiers(docs: DataFrame, contexts: Contexts) -> DataFrame:
    """`docs` without the text, with the array column identifiers: kind, start and end (code points, end exclusive).

    Spans are ordered by kind (email, ip, card, phone, other) and then by start. A null text has none. An input
    column named identifiers is replaced.
    """
    clues = free_name(docs, "_clues")

    def make(texts: list[str | None], clues: list) -> list[list]:
        spans = (known + more for known, more in map(all_spans, texts, clues))
        return [[[{"kind": k, "start": i, "end": j} for k, i, j in found] for found in spans]]

    return add_columns(_with_clues(docs, contexts, clues), "text", T.StructType([T.StructField("identifiers", SPANS)]), make, beside=clues)


def mask(text: str | None, clues: list[tuple[str, float | None]] | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets; overlapping ones are replaced together."""
    known, more = all_spans(text, clues)
    parts, at = [], 0
    for start, end, kind in sorted((i, j, k) for k, i, j in known + more):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_identifiers(docs: DataFrame, contexts: Contexts) -> DataFrame:
    """`docs` with identifiers masked in the column text, which becomes the last one; other columns stay."""
    clues, added = free_name(docs, "_clues"), T.StructType([T.StructField("masked_text", T.StringType())])
    masked = add_columns(_with_clues(docs, contexts, clues), "text", added, lambda texts, clues: [list(map(mask, texts, clues))], beside=clues)
    return masked.withColumnRenamed("masked_text", "text")
