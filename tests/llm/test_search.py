"""Ranked search, token alignment, the secret scan and toxic phrases against brute force and held-out rows.

All texts, keys and tokens in this module are made up for the tests.
"""

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagescope.llm import alignment, credentials, packing, ranking
from usagescope.llm.quality import fit_quality, score_quality
from usagescope.llm.tokens import SPECIAL, encoder, piece_encoder, read_ranks
from usagescope.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string"
DRAW = random.Random(11)
WORDS = ["river", "stone", "garden", "window", "letter", "market", "winter", "silver", "paper", "harbour", "candle", "forest"]
ODD = [None, "", " \n\t ", "  two  spaces ", "tabs\tand\nlines", "ünï 漢字 ٣٤ \x00", "a▁b", "</s> <|endoftext|>", "=" * 3000, "word " * 30_000]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) + DRAW.choice(["", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 3)
    texts = [*ODD, *(prose(DRAW.randint(1, 60)) for _ in range(300))]
    texts += texts[-20:]
    docs = [*enumerate(texts), (None, "river stone")]
    items = [(k, prose(8).upper()) for k in range(8)] + [(1, "river! stone?"), (20, None), (21, "nowhere"), (None, "silver")]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total, held = len(counts), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    want = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = Counter()
        for doc, c in counts.items():
            damping = 50 + 50 * c.total() * n // total
            for t in asked & c.keys():
                scores[doc] += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * damping))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:5]
        want += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(best)]
    segments = ranking.index_documents(spark.createDataFrame(docs, DOCS).repartition(3), 2000)
    assert segments.count() > 5
    found = ranking.rank_documents(segments, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    nothing = ranking.index_documents(spark.createDataFrame([], DOCS))
    assert ranking.rank_documents(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


@pytest.mark.parametrize("common", [1 << 18, 5])
def test_alignment_equals_a_plain_walk(spark, files, monkeypatch, common):
    """The second case looks almost all pairs up by a join."""
    monkeypatch.setattr(alignment, "COMMON", common)
    texts = [*ODD, *("".join(DRAW.choice(["a", "the", " ", " ", "\n", "é", "漢", "=", "12", "<s>", "'s", " word"]) for _ in range(DRAW.randint(0, 40))) for _ in range(60))]
    texts += texts[-5:]
    names = [{i: t for t, i in read_ranks(files[0]).items()}, dict(enumerate(piece_encoder(files[1]).tokens))]
    want, held = {}, Counter()
    for doc, text in enumerate(texts):
        a, b = (np.frombuffer(e.after_space([text or ""])[0], "<u4").tolist() for e in (encoder(files[0]), piece_encoder(files[1])))
        if not text or any(b"".join(map(n.get, ids)) != b" " + text.encode() for n, ids in zip(names, (a, b), strict=True)):
            a, b = [], []
        groups, links, open_a, open_b, at = [], Counter(), [], [], [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            side = int(at[0] > at[1])
            token = (a, b)[side].pop()
            (open_a, open_b)[side].append(token)
            at[side] += len(names[side][token])
            if at[0] == at[1]:
                groups.append(",".join(map(str, open_a)) + "|" + ",".join(map(str, open_b)))
                links.update((x, y) for x in open_a for y in open_b)
                open_a, open_b = [], []
        want[doc] = ";".join(groups), links
        held.update(links.keys())
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], f"{DOCS}, row int")
    rows = alignment.weigh_links(alignment.align_tokens(docs, *files)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = want[r.doc_id]
        assert (r.groups, r.n_links, r.row) == (groups, links.total(), 7)
        assert r.n_best == sum(n for p, n in links.items() if held[p] == most[p[0]])
        assert r.count_sum == sum(n * held[p] for p, n in links.items())


def test_special_tokens_are_taken_as_the_vocabulary_does(files):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, [*ODD[:-1], "a <|endoftext|>b", "<|endoftext|><|endoftext|> x  ", "no special"]):
        assert np.frombuffer(encoder(files[0]).encode(text, SPECIAL), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_in_many_groups_needs_few_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 200)
    sizes = [DRAW.choice([DRAW.randint(1, 300), DRAW.randint(300, 1024)]) for _ in range(4000)]
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(sizes)], "doc_id long, length long")
    assert packing.pack(pieces).select("sequence_id").distinct().count() <= 1.03 * -(-sum(sizes) // 1024)


def random_key(n: int) -> str:
    return "".join(DRAW.choice(string.ascii_letters + string.digits) for _ in range(n))


def test_secrets_of_known_forms_equal_plain_patterns():
    parts = ["password", "Token", "api_key", "APIKEY", '"', "'", " ", "   ", ":", "=", "AKIA", "AKIA" + "A1" * 9, "0123456789abcdef", "abc", "secretsecret", "\n", "é", "ſecret", "-_./+"]
    for _ in range(3000):
        text = "".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 14)))
        want = [("assign", *m.span()) for m in re.finditer(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [s[:3] for s in credentials.known_secrets(text)] == sorted(want, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    net = credentials.CharacterNet.new(rng)
    seen, labels = rng.integers(0, 129, (6, 96)), np.array([0, 1, 1, 0, 1, 0])

    def loss() -> float:
        scores = net.scores(seen)
        return float(np.mean(np.log1p(np.exp(scores)) - labels * scores))

    for values, gradient in zip(net.parameters(), net.gradients(seen, labels), strict=True):
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in values.shape)
            old, losses = values[at], []
            for step in (1e-6, -1e-6):
                values[at] = old + step
                losses.append(loss())
            values[at] = old
            assert abs((losses[0] - losses[1]) / 2e-6 - gradient[at]) < 1e-6


def test_unseen_secrets_are_found_and_long_words_left(spark):
    long_words = ["internationalisation", "www.example.com/page", "well-considered-plan", "Donaudampfschifffahrt"]
    rows = [(k, f'{prose(9)} token = "{random_key(30)}" {prose(5)} {DRAW.choice(long_words)} {prose(4)}') for k in range(600)]
    model = credentials.fit_secrets(credentials.label_findings(spark.createDataFrame(rows, DOCS)))
    new = [(k, f"{prose(6)} {random_key(28) if k % 2 else DRAW.choice(long_words)} {prose(6)}") for k in range(200)]
    odd = [(1000 + k, text) for k, text in enumerate(ODD)]
    found = {r.doc_id: [s.kind for s in r.secrets] for r in credentials.find_secrets(spark.createDataFrame(new + odd, DOCS), model).collect()}
    assert sum(found[k] == ["other"] for k in range(1, 200, 2)) >= 90
    assert sum(found[k] != [] for k in range(0, 200, 2)) <= 2
    none = credentials.fit_secrets(credentials.label_findings(spark.createDataFrame(odd, DOCS)))
    assert none.net is None and credentials.find_secrets(spark.createDataFrame([], DOCS), none).count() == 0


def test_every_labelled_finding_is_learnt_from(spark, monkeypatch):
    """Groups of findings beyond those that the network starts from change it, and all that are kept aside are scored."""
    monkeypatch.setattr(credentials, "START", 128)
    monkeypatch.setattr(credentials, "GROUP", 256)
    learnt, scored, fit, count = [], [], credentials._fit_to_all, credentials._score_counts

    def fit_to_all(findings, n, start):
        net = fit(findings, n, start)
        learnt.append((n, findings.count(), any((a != b).any() for a, b in zip(net.parameters(), start.parameters(), strict=True))))
        return net

    def score_counts(findings, net):
        scored.append(count(findings, net))
        return scored[-1]

    monkeypatch.setattr(credentials, "_fit_to_all", fit_to_all)
    monkeypatch.setattr(credentials, "_score_counts", score_counts)
    rows = [(k, f'{prose(3)} token = "{random_key(30)}" {prose(2)} internationalisation{k} {prose(4)}') for k in range(600)]
    findings = credentials.label_findings(spark.createDataFrame(rows, DOCS))
    assert credentials.fit_secrets(findings).net is not None
    (n, held, changed), (_, _, counts) = learnt[0], scored[0]
    assert n == held and changed
    assert n + counts.sum() == findings.distinct().count() >= 1200


def test_toxic_phrases_of_ordinary_words_are_caught(spark):
    phrases = ["garden letter paper stone", "winter market silver", "candle river forest"]

    def text(toxic: bool) -> str:
        words = prose(DRAW.randint(40, 200)).split()
        at = DRAW.randint(0, len(words))
        # Ordinary documents use the same words in another order.
        chosen = DRAW.choice(phrases).split()
        return " ".join(words[:at] + (chosen if toxic else chosen[::-1]) + words[at:])

    toxic = {k: k % 4 == 0 for k in range(1200)}
    docs = spark.createDataFrame([(k, text(t)) for k, t in toxic.items()], DOCS)
    labels = spark.createDataFrame([(k, int(t)) for k, t in toxic.items()], "doc_id long, toxic int")
    model = fit_toxicity(docs.where("doc_id < 900"), labels)
    wrong = [r.doc_id for r in score_toxicity(docs.where("doc_id >= 900"), model).collect() if (r.toxicity >= 0.3) != toxic[r.doc_id]]
    assert len(wrong) <= 6


def test_quality_is_told_by_words_alone(spark):
    """Both classes have texts of the same shape; good ones prefer some words, and very long ones count whole."""

    def text(good: bool, n: int) -> str:
        return " ".join(DRAW.choice(WORDS[:8] if good else WORDS[4:]) for _ in range(n))

    good = {k: k % 2 == 0 for k in range(900)}
    docs = spark.createDataFrame([(k, text(g, 20_000 if k % 300 == 7 else DRAW.randint(20, 300))) for k, g in good.items()], DOCS)
    labels = spark.createDataFrame([(k, int(g)) for k, g in good.items()], "doc_id long, quality int")
    model = fit_quality(docs.where("doc_id < 600"), labels)
    right = [(r.quality >= 0.5) == good[r.doc_id] for r in score_quality(docs.where("doc_id >= 600"), model).collect()]
    assert sum(right) >= 285
