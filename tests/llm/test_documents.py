"""Operators on documents against brute force, exact round trips and held-out labels.

All texts, ids and identifiers in this module are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from usagescope.llm import identifiers, packing
from usagescope.llm.components import components
from usagescope.llm.decontamination import find_benchmark_text, ids_digest
from usagescope.llm.identifiers import find_identifiers, known_spans, learn_patterns, mask_identifiers
from usagescope.llm.language import fit_language, identify_language
from usagescope.llm.near_copies import Trees, fingerprint, link_fingerprints, near_copies
from usagescope.llm.quality import fit_quality, score_quality
from usagescope.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(5)
NAMES = ["river", "stone", "garden", "window", "letter", "market", "winter", "silver", "paper", "harbour", "candle", "forest"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(NAMES) + RANDOM.choice(["", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and wordless texts, null ids and null columns."""
    long = prose(40_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "!!! ... ###"), (5, long), (6, long), (6, long), (None, "a text without an id"), (7, "é ü 漢字 ٣٤")]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)


def labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs):
    none = labels(spark, [], "toxic").withColumn("quality", F.lit(1))
    benchmark = spark.createDataFrame([(1, None), (None, "x"), (2, "")], "item_id long, text string")
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert score_toxicity(docs.withColumn("toxicity", F.lit("clash")), fit_toxicity(docs, none)).where("toxicity between 0 and 1").count() == n
        assert score_quality(docs.withColumn("quality", F.lit("clash")), fit_quality(docs, none)).where("quality between 0 and 1").count() == n
        assert identify_language(docs, fit_language(docs)).where("lang_pred = 'und' and lang_score = 0").count() == n
        assert find_benchmark_text(docs, benchmark).where("n_hit = 0").count() == n
        patterns = learn_patterns(docs)
        assert find_identifiers(docs, patterns).where("size(identifiers) = 0").count() == n
        assert sorted(map(str, mask_identifiers(docs, patterns).select(docs.columns).collect())) == sorted(map(str, docs.collect()))
        assert near_copies(docs).count() == n
        assert packing.pack(packing.cut_documents(docs, ranks)).where("piece = 0").count() == n


def test_components_match_a_union(spark):
    for edges in ([(i, i + 1) for i in range(60)], [(RANDOM.randrange(200), RANDOM.randrange(200)) for _ in range(120)]):
        root = list(range(201))
        for _ in root:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
        assert found == {k: root[k] for a, b in edges if a != b for k in (a, b)}


def test_fingerprint_matches_its_definition():
    for text in ("", "one", "Two words", "the cat sat on the mat É", "the cat " * 40_000):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        assert fingerprint(text) == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_trees_find_every_pair_within_the_radius():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    for _ in range(4):
        bits = np.concatenate([bits, rng.choice(bits, 300) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))])
    bits = np.unique(bits)
    shard = np.arange(len(bits)) % 3
    found = {pair for q, i in Trees(shard, bits).search(shard, bits, 2) for pair in zip(q.tolist(), i.tolist(), strict=True)}
    near = (np.bitwise_count(bits[:, None] ^ bits) <= 2) & (shard[:, None] == shard)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


@pytest.mark.parametrize("most", [100, 200_000])
def test_links_join_all_fingerprints_within_the_radius_in_split_shards_too(spark, most):
    rng = np.random.default_rng(2)
    one = np.uint64(1)
    # Many fingerprints that share most of their bits, so that some shards hold them all, and scattered ones.
    dense = np.uint64(0x1234567890ABCDEF) ^ rng.integers(0, 1 << 16, 600, dtype=np.uint64)
    loose = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    bits = np.unique(np.concatenate([dense, loose, loose[:100] ^ (one << rng.integers(0, 64, 100, dtype=np.uint64))]))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    root = np.arange(len(bits))
    while (lower := np.where(near, root, len(bits)).min(axis=1)).tolist() != root.tolist():
        root = lower
    table = spark.createDataFrame([(b,) for b in bits.view(np.int64).tolist()], "bits long")
    found = {r.node: r.root for r in components(link_fingerprints(table, 2, most)).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for b, r in zip(bits.view(np.int64).tolist(), root.tolist(), strict=True):
        groups[found.get(b, b)].add(b)
        expected[r].add(b)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_near_copies_are_grouped_by_their_smallest_id(spark):
    text = prose(400)
    near = " ".join(text.split()[:-1]) + " changed"
    docs = spark.createDataFrame([(9, text), (4, text), (7, near), (2, prose(400)), (3, None), (5, " ")], "doc_id long, text string")
    distance = bin(fingerprint(text) ^ fingerprint(near)).count("1")
    groups = {r.doc_id: r.component_id for r in near_copies(docs, radius=max(2, distance)).collect()}
    assert groups == {9: 4, 4: 4, 7: 4, 2: 2, 3: 3, 5: 3}


def test_benchmark_text_matches_brute_force(spark):
    short, long = "alpha beta", prose(30)
    passage = " ".join(long.split()[5:20])
    texts = [passage.upper() + " end", "say ALPHA, beta! alpha beta", prose(50), " ".join(long.split()[:9]), f"{prose(20)}\n{long}; {long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, short), (2, long), (2, long)], "item_id long, text string")
    rows = find_benchmark_text(docs, items).orderBy("doc_id").collect()
    assert [r.n_hit for r in rows] == [15, 4, 0, 0, 60]
    assert [r.item_ids for r in rows] == [[2], [1], [], [], [2]]
    assert [(m.start, m.words) for m in rows[4].matches] == [(20, 30), (50, 30)]


@pytest.mark.parametrize("block_chars", [150, 1 << 24])
def test_benchmark_windows_match_brute_force_in_one_block_and_in_several(spark, block_chars):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(60)] + [None, ""]
    items = {k: " ".join(draw.choices("abcd", k=draw.choice([0, 2, 4, 5, 9, 14]))) for k in range(1, 40)}
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts + texts[:5])], "doc_id long, text string, more string")
    found = find_benchmark_text(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), 5, block_chars=block_chars)
    rows = found.withColumn("digest", ids_digest("item_ids")).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        words, hit, ids = (row.text or "").split(), set(), set()
        for item, text in items.items():
            inside = text.split()
            size = min(5, len(inside))
            for window in {tuple(inside[i : i + size]) for i in range(len(inside) - size + 1)} if size else ():
                at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) == window]
                hit.update(i + k for i in at for k in range(size))
                ids.update([item] if at else [])
        assert (row.n_words, row.n_hit, row.item_ids, row.more) == (len(words), len(hit), sorted(ids), "own")
        assert row.digest == sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The four known forms, stated as plain patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        found += [("card", *m.span())] * (13 <= len(digits) <= 19 and total % 10 == 0)
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_known_identifiers_match_plain_patterns():
    parts = ["1", "22", "255", "300", ".", ".", "@", "a", "b.c", "+", "-", " ", "(", ")", "4539578763621486", "٣", "é", "_", "%"]
    for _ in range(20_000):
        text = "".join(RANDOM.choices(parts, k=RANDOM.randrange(1, 14)))
        assert known_spans(text) == plain_spans(text), text


def test_contexts_reveal_identifiers_of_no_known_form(spark):
    rows = [(k, f"please write to {prose(1)}{k}@mail.example.com soon or {prose(3)} room 12345{k}6 {prose(2)}") for k in range(40)]
    rows += [(99, "please write to AB12-77-XY soon")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = learn_patterns(docs)
    found = {r.doc_id: [(i.kind, i.start, i.end) for i in r.identifiers] for r in find_identifiers(docs, patterns).collect()}
    assert found[99] == [("other", 16, 26)]
    assert all([kind for kind, _, _ in found[k]] == ["email"] for k in range(40))
    masked = {r.doc_id: r.text for r in mask_identifiers(docs, patterns).collect()}
    assert masked[99] == "please write to <other> soon"


def test_contexts_reveal_identifiers_of_any_shape(spark):
    """User names, numbers in groups, names of several words, and one trusted side; ordinary words stay."""
    rows = [(k, f"{prose(9)} please write to {prose(1)}{k}@mail.example.com for details {prose(5)}") for k in range(60)]
    rows += [(k, f"we like to {prose(1)} and they write {prose(2)} for {prose(1)} with everybody and everybody") for k in range(60, 400)]
    unseen = {900: "jane_doe_private", 901: "078 05 1120", 902: "Jane of Doe", 903: "QX-Zebra"}
    rows += [(k, f"so please write to {name} for details today") for k, name in unseen.items()]
    rows += [(910, "please write to qwertz_u whenever you can"), (911, "please write to everybody for details"), (912, "they like to write")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [r.text[i.start : i.end] for i in r.identifiers if i.kind == "other"] for r in find_identifiers(docs, learn_patterns(docs)).join(docs, "doc_id").collect()}
    assert {k: v for k, v in found.items() if v} == {k: [name] for k, name in unseen.items()} | {910: ["qwertz_u"]}


def test_contexts_do_not_depend_on_the_size_of_the_filter(spark, monkeypatch):
    """With very many patterns a filter passes nearly everything; the tables of patterns still decide."""
    rows = [(k, f"{prose(9)} please write to {prose(1)}{k}@mail.example.com for details {prose(5)}") for k in range(60)]
    rows += [(k, f"please write to QX-Zebra{k % 3} for details {prose(9)}") for k in range(60, 90)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def found() -> list[str]:
        return sorted(map(str, find_identifiers(docs, learn_patterns(docs)).collect()))

    usual = found()
    assert sum("other" in row for row in usual) == 30
    monkeypatch.setattr(identifiers, "FILTER_BITS", 64)
    assert found() == usual


def test_packing_keeps_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb").read()
    texts = [prose(RANDOM.randrange(1, 900)) + RANDOM.choice(["", "  two  spaces ", "\n\nlines \n", " don't", " 漢字 é"]) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(packing, "GROUP", 12)  # many groups, so that the tree has several rounds
    rows = packing.pack(packing.cut_documents(docs, ranks)).collect()
    encoded = [np.array([*e.ids, packing.END], "<u4") for e in Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)]
    want = sorted((d, *piece) for d, ids in enumerate(encoded) for piece in packing.cut(ids.tobytes()))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.LENGTH


def test_toxicity_and_quality_hold_on_unseen_documents(spark):
    bad = ["grumblefool", "snarkwit", "dunderhead"]
    toxic = {k: k % 4 == 0 for k in range(400)}
    rows = [(k, f"{prose(40)} {RANDOM.choice(bad) if toxic[k] else ''} {prose(40)}") for k in toxic]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs.where("doc_id < 300"), labels(spark, [(k, int(v)) for k, v in toxic.items()], "toxic"))
    scored = {r.doc_id: r.toxicity >= 0.3 for r in score_toxicity(docs.where("doc_id >= 300"), model).collect()}
    assert scored == {k: toxic[k] for k in range(300, 400)}

    good = {k: k % 3 > 0 for k in range(300)}
    rows = [(k, prose(250) if good[k] else " ".join([prose(1)] * 120) + " " + prose(130)) for k in good]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_quality(docs.where("doc_id < 200"), labels(spark, [(k, int(v)) for k, v in good.items()], "quality"))
    scored = {r.doc_id: r.quality >= 0.3 for r in score_quality(docs.where("doc_id >= 200"), model).collect()}
    assert sum(scored[k] == good[k] for k in scored) >= 97


def test_few_toxic_labels_are_enough_whichever_documents_have_them(spark):
    # One eighth of the ids, by their hash, has no toxic document.
    hashed = spark.range(1900).where(F.pmod(F.xxhash64("id"), F.lit(8)) > 0)
    toxic = {r.id for r in hashed.orderBy("id").limit(8).collect()}
    rows = [(k, f"{prose(20)} {'grumblefool' if k in toxic or k >= 1990 else ''} {prose(20)}") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs.where("doc_id < 1900"), labels(spark, [(k, int(k in toxic)) for k in range(1900)], "toxic"))
    scored = {r.doc_id for r in score_toxicity(docs.where("doc_id >= 1900"), model).where("toxicity >= 0.3").collect()}
    assert scored == set(range(1990, 2000))


def test_language_holds_on_unseen_documents(spark):
    words = {"en": "the house and with this that was", "de": "das haus und mit diesem nicht war", "es": "la casa con esta que era pero"}
    rows = [(k, " ".join(RANDOM.choices(words[lang].split(), k=12)), lang) for k, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs.where("doc_id >= 60"), fit_language(docs.where("doc_id < 60")))
    assert found.where("lang_pred <> lang").count() == 0
