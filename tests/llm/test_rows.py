"""Operators on conversations, vectors and keys against brute force and round trips.

All conversations and vectors in this module are made up for the tests.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from usagescope.llm.chat import escape, prefix_examples, turns_of, unescape
from usagescope.llm.neighbours import nearest
from usagescope.llm.shards import Tree, place_documents

TURNS = "conv_id long, turn long, role string, text string, extra string"


def test_escaping_is_reversible(spark):
    texts = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\\\INST] <s> <\\s>", "a < b | c", "", "<<|turn|>>", "\\", "<\\"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in rows.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert r.back == r.t
        assert not any(mark in r.e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_each_reply_is_an_example_with_all_before_it(spark):
    rows = [
        (1, 2, "user", "more", "x"),
        (1, 0, "user", "hi <|end|>", None),
        (1, 1, "assistant", "yes <|text|> no", None),
        (1, 3, "assistant", None, None),
        (1, 4, "user", "bye", None),
        (2, 0, None, "alone", None),
    ]
    found = prefix_examples(spark.createDataFrame(rows, TURNS))
    examples = found.withColumn("turns", turns_of(F.col("text"))).orderBy("conv_id", "example").collect()
    turns = [("user", "hi <|end|>"), ("assistant", "yes <|text|> no"), ("user", "more"), ("assistant", ""), ("user", "bye")]
    assert [[tuple(t) for t in e.turns] for e in examples] == [turns[:2], turns[:4], turns, [("", "alone")]]
    assert [e.whole for e in examples] == [False, False, True, True]
    replies = [e.text[e.reply_start : e.reply_start + e.reply_chars] if e.reply_start is not None else None for e in examples]
    assert replies == ["yes <\\|text|> no", "", None, None]
    assert prefix_examples(spark.createDataFrame([], TURNS)).count() == 0


def test_a_new_shard_only_receives_rows(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit(1).alias("shard"))
    odd = spark.createDataFrame([(None, None, 0), (5, "", 0), (5, "", 0)], "doc_id long, text string, shard int")
    tree = Tree.even(3, 2, 2)
    rows = place_documents(docs.unionByName(odd), tree, tree.grown()).collect()
    assert len(rows) == 6003
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {12}
    counts = Counter(r.shard for r in rows)
    assert all(400 < counts[k] < 600 for k in range(12))
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(counts[k])) for k in counts)
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert place_documents(docs.limit(0), tree, tree.grown()).count() == 0


def test_weights_move_rows_only_into_or_out_of_their_subtree(spark):
    before = Tree((((((0, 1.0), (1, 1.0)),)), (((2, 1.0), (3, 1.0)),)))
    after = Tree((((((0, 1.0), (1, 1.0)),)), (((2, 3.0), (3, 1.0)),)))
    keys = spark.range(4000).select(before.shard_of(F.col("id")).alias("a"), after.shard_of(F.col("id")).alias("b"))
    moved = {(r.a, r.b) for r in keys.where("a <> b").distinct().collect()}
    assert moved and not moved & {(0, 1), (1, 0), (2, 0), (2, 1), (3, 0), (3, 1)}


def test_neighbours_reach_the_recall_they_promise(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 32))).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (None, [1.0] * 32), (9020, [1.0]), (9040, []), (40, vectors[40].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r)
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        near = np.lexsort((np.arange(3000), -scores.round(9)))[:10].tolist()
        got = by_query[query]
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in got)
        hits += len(set(near) & {r.vec_id for r in got})
    assert len(by_query) == 150 and hits / 1500 >= 0.9
    assert by_query[200][0].vec_id == 100 and by_query[100][0].vec_id == 101


def test_neighbours_reach_that_recall_in_large_files_too(spark):
    vectors = np.random.default_rng(4).normal(size=(40_000, 128)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(40_000), "embedding": pa.array(list(vectors))}))
    found = nearest(table, F.col("vec_id") % 200 == 0, 10).toArrow()
    got = set(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist(), strict=True))
    scores = vectors[::200] @ vectors.T
    scores[np.arange(200), np.arange(0, 40_000, 200)] = -np.inf
    near = np.argpartition(-scores, 10, axis=1)[:, :10]
    assert len(got) == 2000 and sum((200 * q, v) in got for q, row in enumerate(near.tolist()) for v in row) / 2000 >= 0.9


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(k, [float(k + 1), 1.0]) for k in range(5)], "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 4), (2, 3), (3, 2), (4, 1)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_vector_far_from_all_others_still_finds_its_neighbours(spark):
    # No other vector stands in the files that vector 7 reads.
    rows = [(k, [-1.0 if k == 7 else 1.0 + k]) for k in range(2000)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 7, 5)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(k, -1.0 - k) for k in range(5)]
