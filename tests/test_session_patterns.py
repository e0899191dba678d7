"""Frequent patterns equal a search through every subsequence of small sessions."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from usagescope.operators.patterns import frequent_session_patterns
from usagescope.sources.tables import read_session_steps


def by_search(sessions: list[list[str | None]], min_percent: float) -> dict[tuple[str, ...], int]:
    found: Counter = Counter()
    for names in sessions:
        told = [n for n in names if n is not None]
        found.update({c for k in range(2, len(told) + 1) for c in combinations(told, k)})
    return {p: n for p, n in found.items() if n * 100 >= min_percent * len(sessions)}


def as_dict(df) -> dict[tuple[str, ...], int]:
    rows = df.collect()
    assert len({tuple(r.pattern) for r in rows}) == len(rows)
    return {tuple(r.pattern): r.sessions for r in rows}


@pytest.mark.parametrize("hot_rows", [1 << 20, 2])
def test_supports_equal_a_search(spark, hot_rows):
    """The second case keeps long sessions as rows; they need not be in arrays to count."""
    draw = random.Random(3)
    sessions = [[draw.choice(["pay", "buy", "send", "Pay", None]) for _ in range(draw.randint(1, 9))] for _ in range(60)]
    steps = [(100 * i + k, i, name) for i, names in enumerate(sessions) for k, name in enumerate(names)]
    steps += steps[::7] + [(99_999, None, "pay")]
    draw.shuffle(steps)
    df = spark.createDataFrame(steps, "step_id long, login_id long, feature_name string")
    for percent in (10, 25):
        assert as_dict(frequent_session_patterns(df, percent, hot_rows)) == by_search(sessions, percent)


def test_exactly_the_share_is_enough_and_no_steps_give_no_patterns(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, 3, None), (5, 4, "b")], "step_id long, login_id long, feature_name string")
    assert as_dict(frequent_session_patterns(df, 25)) == {("a", "b"): 1}
    assert as_dict(frequent_session_patterns(df, 25.1)) == {}
    assert as_dict(frequent_session_patterns(df.limit(0))) == {}


def test_shorter_patterns_are_at_least_as_common(spark, sf0001):
    steps = read_session_steps(spark, sf0001)
    found = as_dict(frequent_session_patterns(steps))
    assert found and max(map(len, found)) > 2
    for pattern, n in found.items():
        for k in range(len(pattern) * (len(pattern) > 2)):
            assert found[pattern[:k] + pattern[k + 1 :]] >= n
    pair = max(found, key=lambda p: (len(p) == 2, found[p]))
    told = steps.where("login_id is not null").groupBy("login_id", "feature_name").agg(F.min("step_id").alias("first"), F.max("step_id").alias("last"))
    a, b = (told.where(F.col("feature_name") == name).select("login_id", which) for name, which in zip(pair, ("first", "last"), strict=True))
    assert a.join(b, "login_id").where("first < last").count() == found[pair]
