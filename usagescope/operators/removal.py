"""What each feature is worth to sessions that end in a payment: an absorbing Markov chain over session steps.

A session's path leads from its start over the features opened to its first payment, or to its end without one.
Only the counts of moves between features reach the driver, where the chain is solved. Its size follows the
number of different feature names, not the number of sessions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope.operators.sequences import DEFAULT_SPAN, HOT_ROWS, ordered_runs

#: The chain is solved in memory up to so many different moves; more of them mean that names are not features.
MAX_MOVES = 1 << 20


def removal_effects(moves: np.ndarray, starts: np.ndarray, paid: np.ndarray, unpaid: np.ndarray) -> np.ndarray:
    """Share of the chance to reach a payment that is lost without each feature.

    `moves[a, b]` counts how often b follows a, `starts` the paths that begin with a feature, and `paid` and
    `unpaid` those that end with it. The loss is the chance to come by the feature at all, times that to reach a
    payment from there.
    """
    seen = moves.sum(axis=1) + paid + unpaid
    visits = np.linalg.inv(np.eye(len(seen)) - moves / seen[:, None])
    reach = visits @ (paid / seen)
    start = starts / starts.sum()
    return (start @ visits) / np.diag(visits) * reach / (start @ reach)


def feature_removal_effect(steps: DataFrame, span: int = DEFAULT_SPAN, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Share and number of paid sessions that would be lost if customers could no longer open a feature.

    Whoever would have opened it is taken to leave without a payment. A session is paid if a step of it names a
    transaction; what follows the first such step is left out. Names count as stored, and no name is one more.
    Without any paid session both figures are null.
    """
    opened = steps.where("login_id is not null")
    at = F.struct("step_id", "feature_name")
    sessions = opened.groupBy("login_id").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.min(F.when(F.col("transaction_id").isNotNull(), at)).alias("_paid")
    )
    ends = sessions.select(
        "login_id", F.col("_first.feature_name").alias("first"), F.coalesce("_paid", "_last").alias("_end"), F.col("_paid").isNotNull().alias("paid")
    )
    runs = ordered_runs(opened, ["login_id"], "step_id", "feature_name", 2, span, hot_rows, distinct_rows=True)
    within = runs.join(ends.select("login_id", "_end.step_id"), "login_id").where("start_id < step_id")
    whole = ends.groupBy("first", F.col("_end.feature_name").alias("last"), "paid").agg(F.count(F.lit(1)).alias("n"))
    moved = within.groupBy(F.get("run", 0).alias("first"), F.get("run", 1).alias("last"), F.lit(None).cast("boolean").alias("paid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = whole.unionByName(moved).limit(MAX_MOVES + 1).collect()
    if len(rows) > MAX_MOVES:
        raise ValueError(f"more than {MAX_MOVES} different moves between features")

    names = sorted({name for r in rows for name in (r["first"], r["last"])}, key=lambda name: (name is None, name))
    index = {name: i for i, name in enumerate(names)}
    moves, (starts, paid, unpaid) = np.zeros((len(names), len(names))), np.zeros((3, len(names)))
    for r in rows:
        first, last = index[r["first"]], index[r["last"]]
        if r["paid"] is None:
            moves[first, last] += r["n"]
        else:
            starts[first] += r["n"]
            (paid if r["paid"] else unpaid)[last] += r["n"]
    effects = removal_effects(moves, starts, paid, unpaid).tolist() if paid.any() else [None] * len(names)
    lost = [(name, e, None if e is None else e * float(paid.sum())) for name, e in zip(names, effects, strict=True)]
    return steps.sparkSession.createDataFrame(lost, "feature_name string, removal_effect double, paid_sessions_lost double")
