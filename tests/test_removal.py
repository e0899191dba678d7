"""Sessions lost without a feature: the solved chain against many steps of it, and hand-made sessions."""

import numpy as np
import pytest

from usagescope.operators.removal import feature_removal_effect, removal_effects
from usagescope.sources.tables import read_session_steps

STEPS = "step_id long, login_id long, feature_name string, outcome string, transaction_id long"


def chance(moves, starts, paid, unpaid, without=None):
    """The chance to reach a payment, by following the chain step by step."""
    seen = moves.sum(axis=1) + paid + unpaid
    at, reached = starts / starts.sum(), 0.0
    for _ in range(5000):
        if without is not None:
            at = np.where(np.arange(len(at)) == without, 0, at)
        reached += at @ (paid / seen)
        at = at @ (moves / seen[:, None])
    return reached


def test_solution_equals_following_the_chain():
    random = np.random.default_rng(5)
    counts = random.integers(0, 9, (6, 6)), *random.integers(1, 9, (3, 6))
    effects = removal_effects(*counts)
    before = chance(*counts)
    assert effects == pytest.approx([1 - chance(*counts, without=k) / before for k in range(6)])


@pytest.mark.parametrize("hot", [1 << 20, 2])
def test_effects_of_hand_made_sessions(spark, hot):
    rows = [(1, 1, "a", None, None), (2, 1, "b", None, 7), (3, 1, "c", None, None), (4, 2, None, None, None), (5, 3, "a", None, 8), (6, None, "x", None, 9)]
    lost = {r.feature_name: (r.removal_effect, r.paid_sessions_lost) for r in feature_removal_effect(spark.createDataFrame(rows + rows[:2], STEPS), 2, hot).collect()}
    # What follows a payment is on no path; both paid sessions pass a, and half of what leaves a goes on to b.
    assert lost == {"a": pytest.approx((1, 2)), "b": pytest.approx((0.5, 1)), None: pytest.approx((0, 0))}


def test_nothing_is_lost_where_nobody_pays(spark):
    rows = spark.createDataFrame([(1, 1, "a", None, None)], STEPS)
    assert [tuple(r) for r in feature_removal_effect(rows).collect()] == [("a", None, None)]
    assert feature_removal_effect(rows.limit(0)).count() == 0


def test_effects_over_stored_sessions(spark, sf001):
    """Every share lies between none and all, also with the session that was never closed."""
    effects = [r.removal_effect for r in feature_removal_effect(read_session_steps(spark, sf001)).collect()]
    assert len(effects) >= 5 and all(-1e-9 <= e <= 1 + 1e-9 for e in effects)
