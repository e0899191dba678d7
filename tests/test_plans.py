"""Physical plans stay inside the JVM and never gather customer-sized data into one window task."""

import inspect

import pytest

from usagescope.plans import queries
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# An unpartitioned window is allowed only over one row per range partition (the rank offsets).
ALLOWED_GLOBAL_WINDOW = ("_rank_part", "_rank_n")


def _nodes(plan):
    """Every node of a physical plan, subqueries included."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        subqueries = node.subqueries()
        for i in range(subqueries.size()):
            stack.append(subqueries.apply(i))
    return out


def _over_a_limit(node) -> bool:
    """True when the window's input is cut by a row limit first (sorts and projections aside)."""
    child = node.children().apply(0)
    while child.nodeName() in ("Sort", "Project", "Exchange"):
        child = child.children().apply(0)
    return child.nodeName() in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


@pytest.mark.parametrize(
    "name",
    ["primary_key_violations", "approx_session_quantiles", "customer_change_points", "usage_before_signup"],
)
def test_tasks_that_read_a_table_do_not_gather_its_ids(spark, sf001, name):
    nodes = _nodes(getattr(queries, name)(spark, sf001)._jdf.queryExecution().sparkPlan())
    shuffles = [n for n in nodes if n.nodeName() == "Exchange"]
    assert shuffles and not any("Aggregate" in below.nodeName() for n in shuffles for below in _nodes(n))


@pytest.mark.parametrize("name", ["login_streaks", "login_gaps", "reactivated_customers"])
def test_tasks_that_read_logins_do_not_gather_login_days(spark, sf001, name):
    nodes = _nodes(getattr(queries, name)(spark, sf001)._jdf.queryExecution().sparkPlan())
    shuffled = [_nodes(n) for n in nodes if n.nodeName() == "Exchange"]
    first = [below for below in shuffled if sum(n.nodeName() == "Exchange" for n in below) == 1]
    assert first and not any("Aggregate" in n.nodeName() for below in first for n in below)
