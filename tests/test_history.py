"""Customer history: deliveries in any order, late ones, repeated ones and missing customers."""

import datetime as dt
from itertools import permutations

from usagescope.sources.history import merge_delivery, read_history
from usagescope.sources.storage import shared_dir

COLUMNS = "customer_id long, province string, account_type string"
DELIVERIES = {
    "2026-01-01": [(1, "A", None), (2, "A", "S"), (3, None, None)],
    "2026-02-01": [(1, "B", None), (2, "A", "S"), (3, None, None), (3, None, None), (None, "A", "S")],
    "2026-03-01": [(1, "A", None), (2, "A", "P")],
}


def day(text):
    return dt.date.fromisoformat(text)


def test_order_and_repetition_of_deliveries_do_not_matter(spark):
    jan, feb, mar = map(day, DELIVERIES)
    before = dt.timedelta(days=1)
    want = {
        (1, "A", None, jan, feb - before), (1, "B", None, feb, mar - before), (1, "A", None, mar, None),
        (2, "A", "S", jan, mar - before), (2, "A", "P", mar, None), (3, None, None, jan, mar - before),
    }
    for order in permutations(DELIVERIES):
        root = shared_dir(spark, "test-history")
        for true_from in (*order, order[0]):
            merge_delivery(spark.createDataFrame(DELIVERIES[true_from], COLUMNS), true_from, root)
        got = [tuple(r) for r in read_history(spark, root).collect()]
        assert len(got) == len(want) and set(got) == want, order
