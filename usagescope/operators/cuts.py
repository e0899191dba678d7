"""The row at a given position of a random order, found from counts instead of a sort.

Rows are ordered by a uniform draw and then by their key. A few passes count the rows by ever finer slices of
the draw, each time inside the slice that holds the wanted position, until a handful of rows is left. A
sample or a cohort is then a plain filter, whatever its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slices that one pass counts, and the number of rows that are sorted in the end. Draws have 52 bits.
SLICES = 4096
FEW = 1000
FINEST = 2.0**-52


@dataclass(frozen=True)
class Cut:
    """The last row that still belongs to the first part of an order."""

    draw: float
    key: Any

    def includes(self, draw: Column, key: Column) -> Column:
        return (draw < F.lit(self.draw)) | ((draw == F.lit(self.draw)) & (key <= F.lit(self.key)))


NOTHING = Cut(-1.0, None)


def cuts_after(rows: DataFrame, draw: str, key: str, positions: Sequence[int | float]) -> list[Cut]:
    """Where the first so many of `rows` end, for several positions at once; a float is a share of the rows, rounded down.

    All positions are looked for in the same passes, so store `rows` first if their draws cost something.
    """

    def inside(low: float, width: float) -> Column:
        return (F.col(draw) >= F.lit(low)) & (F.col(draw) < F.lit(low + width))

    cuts, open_at, wanted = [NOTHING] * len(positions), {i: (0.0, 1.0) for i in range(len(positions))}, list(positions)
    while open_at:
        spans = sorted(set(open_at.values()))
        which = reduce(lambda c, k: c.when(inside(*spans[k]), F.struct(F.lit(k), F.floor((F.col(draw) - spans[k][0]) * (SLICES / spans[k][1])))), range(len(spans)), F)
        counted = rows.groupBy(which.alias("at")).count().where("at is not null").collect()
        counts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (k, number), n in sorted(tuple(r) for r in counted):
            counts[k].append((number, n))
        for i, (low, width) in list(open_at.items()):
            slices = counts[spans.index((low, width))]
            total = sum(n for _, n in slices)
            if isinstance(wanted[i], float):
                wanted[i] = int(total * wanted[i])
            wanted[i] = min(wanted[i], total)
            if wanted[i] <= 0:
                del open_at[i]
                continue
            for number, n in slices:
                if wanted[i] <= n:
                    break
                wanted[i] -= n
            low, width = low + number * width / SLICES, width / SLICES
            open_at[i] = low, width
            if n <= FEW or width <= FINEST:
                row = rows.where(inside(low, width)).orderBy(draw, key).select(draw, key).offset(wanted[i] - 1).first()
                cuts[i] = Cut(row[0], row[1])
                del open_at[i]
    return cuts
