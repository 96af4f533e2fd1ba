"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (a cumulative sum by default).

    Each pass doubles the range that an element covers, so the cost is O(n log n). Appending to
    an array in ``aggregate`` would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)

        def combine_at(value: Column, i: Column) -> Column:
            return F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value)

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)
