"""Skew-resistant window functions that stay parallel when one key has a large share of the rows.

A standard window sorts all rows of a key in one task. Here a hot key is range-partitioned into
slices of consecutive rows. A window function runs within each slice, runs again over one summary
row per slice, and the two results are merged. Other keys use a standard window.

    timeline = OrderedGroups(events, ["source"], [F.col("arrival_seq")])
    timeline.scan(newest=max_before("timestamp"), earlier=sum_before(F.lit(1))).rows()
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from wiredesk.operators.skew import group_hash, sample_slice_boundaries
from wiredesk.sources.files import materialise

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: Column | str
    #: Applies the function to a value over an ordered window.
    over: Callable[[Column | str, WindowSpec], Column]
    #: Aggregates a whole slice, given each row's sort key.
    summary: Callable[[Column], Column]
    #: Combines the within-slice and cross-slice results into the final value.
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over the key's preceding rows, which is 0 on its first row."""
    return Scan(
        value,
        over=lambda values, window: zeroifnull(
            F.sum(values).over(window.rowsBetween(*_PRECEDING_FRAME))
        ),
        summary=lambda sort_key: F.sum(value),
        merge=lambda within, across: within + zeroifnull(across),
    )


def sum_overall(value: Column | str) -> Scan:
    """Build a scan for the sum over all of the key's rows."""
    return Scan(
        value,
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: F.sum(value),
        merge=lambda within, across: coalesce(across, within),
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum value in the key's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.max(values).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: F.max(value),
        merge=greatest,
    )


def first_before(value: Column | str) -> Scan:
    """Build a scan for the first non-null value in the key's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: first(values, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: min_by(value, when(isnotnull(value), sort_key)),
        merge=lambda within, across: coalesce(across, within),
    )


def last_before(value: Column | str) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: last(values, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        merge=coalesce,
    )


def lead_value(value: Column | str) -> Scan:
    """Build a scan for the value in the key's next row. ``value`` must not be null."""
    return Scan(
        value,
        over=lambda values, window: lead(values).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        merge=coalesce,
    )


class OrderedGroups:
    """Rows grouped by key and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within each key. With no keys, the whole input is one group.
    Chained scans reuse the same slices and therefore share a shuffle.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]):
        self._keys = list(keys)
        self._order = [f"_order_{i}" for i in range(len(order_by))]
        self._rows = df.withColumns(dict(zip(self._order, order_by)))
        key_hash = group_hash(keys)
        sort_key = struct(key_hash.alias("group"), *self._order)
        boundaries = sample_slice_boundaries(self._rows, key_hash, sort_key)
        self._is_sliced = bool(boundaries)
        if boundaries:
            # Materialise hot-key rows so that the slice summaries don't rescan the whole input.
            is_hot = key_hash.isin(sorted({hot_hash for hot_hash, _ in boundaries}))
            sliced = _with_slice(
                self._rows.where(is_hot),
                sort_key,
                [boundary for _, boundary in boundaries],
            )
            hot_rows = materialise(sliced, "hot-rows")
            self._rows = self._rows.where(~is_hot).unionByName(
                hot_rows, allowMissingColumns=True
            )

    def rows(self) -> DataFrame:
        """Return the rows with the scan columns added so far."""
        return self._rows.drop("_slice", *self._order)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for subsequent scans."""
        return self._holding(self._rows.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add a column for each window function."""
        slice_keys = [*self._keys, "_slice"] if self._is_sliced else self._keys
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        within_slice = self._rows.withColumns(
            {n: s.over(s.value, slice_window) for n, s in scans.items()}
        )
        if not self._is_sliced:
            return self._holding(within_slice)

        across_slices = self._across_slices(scans)
        join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in slice_keys]
        merged = {n: s.merge(col(n), col(f"_across_{n}")) for n, s in scans.items()}
        # Safe to broadcast: there is one row per slice, and cluster size determines the slice count.
        joined = within_slice.join(broadcast(across_slices), join_condition, "left")
        return self._holding(joined.withColumns(merged).drop(*across_slices.columns))

    def _across_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self._keys, "_slice"]
        summaries = [
            s.summary(struct(*self._order)).alias(name) for name, s in scans.items()
        ]
        slices = (
            self._rows.where(isnotnull("_slice")).groupBy(*slice_keys).agg(*summaries)
        )
        key_window = Window.partitionBy(*self._keys).orderBy("_slice")
        return slices.select(
            *[col(key).alias(f"_of_{key}") for key in slice_keys],
            *[
                s.over(name, key_window).alias(f"_across_{name}")
                for name, s in scans.items()
            ],
        )

    def _holding(self, df: DataFrame) -> "OrderedGroups":
        clone = copy(self)
        clone._rows = df
        return clone


def _with_slice(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below a row's sort key, by binary search."""
    sliced = df.withColumns({"_place": sort_key, "_slice": lit(0)})
    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(sliced.schema["_place"].dataType)
    )
    slice_index = col("_slice")
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_index = slice_index + (1 << bit)
        reaches_boundary = get(boundary_array, candidate_index - 1) <= col("_place")
        sliced = sliced.withColumn(
            "_slice", when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    return sliced.drop("_place")
