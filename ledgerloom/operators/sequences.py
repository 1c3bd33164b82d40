"""Skew-aware window functions over the ordered rows of each key.

Non-hot keys use a regular window. Hot keys are range-partitioned into slices at position quantiles,
and the window runs within each slice. Only the first and last row of each slice are then shuffled
to one task to resolve their lag/lead values and running counts. Both paths give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ledgerloom.operators.keyed import join_null_safe, get_latest_per_key
from ledgerloom.operators.skew import HotKeys
from ledgerloom.scratch import materialize


class Sequences:
    """Window operations partitioned by key and ordered by one or two integer columns, nulls first.

    Hot keys and slice boundaries are computed from ``rows`` at construction. The methods accept any
    DataFrame with the key and order columns, so a cheaper DataFrame can be used for planning.
    Rows are deduplicated by key and position; set ``distinct`` if they are already unique.
    """

    def __init__(
        self, rows: DataFrame, key: str, order: Sequence[str], *, distinct: bool = False
    ):
        self._key = key
        self._order = tuple(order)
        self._distinct = distinct
        self._hot = HotKeys.find(rows, key)
        self._cuts = self._find_cuts(rows) if self._hot else []
        self._whole = Window.partitionBy(key).orderBy(*order)

    def line_up(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs containing the given columns.

        The structs are null where there is no adjacent row. Each entry in ``counts`` adds a running
        count of rows matching its condition, including the current row. Conditions may reference
        ``previous``.
        """
        counts = counts or {}
        offset_exprs = {
            "previous": lag(struct(*(previous or self._order))),
            "following": lead(struct(*(following or self._order))),
        }
        non_hot_df = rows.filter(~self._hot.matches()) if self._hot else rows
        if not self._distinct:
            # Deduplicating with lag shares one shuffle and sort with the subsequent windows.
            position = struct(*self._order)
            is_duplicate = lag(position).over(self._whole).eqNullSafe(position)
            non_hot_df = (
                non_hot_df.withColumn("_copy", is_duplicate)
                .filter("NOT _copy")
                .drop("_copy")
            )
        windowed_df = _with_window_columns(
            non_hot_df, self._whole, offset_exprs, counts
        )
        if not self._hot:
            return windowed_df
        return windowed_df.unionByName(self._line_up_hot(rows, offset_exprs, counts))

    def with_runs(
        self, rows: DataFrame, value_col: str, following: Sequence[str] = ()
    ) -> DataFrame:
        """Number runs of consecutive rows with the same ``value_col``, starting at 1.

        Adds ``run_no``, ``starts_run``, ``ends_run``, ``previous`` and ``following``.
        """
        boundary_flags = {
            flag: isnull(adjacent_col)
            | ~equal_null(value_col, f"{adjacent_col}.{value_col}")
            for flag, adjacent_col in (
                ("starts_run", "previous"),
                ("ends_run", "following"),
            )
        }
        counts = {"run_no": boundary_flags["starts_run"]}
        return self.line_up(
            rows, [value_col], [value_col, *following], counts
        ).withColumns(boundary_flags)

    def _line_up_hot(
        self,
        rows: DataFrame,
        offset_exprs: Mapping[str, Column],
        counts: Mapping[str, Column],
    ) -> DataFrame:
        is_first = isnull("previous")
        is_boundary = is_first | isnull("following")
        slice_window = Window.partitionBy(self._key, "_slice").orderBy(*self._order)
        # The first row's predecessor is outside the slice, so start counting at the second row.
        slice_counts = {
            name: condition & ~is_first for name, condition in counts.items()
        }
        slices_df = _with_window_columns(
            self._hot_slices(rows), slice_window, offset_exprs, slice_counts
        )
        slices_df = materialize(slices_df.withColumn("_is_first", is_first), "slices")

        # A slice's first row contributes its own count; its last row contributes the remainder.
        adjacent_cols = {
            name: coalesce(name, expr.over(self._whole))
            for name, expr in offset_exprs.items()
        }
        increments = {
            name: when(col("_is_first") & condition, 1).otherwise(col(name))
            for name, condition in counts.items()
        }
        totals = {
            name: F.sum(expr).over(_cumulative_window(self._whole))
            for name, expr in increments.items()
        }
        boundary_df = (
            slices_df.filter(is_boundary).withColumns(adjacent_cols).withColumns(totals)
        )
        interior_df = slices_df.filter(~is_boundary)
        if counts:
            # Offset interior counts by the running count at the first row of their slice.
            boundary_df = materialize(boundary_df, "slice-edges")
            slice_starts_df = boundary_df.filter("_is_first").select(
                self._key, "_slice", struct(*counts).alias("_start")
            )
            adjusted_counts = {
                name: col(name) + col(f"_start.{name}") for name in counts
            }
            interior_df = join_null_safe(
                interior_df, slice_starts_df, [self._key, "_slice"], "inner"
            )
            interior_df = interior_df.withColumns(adjusted_counts).drop("_start")
        return interior_df.unionByName(boundary_df).drop("_slice", "_is_first")

    def _hot_slices(self, rows: DataFrame) -> DataFrame:
        """Return hot-key rows with a ``_slice`` index, deduplicating map-side before the shuffle."""
        rows = rows.filter(self._hot.matches())
        if not self._distinct:
            rows = get_latest_per_key(rows, [self._key, *self._order], self._order)
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._cuts, math.inf],
            inputCol="_position",
            outputCol="_slice",
        )
        sliced_df = bucketizer.transform(rows.withColumn("_position", self._position()))
        return sliced_df.withColumn("_slice", col("_slice").cast("int")).drop(
            "_position"
        )

    def _position(self) -> Column:
        """Encode the sort order as a non-decreasing double, with any second column as the fraction."""
        position = col(self._order[0]).cast("double")
        if len(self._order) > 1:
            position += col(self._order[1]) / 2.0**32 + 0.5
        return coalesce(position, lit(-(2.0**64)))

    def _find_cuts(self, rows: DataFrame) -> list[float]:
        num_slices = self._hot.pieces(rows.sparkSession)
        positions_df = rows.filter(self._hot.matches()).select(
            self._position().alias("position")
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        return sorted(
            set(
                positions_df.approxQuantile(
                    "position", probabilities, 0.25 / num_slices
                )
            )
        )


def _with_window_columns(
    rows: DataFrame,
    window: WindowSpec,
    offset_exprs: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    adjacent_cols = {name: expr.over(window) for name, expr in offset_exprs.items()}
    count_cols = {
        name: count_if(condition).over(_cumulative_window(window))
        for name, condition in counts.items()
    }
    return rows.withColumns(adjacent_cols).withColumns(count_cols)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
