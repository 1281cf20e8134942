"""Ordering helpers: top-k with a repeatable tie-break, and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_break: Sequence[str]):
    return [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """All rows, largest measure first; ties by the tie-break columns ascending, NULLs last."""
    return df.orderBy(*_order(measure, tie_break))


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest measure.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own best ``k`` rows, so nothing but ``k`` rows per task
    reaches the final merge.
    """
    return df.orderBy(*_order(measure, tie_break)).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], measure: str, max_rank: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank within their group is at most ``max_rank``.

    The rank is 1 plus the number of rows of the same group with a strictly
    larger measure, so ties share a rank and may give more than ``max_rank``
    rows.  A window over the rows themselves would put a hot group (one
    committee holding a large share of all athletes) into a single task.  We
    rank a histogram instead: the number of rows per (group, measure value)
    is small, the window runs over that histogram, and the kept
    (group, value) thresholds are joined back, which AQE turns into a
    broadcast when its measured size allows.
    """
    keys = list(group)
    histogram = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*keys).orderBy(F.col(measure).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Renamed copies of the keys keep the self-join unambiguous.
    alias = {k: f"_rank_key_{i}" for i, k in enumerate([*keys, measure])}
    ranked = histogram.select(
        *[F.col(k).alias(alias[k]) for k in [*keys, measure]],
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= max_rank)
    # Group keys may be NULL (a NULL committee is a group), so match them null-safely.
    cond = [F.col(k).eqNullSafe(F.col(alias[k])) for k in keys]
    cond.append(F.col(measure) == F.col(alias[measure]))
    return df.join(ranked, cond, "inner").select(*df.columns, rank_col)
