"""Per-series row windows: changes, moving means and lags.

Every window is partitioned by ``series_id`` and ordered by ``period_date``
(``order="date"``, the default) or by the label text compared byte by byte
(``order="label"``, which reproduces stores that sorted months as text).
Frames count rows, not months: a missing month is skipped over.  All
expressions sharing one window spec plan as one Window node after a single
shuffle on ``series_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DROP_THRESHOLD = -5.0


def series_window(order: str = "date", key="series_id"):
    if order == "date":
        by = F.col("period_date")
    elif order == "label":
        by = F.col("period_label")
    else:
        raise ValueError(f"order must be 'date' or 'label', not {order!r}")
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(by)


def pct_change(value: Column, prev: Column) -> Column:
    """``(value / prev - 1) * 100``; NULL when prev is NULL or 0 or value is NULL."""
    return (F.try_divide(value, F.when(prev != 0, prev)) - F.lit(1.0)) * F.lit(100.0)


def guarded_pct_change(value: Column, prev: Column) -> Column:
    """``(value - prev) / prev * 100``; NULL when prev is NULL or 0 or value is NULL.

    This form, unlike :func:`pct_change`, gives exactly -5 for 100 then 95, so
    drop alerts use it.
    """
    return F.try_divide(value - prev, F.when(prev != 0, prev)) * F.lit(100.0)


def with_pct_change(df: DataFrame, order: str = "date", out: str = "pct_change") -> DataFrame:
    w = series_window(order)
    return df.withColumn(out, pct_change(F.col("value"), F.lag("value", 1).over(w)))


def with_moving_avg(
    df: DataFrame, rows: int = 3, order: str = "date", out: str = "moving_avg_3"
) -> DataFrame:
    """Trailing mean of the non-NULL values of this row and ``rows - 1`` before it."""
    w = series_window(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg("value").over(w))


def with_derived(df: DataFrame, order: str = "date", key="series_id") -> DataFrame:
    """Add ``pct_change`` and ``moving_avg_3``, the two stored derived columns."""
    w = series_window(order, key)
    return df.withColumn(
        "pct_change", pct_change(F.col("value"), F.lag("value", 1).over(w))
    ).withColumn("moving_avg_3", F.avg("value").over(w.rowsBetween(-2, Window.currentRow)))


def with_lags(df: DataFrame, lags=(1, 3), order: str = "date", prefix: str = "lag_") -> DataFrame:
    w = series_window(order)
    for n in lags:
        df = df.withColumn(f"{prefix}{n}", F.lag("value", n).over(w))
    return df


def with_trend(df: DataFrame, rows: int = 12, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Absolute change, guarded percent change, trailing mean and drop flag."""
    w = series_window("date")
    prev = F.lag("value", 1).over(w)
    out = (
        df.withColumn("abs_change", F.col("value") - prev)
        .withColumn("pct_change_mom", guarded_pct_change(F.col("value"), prev))
        .withColumn(
            f"moving_avg_{rows}",
            F.avg("value").over(w.rowsBetween(-(rows - 1), Window.currentRow)),
        )
    )
    return out.withColumn(
        "drop_alert",
        F.when(F.col("pct_change_mom") < F.lit(threshold), F.lit(1)).otherwise(F.lit(0)),
    )
