"""Yearly patterns, leading series and forecasts over the stored values.

All three work on one series at a time by windows partitioned by
``series_id``; a series holds at most one row per month, so no partition key
grows with the number of series.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.operators import views, windows

INFLATION = "cpi_headline_monthly"
MAX_LAG = 12
MIN_MONTHS = 24
FORECAST_CUT_OFF = "2025-12-01"


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def seasonal_adjust(store: DataFrame) -> DataFrame:
    """Values without their yearly pattern.

    ``trend`` is the centred mean of a year (the outer two of 13 months count
    half) and NULL beside a gap.  A month's factor is the median of its
    deviations from the trend over the years, less the mean of the twelve
    medians; ``adjusted`` is NULL for series that lack one of them.
    """
    rows = views.valid_rows(store).filter(F.col("value").isNotNull()).withColumn("_m", _month_number("period_date"))
    months = Window.partitionBy("series_id").orderBy("_m")
    year, inner = months.rangeBetween(-6, 6), months.rangeBetween(-5, 5)
    centred = (F.sum("value").over(inner) + (F.first("value").over(year) + F.last("value").over(year)) / 2) / 12
    rows = rows.withColumn("trend", F.when(F.count("value").over(year) == 13, centred))
    medians = rows.groupBy("series_id", F.month("period_date").alias("_month")).agg(
        F.median(F.col("value") - F.col("trend")).alias("_median")
    )
    level = medians.groupBy("series_id").agg(F.avg("_median").alias("_level"), F.count("_median").alias("_months"))
    factors = medians.join(level.filter("_months = 12"), "series_id").select(
        "series_id", "_month", (F.col("_median") - F.col("_level")).alias("_factor")
    )
    return rows.withColumn("_month", F.month("period_date")).join(factors, ["series_id", "_month"], "left").select(
        "series_id", "period_label", "period_date", "value", "trend", (F.col("value") - F.col("_factor")).alias("adjusted")
    )


def lead_lag(store: DataFrame, target: str = INFLATION) -> DataFrame:
    """How many months each series' changes run ahead of the target, by rank correlation.

    Every change meets the target's value 0 to 12 months later.  Lags with
    fewer than 24 common months or without any variation drop out; of the
    others the smallest with the strongest correlation is kept.
    """
    rows = views.valid_rows(store)
    followed = rows.filter((F.col("series_id") == target) & F.col("value").isNotNull()).select(
        _month_number("period_date").alias("_m"), F.col("value").alias("y")
    )
    changes = windows.with_pct_change(rows.filter(F.col("series_id") != target)).filter(F.col("pct_change").isNotNull())
    pairs = changes.select(
        "series_id", F.round("pct_change", 6).alias("x"), _month_number("period_date").alias("_from"),
        F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_months"),
    ).withColumn("_m", F.col("_from") + F.col("lag_months")).join(followed, "_m")

    def mean_rank(column: str) -> Column:
        lag = Window.partitionBy("series_id", "lag_months").orderBy(column)
        up_to_equal = F.count(F.lit(1)).over(lag.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return (F.rank().over(lag) + up_to_equal) / 2

    ranked = pairs.withColumn("_rx", mean_rank("x")).withColumn("_ry", mean_rank("y"))
    # Unlike corr, this gives NULL for ranks that don't vary where Spark treats a division by zero as an error.
    spread = F.stddev_pop("_rx") * F.stddev_pop("_ry")
    lags = ranked.groupBy("series_id", "lag_months").agg(
        F.try_divide(F.covar_pop("_rx", "_ry"), spread).alias("_r"), F.count(F.lit(1)).alias("n"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies"),
    ).filter((F.col("n") >= MIN_MONTHS) & F.col("_varies"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r")))
    best = lags.withColumn("correlation", bounded).groupBy("series_id").agg(
        F.collect_list(F.struct("lag_months", "correlation", "n")).alias("_lags"),
        F.max(F.abs("correlation")).alias("_top"),
    )
    near_top = F.filter("_lags", lambda lag: F.abs(lag["correlation"]) >= F.col("_top") - 1e-9)
    return best.select("series_id", F.inline(F.array(F.array_min(near_top))))


FEATURES = ("_gap", "_near_gap", "_drift", "_noisy_gap", "_noisy_near_gap", "_noisy_drift")

# Distances beyond so many typical moves count as this many.
BOUND = 5.0

# Share of the expected move that a forecast makes: a cautious one is nearer than the last value more often.
CAUTION = 0.5


def _with_features(rows: DataFrame) -> DataFrame:
    """What is known at each month: distances from recent medians, the drift, and how noisy the series is.

    All are measured in typical half-year moves, so that one model fits series
    of any unit; medians and bounds keep single slips from mattering.  A noisy
    series moves as far in one month as in six.
    """
    ordered = Window.partitionBy("series_id").orderBy("period_date")
    year, quarter, years = ordered.rowsBetween(-11, 0), ordered.rowsBetween(-2, 0), ordered.rowsBetween(-47, 0)
    rows = (
        rows.withColumn("_n", F.count("value").over(ordered))
        .withColumn("_change", F.col("value") - F.lag("value").over(ordered))
        .withColumn("_move", F.col("value") - F.lag("value", 6).over(ordered))
        .withColumn("_scale", F.percentile(F.abs("_move"), 0.5).over(years))
        .withColumn("_step", F.percentile(F.abs("_change"), 0.5).over(years))
        .withColumn("_year", F.percentile("value", 0.5).over(year))
        .withColumn("_quarter", F.percentile("value", 0.5).over(quarter))
        .withColumn("_way", F.percentile("_move", 0.5).over(quarter))
    )

    def in_moves(amount: Column) -> Column:
        moves = F.coalesce(F.try_divide(amount, F.col("_scale")), F.lit(0.0))
        return F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), moves))

    rows = (
        rows.withColumn("_gap", in_moves(F.col("_year") - F.col("value")))
        .withColumn("_near_gap", in_moves(F.col("_quarter") - F.col("value")))
        .withColumn("_drift", in_moves(F.col("_way")))
        .withColumn("_noise", in_moves(F.col("_step")))
    )
    for name in ("_gap", "_near_gap", "_drift"):
        rows = rows.withColumn(f"_noisy{name}", F.col(name) * F.col("_noise"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)


def forecast(store: DataFrame, cut_off: str = FORECAST_CUT_OFF) -> DataFrame:
    """The twelve months after the cut-off for every series with two years of values.

    One linear model is learned from all series: what each knew at the end of
    a past year against the months of the next.  Nothing after the cut-off is
    read.  Without any past year to learn from, the last value is repeated.
    """
    end = F.lit(cut_off).cast("date")
    rows = views.valid_rows(store).filter(F.col("value").isNotNull() & (F.col("period_date") <= end))
    known = _with_features(rows.select("series_id", "period_date", "value")).filter(F.col("_n") >= MIN_MONTHS)
    year_ends = known.filter(F.month("period_date") == F.month(end)).select(
        "series_id", "_features", "_scale", F.col("value").alias("_last"), _month_number("period_date").alias("_origin")
    )
    later = rows.select(
        "series_id", F.col("value").alias("_later"),
        (F.floor((_month_number("period_date") - F.month(end) - 1) / 12) * 12 + F.month(end)).alias("_origin"),
    )
    moved = F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), (F.col("_later") - F.col("_last")) / F.col("_scale")))
    past = year_ends.filter("_scale > 0").join(later, ["series_id", "_origin"]).select("_features", moved.alias("_seen"))
    latest = known.groupBy("series_id").agg(
        F.max_by(F.struct("value", "_scale", "_features"), "period_date").alias("_k")
    ).select("series_id", F.col("_k.value").alias("last_value"), "_k._scale", "_k._features")
    if past.isEmpty():
        latest = latest.withColumn("_moved", F.lit(0.0))
    else:
        model = LinearRegression(
            featuresCol="_features", labelCol="_seen", predictionCol="_moved", regParam=0.01, fitIntercept=False
        )
        latest = model.fit(past).transform(latest)
    expected = F.col("last_value") + F.lit(CAUTION) * F.col("_moved") * F.col("_scale")
    finite = F.when(F.abs(expected) < float("inf"), expected)
    return latest.select(
        "series_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_ahead"), "last_value",
        F.coalesce(finite, "last_value").alias("forecast"),
    ).select("series_id", F.add_months(end, F.col("_ahead")).alias("period_date"), "last_value", "forecast")
