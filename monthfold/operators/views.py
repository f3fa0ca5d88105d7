"""Analytical views over the stored fact table.

Each function takes the stored table (``id, series_id, period_label, value,
series_name, loaded_at``, derived columns optional) and returns a DataFrame.
Views that work on months first keep the rows with a valid label; the rest
keep every row and show NULL period columns for invalid labels.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions import periods
from monthfold.operators import windows

# The four core series of the catalog: the default columns of the pivot.
CORE_SERIES = (
    "fx_usd_interbank_monthly",
    "cpi_headline_monthly",
    "reserves_intl_monthly",
    "policy_rate_monthly",
)

# Inflation and policy rate: the two sides of the paired view.
PAIR_A = "cpi_headline_monthly"
PAIR_B = "policy_rate_monthly"

# Freshness statuses by the age of the last load in days: at most 1, at most
# 7, at most 30, otherwise.
FRESHNESS_LABELS = ("Actualizado", "Esta semana", "Este mes", "Desactualizado")
FRESHNESS_LIMITS = (1, 7, 30)


def valid_rows(store: DataFrame) -> DataFrame:
    """Rows with a valid label, with ``period_date`` and ``year``."""
    return periods.with_period(store).filter(F.col("period_date").isNotNull())


def long_facts(store: DataFrame) -> DataFrame:
    """Every stored row with its typed ``period_date`` and ``year`` (NULL if invalid)."""
    return periods.with_period(store).select(
        "id", "series_id", "period_label", "period_date", "year", "value", "series_name",
        "loaded_at",
    )


def calendar(store: DataFrame) -> DataFrame:
    """One row per distinct valid label in the store."""
    labels = store.select("period_label").distinct()
    names = F.array(*[F.lit(n) for n in periods.MONTH_NAMES])
    out = valid_rows(labels).withColumn("month", F.month("period_date"))
    return out.select(
        "period_label",
        "period_date",
        "year",
        "month",
        F.element_at(names, F.col("month")).alias("month_name"),
        (F.col("year") * 100 + F.col("month")).alias("yyyymm"),
    )


def pivot_wide(store: DataFrame, series=CORE_SERIES) -> DataFrame:
    """One row per valid month of any series, one ``max(value)`` column per listed series.

    Written as conditional aggregates rather than ``pivot`` so that the plan is
    a single partial-then-final hash aggregate on the month.
    """
    rows = valid_rows(store)
    cols = [
        F.max(F.when(F.col("series_id") == F.lit(s), F.col("value"))).alias(s) for s in series
    ]
    return rows.groupBy("period_label", "period_date", "year").agg(*cols)


def _annual(rows: DataFrame, order: Column) -> DataFrame:
    return rows.groupBy("series_id", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min_by("value", order).alias("open_value"),
        F.max_by("value", order).alias("close_value"),
    )


def annual_stats(store: DataFrame) -> DataFrame:
    """Per series and year: count, mean, extremes, sample deviation, open and close.

    Open and close are the values of the earliest and latest month of the
    year, NULL values included; no self-join is needed.
    """
    return _annual(valid_rows(store), F.col("period_date"))


def label_order_annual_stats(store: DataFrame) -> DataFrame:
    """Annual statistics with open and close chosen by label text order.

    The year is the label's last four digits, whatever comes before them.
    """
    rows = store.filter(F.col("period_label").rlike(r"[0-9]{4}\z")).withColumn(
        "year", F.substring(F.col("period_label"), -4, 4).try_cast("int")
    )
    return _annual(rows, F.col("period_label"))


def _side(store: DataFrame, series_id: str, tag: str) -> DataFrame:
    rows = valid_rows(store).filter(F.col("series_id") == F.lit(series_id))
    rows = windows.with_lags(rows, (1, 3))
    return rows.select(
        "period_label",
        F.col("period_date").alias(f"date_{tag}"),
        F.col("value").alias(f"value_{tag}"),
        F.col("lag_1").alias(f"lag1_{tag}"),
        F.col("lag_3").alias(f"lag3_{tag}"),
    )


def series_pair(store: DataFrame, a: str = PAIR_A, b: str = PAIR_B) -> DataFrame:
    """Two series aligned by month, months of either kept, with each side's own lags."""
    joined = _side(store, a, "a").join(_side(store, b, "b"), "period_label", "full_outer")
    return joined.select(
        "period_label",
        F.coalesce("date_a", "date_b").alias("period_date"),
        "value_a", "value_b", "lag1_a", "lag3_a", "lag1_b", "lag3_b",
    )


def series_lags(store: DataFrame, order: str = "date") -> DataFrame:
    rows = windows.with_lags(valid_rows(store), (1, 3), order=order)
    return rows.select("series_id", "period_label", "period_date", "value", "lag_1", "lag_3")


def trend(store: DataFrame, threshold: float = windows.DROP_THRESHOLD) -> DataFrame:
    rows = windows.with_trend(valid_rows(store), 12, threshold)
    return rows.select(
        "series_id", "period_label", "period_date", "value", "abs_change", "pct_change_mom",
        "moving_avg_12", "drop_alert",
    )


def drop_alerts(store: DataFrame, threshold: float = windows.DROP_THRESHOLD) -> DataFrame:
    return trend(store, threshold).filter(F.col("pct_change_mom") < F.lit(threshold)).select(
        "series_id", "period_label", "period_date", "value", "pct_change_mom"
    )


def outside_bounds(value: Column, lower: Column, upper: Column) -> Column:
    """True when a value breaks inclusive bounds; NULL values never do."""
    return F.coalesce((value < lower) | (value > upper), F.lit(False))


def outliers(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored rows strictly outside their series' bounds, with those bounds."""
    bounds = rules.select("series_id", "lower_bound", "upper_bound")
    rows = periods.with_period(store).join(bounds, "series_id", "inner")
    return rows.filter(outside_bounds(F.col("value"), F.col("lower_bound"), F.col("upper_bound"))).select(
        "id", "series_id", "period_label", "period_date", "value", "series_name", "lower_bound",
        "upper_bound",
    )


def freshness_status(age_days: Column, labels=FRESHNESS_LABELS, limits=FRESHNESS_LIMITS) -> Column:
    status = F.when(age_days <= limits[0], F.lit(labels[0]))
    for limit, label in zip(limits[1:], labels[1:]):
        status = status.when(age_days <= limit, F.lit(label))
    return status.otherwise(F.lit(labels[-1]))


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def freshness(store: DataFrame, as_of, order: str = "date") -> DataFrame:
    """Per (series, stored name): rows, first and last month, last load, age and status.

    With ``order="label"`` the first and last months are the smallest and
    largest labels compared as text, over every label, as text-sorted stores
    reported them.
    """
    rows = periods.with_period(store)
    if order == "date":
        dated = F.when(F.col("period_date").isNotNull(), F.struct("period_date", "period_label"))
    elif order == "label":
        dated = F.struct("period_label")
    else:
        raise ValueError(f"order must be 'date' or 'label', not {order!r}")
    out = rows.groupBy("series_id", "series_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(dated)["period_label"].alias("first_period"),
        F.max(dated)["period_label"].alias("last_period"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    age = F.datediff(_as_date(as_of), F.to_date("last_loaded_at"))
    return out.withColumn("age_days", age.cast("int")).withColumn(
        "status", freshness_status(F.col("age_days"))
    )


def watermarks(store: DataFrame) -> DataFrame:
    """Latest valid month per series, compared as dates.  NULL values count."""
    latest = F.max(F.struct("period_date", "period_label"))
    return (
        valid_rows(store)
        .groupBy("series_id")
        .agg(latest.alias("m"))
        .select(
            "series_id",
            F.col("m.period_label").alias("last_period_label"),
            F.col("m.period_date").alias("last_period_date"),
        )
    )


def label_order_watermarks(store: DataFrame) -> DataFrame:
    """Greatest label per series compared as text, valid or not."""
    return store.groupBy("series_id").agg(F.max("period_label").alias("last_period_label"))


def next_periods(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """First month to request for every catalog series, as unpadded ``YYYY-M``."""
    marks = watermarks(store)
    nxt = F.coalesce(
        periods.date_api(F.add_months(F.col("last_period_date"), 1)), F.lit(periods.DEFAULT_START)
    )
    return catalog.select("series_id").join(marks, "series_id", "left").select(
        "series_id", nxt.alias("next_period")
    )


def series_gaps(store: DataFrame) -> DataFrame:
    """Months missing strictly inside each series' span of valid rows.

    Each row is compared with the previous present month of its series, and
    only the missing months between the two are generated, so the work is
    proportional to the rows plus the gaps.
    """
    present = valid_rows(store).select("series_id", "period_date").distinct()
    w = windows.series_window("date")
    prev = F.lag("period_date", 1).over(w)
    spans = present.withColumn("prev_date", prev).filter(
        F.months_between("period_date", "prev_date") > 1
    )
    missing = spans.select(
        "series_id",
        F.explode(
            F.sequence(
                F.add_months("prev_date", 1),
                F.add_months("period_date", -1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("period_date"),
    )
    return missing.select("series_id", periods.date_label(F.col("period_date")).alias("period_label"), "period_date")


def store_audit(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per stored row and problem: label errors, NULL value or name, unknown series."""
    known = catalog.select("series_id").withColumn("_known", F.lit(True))
    rows = store.join(known, "series_id", "left")
    problems = F.array(
        periods.label_error(F.col("period_label")),
        F.when(F.col("value").isNull(), F.lit("null_value")),
        F.when(F.col("series_name").isNull(), F.lit("null_name")),
        F.when(F.col("_known").isNull(), F.lit("unknown_series")),
    )
    return rows.select(
        "id", "series_id", "period_label",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )


def renamed_series(store: DataFrame) -> DataFrame:
    """Series stored under two or more distinct non-NULL names, names sorted as text."""
    names = store.select("series_id", "series_name").filter(F.col("series_name").isNotNull()).distinct()
    out = names.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("series_name")).alias("names")
    )
    return out.filter(F.col("n_names") >= 2)


def pair_correlation(store: DataFrame, a: str = PAIR_A, b: str = PAIR_B) -> DataFrame:
    """Per year: months where both series have a value, and their Pearson correlation.

    Written as covariance over the product of deviations with ``try_divide``,
    so a year where one side is constant gives NULL instead of failing.
    """
    rows = valid_rows(store).filter(F.col("series_id").isin(a, b))
    years = rows.select("year").distinct()
    side_a = rows.filter(F.col("series_id") == a).select("period_label", "year", F.col("value").alias("va"))
    side_b = rows.filter(F.col("series_id") == b).select("period_label", F.col("value").alias("vb"))
    both = side_a.join(side_b, "period_label").filter(F.col("va").isNotNull() & F.col("vb").isNotNull())
    stats = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop("va", "vb"), F.stddev_pop("va") * F.stddev_pop("vb")).alias("correlation"),
        ((F.min("va") < F.max("va")) & (F.min("vb") < F.max("vb"))).alias("varies"),
    )
    out = years.join(stats, "year", "left")
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation")))
    corr = F.when((F.col("n") >= 2) & F.col("varies"), clamped)
    return out.select(
        "year", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), corr.alias("correlation")
    )


def catalog_coverage(providers: DataFrame, catalog: DataFrame, rules: DataFrame, store: DataFrame) -> DataFrame:
    """Per provider: catalog series, those with a rule, those stored and their stored rows."""
    stored = store.groupBy("series_id").agg(F.count(F.lit(1)).alias("_rows"))
    ruled = rules.select("series_id").distinct().withColumn("_rule", F.lit(1))
    per_series = catalog.select("series_id", "provider_code").join(ruled, "series_id", "left").join(
        stored, "series_id", "left"
    )
    per_provider = per_series.groupBy("provider_code").agg(
        F.count(F.lit(1)).alias("series"),
        F.count("_rule").alias("with_rule"),
        F.count("_rows").alias("stored_series"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("stored_rows"),
    )
    out = providers.select("provider_code").join(per_provider, "provider_code", "left")
    return out.select(
        "provider_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("series", "with_rule", "stored_series", "stored_rows")],
    )


def rules_check(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules for unknown series, catalog series without a rule, and inverted bounds."""
    orphan = rules.join(catalog, "series_id", "left_anti").select("series_id", F.lit("orphan_rule").alias("problem"))
    no_rule = catalog.join(rules, "series_id", "left_anti").select("series_id", F.lit("no_rule").alias("problem"))
    inverted = rules.filter(F.col("lower_bound") > F.col("upper_bound")).select(
        "series_id", F.lit("inverted").alias("problem")
    )
    return orphan.unionByName(no_rule).unionByName(inverted)
