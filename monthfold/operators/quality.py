"""Data-quality gates and run statistics, for every run at once.

A run's *received batch* is its received rows that carry a number, before
de-duplication and before labels are checked.  Every gate is one grouped
aggregate over all runs keyed by ``run_id``; nothing loops over runs.

All gates also take a :func:`summary` of the batch in its place, so that a
report with several gates parses and moves its rows only once.  Where a batch
has the column ``alone``, rows with it set are known to be the only ones of
their run, series and label, and aren't moved to look for others.

"First arrival" is an aggregate, not a window: ``min(struct(landed_at,
fetch_id, period_index, ...))`` combines map-side, so a key that holds a large
share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.operators.views import outside_bounds

CRITICAL = "critical"
WARNING = "warning"
OK = "ok"
NULL_SHARE_LIMIT = 0.10
GATED_COLUMNS = ("series_id", "period_label", "value")

ARRIVAL_ORDER = ("landed_at", "fetch_id", "period_index")


def first_arrival(rows: DataFrame, keys, carry) -> DataFrame:
    """One row per key: the row with the smallest (landed_at, fetch_id, period_index)."""
    order = [c for c in ARRIVAL_ORDER if c not in keys]
    carry = [c for c in carry if c not in keys and c not in order]
    pick = F.min(F.struct(*order, *carry)).alias("_first")
    out = rows.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *carry)])


def last_arrival(rows: DataFrame, keys, carry) -> DataFrame:
    """One row per key: the row with the largest (landed_at, fetch_id, period_index)."""
    order = [c for c in ARRIVAL_ORDER if c not in keys]
    carry = [c for c in carry if c not in keys and c not in order]
    pick = F.max(F.struct(*order, *carry)).alias("_last")
    out = rows.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in (*order, *carry)])


def _rows(batch: DataFrame) -> Column:
    """How many received rows a row stands for: ``n`` in a summary, else one."""
    return F.col("n") if "n" in batch.columns else F.lit(1)


def _not_alone(batch: DataFrame) -> DataFrame:
    """Rows that may share their run, series and label with another."""
    return batch.where(~F.col("alone")) if "alone" in batch.columns else batch


def summary(batch: DataFrame) -> DataFrame:
    """Received rows by run, series, label and value: their number ``n`` and the first of them to arrive.

    Summaries merge: the summary of several summaries' union is that of all their rows.
    """
    first = F.min(F.struct(*ARRIVAL_ORDER, "series_name")).alias("first")
    rows = batch.groupBy("run_id", "series_id", "period_label", "value").agg(first, F.sum(_rows(batch)).alias("n"))
    return rows.select("run_id", "series_id", "period_label", "value", "first.*", "n")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def structure_check(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Per run: rows and distinct series of its batch; critical when empty."""
    counts = batch.groupBy("run_id").agg(
        F.sum(_rows(batch)).alias("n_rows"), F.count_distinct("series_id").alias("series")
    )
    out = runs.select("run_id").join(counts, "run_id", "left").select("run_id", _zero("n_rows"), _zero("series"))
    critical = F.col("n_rows") == 0
    return out.withColumn("critical", critical).withColumn(
        "reason", F.when(critical, F.lit("empty"))
    )


def null_rates(batch: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """Per non-empty run and gated column: NULL count, share and level.

    Above ``limit`` is critical, any NULL a warning; exactly ``limit`` passes
    as a warning.
    """
    rows = _rows(batch)
    nulls = [F.sum(F.when(F.col(c).isNull(), rows).otherwise(0)).alias(c) for c in GATED_COLUMNS]
    per_run = batch.groupBy("run_id").agg(F.sum(rows).alias("n_rows"), *nulls)
    stacked = per_run.unpivot(["run_id", "n_rows"], list(GATED_COLUMNS), "column_name", "nulls")
    share = F.col("nulls") / F.col("n_rows")
    level = (
        F.when(F.col("nulls") == 0, F.lit(OK))
        .when(F.col("share") <= F.lit(limit), F.lit(WARNING))
        .otherwise(F.lit(CRITICAL))
    )
    return stacked.withColumn("share", share).withColumn("level", level).select(
        "run_id", "column_name", F.col("nulls").cast("bigint"), F.col("n_rows").cast("bigint"), "share", "level"
    )


def duplicate_counts(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Per run: rows beyond the first of each (series, period) key; NULL labels are one key."""
    per_key = _not_alone(batch).groupBy("run_id", "series_id", "period_label").agg(F.sum(_rows(batch)).alias("n"))
    per_run = per_key.groupBy("run_id").agg(F.sum(F.col("n") - 1).alias("duplicates"))
    return runs.select("run_id").join(per_run, "run_id", "left").select("run_id", _zero("duplicates"))


def deduplicated(batch: DataFrame) -> DataFrame:
    """A run batch reduced to the first arrival per (run, series, period)."""
    first = first_arrival(_not_alone(batch), ["run_id", "series_id", "period_label"], ["value", "series_name"])
    return batch.where("alone").select(*first.columns).unionByName(first) if "alone" in batch.columns else first


def range_check(deduped: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows strictly outside their series' inclusive bounds; never blocks a load."""
    bounds = rules.select("series_id", "lower_bound", "upper_bound")
    rows = deduped.join(bounds, "series_id", "inner")
    return rows.filter(outside_bounds(F.col("value"), F.col("lower_bound"), F.col("upper_bound"))).select(
        "run_id", "series_id", "period_label", "value", "lower_bound", "upper_bound"
    )


def with_outlier_flag(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_outlier``; series without a rule and NULL values are never outliers."""
    bounds = rules.select("series_id", "lower_bound", "upper_bound")
    joined = rows.join(bounds, "series_id", "left")
    return joined.withColumn(
        "is_outlier", outside_bounds(F.col("value"), F.col("lower_bound"), F.col("upper_bound"))
    ).drop("lower_bound", "upper_bound")


def series_stats(deduped: DataFrame) -> DataFrame:
    """Per run and series present: rows (NULL values included), min, max and mean."""
    return deduped.groupBy("run_id", "series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def scorecard(selected: DataFrame, deduped: DataFrame, rules: DataFrame, nonempty_runs: DataFrame) -> DataFrame:
    """Per non-empty run, a line for every selected series, zeros where nothing arrived."""
    flagged = with_outlier_flag(deduped, rules)
    stats = flagged.groupBy("run_id", "series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    lines = selected.select("run_id", "series_id").join(nonempty_runs.select("run_id"), "run_id", "left_semi")
    out = lines.join(stats, ["run_id", "series_id"], "left")
    return out.select(
        "run_id", "series_id", _zero("n_rows"), _zero("outliers"), "min_value", "max_value", "mean_value"
    )


def check_summary(runs: DataFrame, batch: DataFrame, rules: DataFrame) -> DataFrame:
    """Four rows per run: structure, nulls, duplicates and ranges, each with ok and n."""
    flagged, n = with_outlier_flag(batch, rules), _rows(batch)
    per_run = flagged.groupBy("run_id").agg(
        F.sum(n).alias("structure"),
        F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_outlier"), n).otherwise(0)).alias("ranges"),
    )
    dups = duplicate_counts(runs, batch)
    wide = (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .join(dups, "run_id", "left")
        .select("run_id", _zero("structure"), _zero("nulls"), _zero("duplicates"), _zero("ranges"))
    )
    long = wide.unpivot(["run_id"], ["structure", "nulls", "duplicates", "ranges"], "check_name", "n")
    ok = F.when(F.col("check_name") == "structure", F.lit(True)).otherwise(F.col("n") == 0)
    return long.select("run_id", "check_name", ok.alias("ok"), F.col("n").cast("bigint"))


def critical_runs(runs: DataFrame, batch: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """Run ids with a critical finding: an empty batch or a NULL share above ``limit``."""
    empty = structure_check(runs, batch).filter("critical").select("run_id")
    nulls = null_rates(batch, limit).filter(F.col("level") == CRITICAL).select("run_id")
    return empty.unionByName(nulls).distinct()


def findings(runs: DataFrame, batch: DataFrame, rules: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """Every gate finding per run with its severity: critical, warning or info."""
    struct_rows = structure_check(runs, batch).select(
        "run_id",
        F.lit("structure").alias("check_name"),
        F.when(F.col("critical"), F.lit(CRITICAL)).otherwise(F.lit("info")).alias("severity"),
        F.col("n_rows").alias("n"),
    )
    null_rows = null_rates(batch, limit).filter(F.col("level") != OK).select(
        "run_id",
        F.concat(F.lit("nulls:"), F.col("column_name")).alias("check_name"),
        F.col("level").alias("severity"),
        F.col("nulls").alias("n"),
    )
    dup_rows = duplicate_counts(runs, batch).filter(F.col("duplicates") > 0).select(
        "run_id", F.lit("duplicates").alias("check_name"), F.lit(WARNING).alias("severity"),
        F.col("duplicates").alias("n"),
    )
    range_rows = range_check(deduplicated(batch), rules).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select("run_id", F.lit("ranges").alias("check_name"), F.lit(WARNING).alias("severity"), "n")
    return struct_rows.unionByName(null_rows).unionByName(dup_rows).unionByName(range_rows)


def validate(runs: DataFrame, batch: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """The validation chain: de-duplicated rows of every run without a critical finding."""
    bad = critical_runs(runs, batch, limit)
    return deduplicated(batch).join(F.broadcast(bad), "run_id", "left_anti")
