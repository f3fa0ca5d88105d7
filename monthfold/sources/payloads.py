"""Landed API responses: parsing, failure isolation and flattening.

A landed response is one row of ``api_payloads``.  Repeated landings of one
``fetch_id`` are identical copies and count once.  Bodies are parsed once with
the declared :data:`monthfold.schema.BODY`; a body that does not fit the
schema is re-checked only to tell a JSON object from non-JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.functions import periods, values

HTTP = "http"
JSON = "json"
NO_PERIODS = "no_periods"

_RESPONSE_COLUMNS = [
    "fetch_id", "run_id", "series_id", "source_code", "request_start", "request_end",
    "requested_at", "landed_at", "http_status",
]


def distinct_responses(payloads: DataFrame) -> DataFrame:
    """Each ``fetch_id`` once.  Copies are identical rows, so any one will do."""
    return payloads.dropDuplicates(["fetch_id"])


#: Buckets of 32768 bits that mark repeated responses: 32 MB, however many there are.
COPY_BUCKETS = 8192


def mark_copies(payloads: DataFrame, key: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Add ``repeated``: true for every response whose ``key`` was landed more than once.

    A first pass over the key alone finds the repeated ones and sets a bit
    for the hash of each in a bitmap of bounded size, which every task gets.
    A few other responses share such a bit and are marked too; callers treat
    marked responses as possible copies, so this only moves a few more rows.
    """
    spread = F.pmod(F.xxhash64(*key), F.lit(COPY_BUCKETS * 32768)) + 1
    twice = payloads.groupBy(*key).count().where(F.col("count") > 1).select(spread.alias("_at"))
    marks = twice.groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits")
    )
    rows = payloads.withColumn("_at", spread).withColumn("_bucket", F.bitmap_bucket_number("_at"))
    place = F.bitmap_bit_position("_at").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return rows.join(F.broadcast(marks), "_bucket", "left").select(*payloads.columns, marked.alias("repeated"))


def without_copies(payloads: DataFrame, expand: Callable[[DataFrame], DataFrame], key: list[str]) -> DataFrame:
    """``expand`` applied to every response once; ``key`` tells the rows of its result apart.

    Only what possible copies expand to is shuffled; all other rows stay where
    their response was read.
    """
    marked = mark_copies(payloads)
    single = expand(marked.where(~F.col("repeated")).drop("repeated"))
    return single.unionByName(expand(marked.where("repeated").drop("repeated")).dropDuplicates(key))


def _parse(body: Column) -> Column:
    return F.from_json(
        body, schema.BODY, {"columnNameOfCorruptRecord": schema.CORRUPT_FIELD, "mode": "PERMISSIVE"}
    )


def _error(doc: Column) -> Column:
    """The first failure that applies to a parsed response, or NULL."""
    is_object = F.when(doc.isNull(), F.lit(False)).when(
        doc[schema.CORRUPT_FIELD].isNull(), F.lit(True)
    ).otherwise(F.json_object_keys(F.col("body")).isNotNull())
    return (
        F.when(F.col("http_status") != 200, F.lit(HTTP))
        .when(~is_object, F.lit(JSON))
        .when(doc["periods"].isNull(), F.lit(NO_PERIODS))
        .otherwise(F.lit(None).cast("string"))
    )


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("doc", F.when(F.col("http_status") == 200, _parse(F.col("body"))))


def classify(responses: DataFrame) -> DataFrame:
    """Add the parsed body ``doc``, ``error`` (NULL when usable) and ``n_periods``.

    ``error`` is the first that applies: ``http`` for a status other than 200,
    ``json`` when the body is NULL or not a JSON object, ``no_periods`` when
    the object has no ``periods`` array.  The status comes out of a generator
    over a one-element array, so a filter on it cannot be pushed below the
    parse and bodies are parsed exactly once.
    """
    doc = F.col("doc")
    status = F.array(F.struct(_error(doc).alias("error"), F.size(doc["periods"]).alias("n_periods")))
    return _parsed(responses).select("*", F.inline(status))


def fetch_errors(payloads: DataFrame) -> DataFrame:
    """One row per landed response that cannot be loaded, with its error kind.

    Copies are removed among the few failures, so no body is shuffled.
    """
    failed = (
        classify(payloads)
        .filter(F.col("error").isNotNull())
        .select("fetch_id", "run_id", "series_id", "http_status", "error", "landed_at")
    )
    return failed.dropDuplicates(["fetch_id"])


def usable(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Usable responses with the parsed body in ``doc``, each once unless ``copies``."""
    rows = payloads if copies else distinct_responses(payloads)
    return classify(rows).filter(F.col("error").isNull())


def flatten_responses(responses: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """One raw row per ``periods`` element of the usable responses among ``responses``.

    Text stays as received: ``period_label`` is the element's name,
    ``value_text`` the first of its values and ``series_name`` the name of the
    first ``config.series`` entry.  Empty ``periods`` give no rows.  The
    elements are generated straight from the parse, and unusable responses
    generate none, so bodies are parsed once.  ``more`` columns are taken from
    the parsed body ``doc``.
    """
    more = more or {}
    parsed = responses if "doc" in responses.columns else _parsed(responses)
    doc = F.col("doc")
    error = F.col("error") if "error" in parsed.columns else _error(doc)
    elements = F.when(
        error.isNull(),
        F.transform(
            doc["periods"],
            lambda e, i: F.struct(
                i.alias("period_index"), e["name"].alias("period_label"), F.get(e["values"], 0).alias("value_text")
            ),
        ),
    )
    # Taken from the body before it is divided, else every row would carry a copy of the body.
    parsed = parsed.withColumns({"series_name": F.get(doc["config"]["series"], 0)["name"], **more})
    return parsed.select(*_RESPONSE_COLUMNS, "series_name", *more, F.inline(elements)).select(
        *_RESPONSE_COLUMNS, "period_index", "period_label", "value_text", "series_name", *more
    )


def landed_rows(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Raw period rows and failed responses in one pass over the bodies.

    Each response once unless ``copies``; a usable response yields one row per
    ``periods`` element with ``error`` NULL, an unusable one yields a single row
    with its ``error`` and NULL period fields.
    """
    return _landed_rows(payloads) if copies else without_copies(payloads, _landed_rows, ["fetch_id", "period_index"])


def _landed_rows(payloads: DataFrame) -> DataFrame:
    parsed = _parsed(payloads)
    doc = F.col("doc")
    error = _error(doc)
    empty = F.lit(None)
    elements = F.when(
        error.isNull(),
        F.transform(
            doc["periods"],
            lambda e, i: F.struct(
                i.alias("period_index"), e["name"].alias("period_label"),
                F.get(e["values"], 0).alias("value_text"), empty.cast("string").alias("error"),
            ),
        ),
    ).otherwise(
        F.array(F.struct(
            empty.cast("int").alias("period_index"), empty.cast("string").alias("period_label"),
            empty.cast("string").alias("value_text"), error.alias("error"),
        ))
    )
    parsed = parsed.withColumn("series_name", F.get(doc["config"]["series"], 0)["name"])
    return parsed.select(*_RESPONSE_COLUMNS, "series_name", F.inline(elements))


def flatten(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Raw period rows of every usable response in ``api_payloads``.

    With ``copies`` set, repeated landings of a response are not removed;
    callers whose result does not change with copies (first or last arrival,
    distinct counts) use it to skip the search for copies.  Otherwise the rows
    of repeated responses are shuffled, and no others.
    """
    return flatten_responses(payloads) if copies else without_copies(payloads, flatten_responses, ["fetch_id", "period_index"])


def flatten_by_run(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`flatten` in two parts, by whether a run may have received a key twice.

    The first part comes from responses that are the only one of their run and
    series.  Its column ``alone`` tells that the response names every label
    once, so that no other row has the same run, series and label.  The second
    part, of all other responses, is the only one that is shuffled.
    """
    marked = mark_copies(payloads, ("run_id", "series_id"))
    labels = F.transform(F.col("doc.periods"), lambda e: e["name"])
    single = flatten_responses(
        marked.where(~F.col("repeated")).drop("repeated"), {"alone": F.size(F.array_distinct(labels)) == F.size(labels)}
    )
    shared = flatten_responses(marked.where("repeated").drop("repeated"))
    return single, shared.dropDuplicates(["fetch_id", "period_index"])


def response_counts(payloads: DataFrame) -> DataFrame:
    """Per usable response, once each: its run and series, periods received, and values that are numbers."""

    def count(responses: DataFrame) -> DataFrame:
        periods_ = F.col("doc.periods")
        numbers = F.filter(periods_, lambda e: values.clean_number(F.get(e["values"], 0)).isNotNull())
        sizes = F.array(F.struct(_error(F.col("doc")).alias("error"), F.size(periods_).alias("n_periods"), F.size(numbers).alias("n_values")))
        # The counts come out of a generator, like the status in classify, so bodies are parsed once.
        found = _parsed(responses).select("fetch_id", "run_id", "series_id", F.inline(sizes))
        return found.where(F.col("error").isNull()).drop("error")

    return without_copies(payloads, count, ["fetch_id"])


def with_value(flat: DataFrame) -> DataFrame:
    """Add the cleaned ``value``."""
    return flat.withColumn("value", values.clean_number(F.col("value_text")))


def with_reject_reason(flat: DataFrame) -> DataFrame:
    """Add ``value`` and ``reason``: why a raw row cannot be loaded, or NULL.

    The first that applies: the label's error, ``no_value`` for a NULL, blank
    or ``n.d.`` value text, ``bad_number`` for any other text that does not
    clean to a number.  Rows that already have a ``reason`` are returned as they are.
    """
    if "reason" in flat.columns:
        return flat
    missing = values.is_missing_marker(F.col("value_text"))
    reason = F.coalesce(
        periods.label_error(F.col("period_label")),
        F.when(F.col("value").isNull(), F.when(missing, F.lit("no_value")).otherwise(F.lit("bad_number"))),
    )
    return with_value(flat).withColumn("reason", reason)


def observations_from_flat(flat: DataFrame) -> DataFrame:
    """Clean observation rows: a valid label and a number."""
    value = F.col("value") if "value" in flat.columns else values.clean_number(F.col("value_text"))
    date = periods.label_date(F.col("period_label"))
    # Both come out of a generator, so the filter doesn't compute them a second time.
    found = F.inline(F.array(F.struct(value.alias("value"), date.alias("period_date"))))
    rows = flat.select(*[c for c in flat.columns if c not in ("value", "period_date", "year")], found)
    rows = rows.filter(F.col("value").isNotNull() & F.col("period_date").isNotNull())
    return rows.withColumn("year", F.year("period_date")).select(*[f.name for f in schema.OBSERVATIONS.fields])


def observations(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Clean observations of every usable response, one per received period.

    ``copies`` keeps repeated landings (see :func:`flatten`).
    """
    return observations_from_flat(flatten(payloads, copies))


def rejected_rows(flat: DataFrame) -> DataFrame:
    """Raw rows that cannot be loaded, with the first reason each fails."""
    return (
        with_reject_reason(flat)
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "period_index", "series_id", "period_label", "value_text", "reason")
    )
