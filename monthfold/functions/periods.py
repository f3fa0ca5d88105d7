"""Period encodings as native column expressions.

A month has three encodings: the store's label ``Mmm.YYYY`` with Spanish,
case-sensitive month tokens, the API's unpadded ``YYYY-M`` and a
first-of-month ``DATE``.  All logic works on the date; text appears only at
the edges.  Every function here returns a Column, so the work stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month tokens of period labels, January to December.
MONTH_TOKENS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# English month names, January to December, for the calendar dimension.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Start used when a series has no stored month yet, and the default end of a run.
DEFAULT_START = "2020-1"
DEFAULT_END = "2025-12"

LABEL_FORMAT = r"^[A-Za-z]+\.[0-9]{4}\z"
#: A label that is valid: every month token has three letters.
VALID_LABEL = rf"^(?:{'|'.join(MONTH_TOKENS)})\.[0-9]{{4}}\z"
API_FORMAT = r"^[0-9]{4}-([1-9]|1[0-2])\z"

BAD_FORMAT = "bad_format"
UNKNOWN_MONTH = "unknown_month"


def _tokens() -> Column:
    return F.array(*[F.lit(t) for t in MONTH_TOKENS])


def label_error(label: Column) -> Column:
    """NULL for a valid label, else ``bad_format`` or ``unknown_month``.

    A NULL label is ``bad_format``.
    """
    return (
        F.when(label.rlike(VALID_LABEL), F.lit(None).cast("string"))
        .when(label.rlike(LABEL_FORMAT), F.lit(UNKNOWN_MONTH))
        .otherwise(F.lit(BAD_FORMAT))
    )


def _month(label: Column) -> Column:
    """Month number of a label known to be valid."""
    return ((F.position(F.substring(label, 1, 3), F.lit("".join(MONTH_TOKENS))) + 2) / 3).cast("int")


def _year(label: Column) -> Column:
    """Year of a label known to be valid."""
    return F.substring(label, 5, 4).try_cast("int")


def label_month(label: Column) -> Column:
    """Month number 1-12 of a valid label, else NULL."""
    return F.when(label.rlike(VALID_LABEL), _month(label))


def label_year(label: Column) -> Column:
    """Year of a valid label, else NULL."""
    return F.when(label.rlike(VALID_LABEL), _year(label))


def label_date(label: Column) -> Column:
    """First day of a valid label's month, else NULL."""
    return F.when(label.rlike(VALID_LABEL), F.make_date(_year(label), _month(label), F.lit(1)))


def date_label(d: Column) -> Column:
    """``Mmm.YYYY`` label of a date's month."""
    return F.concat(
        F.element_at(_tokens(), F.month(d)), F.lit("."), F.lpad(F.year(d).cast("string"), 4, "0")
    )


def api_valid(text: Column) -> Column:
    """True when text is ``YYYY-M`` with a month 1-12 and no leading zero."""
    return F.coalesce(text.rlike(API_FORMAT), F.lit(False))


def api_date(text: Column) -> Column:
    """First day of the month of a valid ``YYYY-M`` text, else NULL."""
    ok = api_valid(text)
    return F.when(
        ok,
        F.make_date(
            F.substring_index(text, "-", 1).try_cast("int"),
            F.substring_index(text, "-", -1).try_cast("int"),
            F.lit(1),
        ),
    )


def api_label(text: Column) -> Column:
    """Store label of a valid ``YYYY-M`` text, else NULL."""
    return F.when(api_valid(text), date_label(api_date(text)))


def date_api(d: Column) -> Column:
    """Unpadded ``YYYY-M`` text of a date's month."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"))


def with_period(df, label_col: str = "period_label"):
    """Add ``period_date`` and ``year`` parsed from a label column."""
    label = F.col(label_col)
    return df.withColumn("period_date", label_date(label)).withColumn(
        "year", F.year("period_date")
    )
