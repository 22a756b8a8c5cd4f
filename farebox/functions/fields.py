"""Column expressions for the booking attributes: numbers, minutes and serialized text.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they run inside whole-stage codegen on the executors and
never pass rows through Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres in one statute mile; an exact decimal literal, never a float.
KM_PER_MILE = Decimal("1.609344")

# The attribute text that marks an empty serialized array.
EMPTY_ARRAY = "a:0:{}"

# Longest leading number: optional spaces, a sign, digits with an optional fraction, and an
# optional exponent.  Group 1 is the number without the spaces.
# An exponent without digits ('5e') is not matched: the optional group backtracks.
_NUMBER_PREFIX = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# A plain decimal: sign, digits, optional fraction; nothing else, no spaces.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# One or more ASCII digits and nothing else (\z so that a final newline does not match).
DIGITS_ONLY = r"\A[0-9]+\z"

DEC4 = "decimal(12,4)"


def _zero4() -> Column:
    return F.lit(Decimal("0.0000")).cast(DEC4)


def numeric_prefix(text: Column) -> Column:
    """The number a text starts with, as ``decimal(12,4)``; NULL when there is none.

    ``'7.5kg'`` is 7.5, ``'1,250.00'`` is 1, ``' 8.2'`` is 8.2, ``'x'`` is NULL.  The value
    is rounded half away from zero to four places; 10^8 or more raises an error rather
    than silently billing a wrong amount.
    """
    number = F.regexp_extract(text, _NUMBER_PREFIX, 1)
    exact = F.when(number != "", number.try_cast("decimal(38,28)"))
    rounded = F.round(exact, 4)
    too_big = F.abs(rounded) >= F.lit(Decimal("100000000"))
    return F.when(
        too_big | (exact.isNull() & (number != "")),
        F.raise_error(F.concat(F.lit("number out of range: "), text)),
    ).otherwise(rounded.cast(DEC4))


def decimal_or_zero(text: Column) -> Column:
    """A numeric attribute as billing reads it: NULL, blank or non-numeric text is 0."""
    return F.coalesce(numeric_prefix(text), _zero4())


def minutes_or_zero(text: Column) -> Column:
    """Whole minutes: the value of an all-digit text ('007' is 7), otherwise 0."""
    return F.when(text.rlike(DIGITS_ONLY), text.cast("long")).otherwise(F.lit(0).cast("long"))


def is_missing(blob: Column) -> Column:
    """True when a serialized value is absent or the empty array."""
    return blob.isNull() | (blob == EMPTY_ARRAY)


def form_field(blob: Column, index: int) -> Column:
    """Answer ``index`` of a serialized booking form, cut positionally.

    Keeps the text before the first ``";}i:<index+1>;a:12:`` and then what follows the
    last ``"`` of it.  Nothing is decoded: a quote inside an answer truncates it and a
    form without a next element yields its closing ``;}}``.
    """
    marker = f'";}}i:{index + 1};a:12:'
    return F.substring_index(F.substring_index(blob, marker, 1), '"', -1)


def patient_name(blob: Column) -> Column:
    """First and last name answers joined by one space, outer spaces trimmed."""
    return F.when(is_missing(blob), F.lit("")).otherwise(
        F.trim(F.concat(form_field(blob, 0), F.lit(" "), form_field(blob, 1)))
    )


def form_answer(blob: Column, index: int) -> Column:
    """Form answer ``index``, or '' for a missing form."""
    return F.when(is_missing(blob), F.lit("")).otherwise(form_field(blob, index))


def route_address(blob: Column, index: int) -> Column:
    """Address of route point ``index`` cut out of a serialized route, '' for NULL.

    Takes the text after the last ``i:<index>;a:5:``, before the first ``";s:8:``, and
    after the last ``"``.  A one-point route repeats the pickup as dropoff and an
    address of exactly eight bytes yields the member name ``address``.
    """
    after_point = F.substring_index(blob, f"i:{index};a:5:", -1)
    before_zip = F.substring_index(after_point, '";s:8:', 1)
    return F.coalesce(F.substring_index(before_zip, '"', -1), F.lit(""))


# Level of service for each booking form id, as the billing office names them.
SERVICE_LEVELS = {
    "1806": "LH Wheelchair",
    "1882": "LH Stretcher",
    "1933": "LH Bariatric Wheelchair",
    "1934": "LH Bariatric Stretcher",
    "1044": "Main Trip",
}

# The form id of Main Trip legs, which period totals leave out.
MAIN_TRIP_FORM = 1044


def service_level(code: Column, labels: dict[str, str] | None = None) -> Column:
    """Label a service code by exact text; other codes read 'Unknown Form <code>'."""
    labels = SERVICE_LEVELS if labels is None else labels
    fallback = F.concat(F.lit("Unknown Form "), F.coalesce(code, F.lit("")))
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    return fallback if expr is None else expr.otherwise(fallback)


def leg_miles(km: Column) -> Column:
    """Kilometres to miles, exact decimal division, rounded half up to 0.1."""
    return F.round(km / F.lit(KM_PER_MILE), 1)


def leg_charge(miles: Column, rate: Column) -> Column:
    """Miles times a per-mile rate, rounded half up to cents."""
    return F.round(miles * rate, 2)


def format_duration(minutes: Column) -> Column:
    """Minutes as 'H:MM'; hours are not padded and do not wrap at 24."""
    return F.concat(
        F.floor(minutes / 60).cast("string"),
        F.lit(":"),
        F.lpad((minutes % 60).cast("string"), 2, "0"),
    )


def service_date_text(ts: Column) -> Column:
    """A wall-clock timestamp as 'MM/dd/yyyy', independent of the session time zone."""
    return F.concat(
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
    )


def service_time_text(ts: Column) -> Column:
    """A wall-clock timestamp as 'hh:mm AM' (12-hour clock, seconds dropped), zone-free."""
    hour = F.hour(ts)
    hour12 = ((hour + 11) % 12) + 1
    return F.concat(
        F.lpad(hour12.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")),
    )


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def half_month_start(day: Column) -> Column:
    """First day of the half-month billing period holding ``day``: the 1st or the 16th."""
    return F.when(F.dayofmonth(day) <= 15, F.trunc(day, "month")).otherwise(F.date_add(F.trunc(day, "month"), 15))


def half_month_end(day: Column) -> Column:
    """Last day of the half-month billing period holding ``day``: the 15th or month end."""
    return F.when(F.dayofmonth(day) <= 15, F.date_add(F.trunc(day, "month"), 14)).otherwise(F.last_day(day))


def csv_field(value: Column, quote_empty: bool = False, null_text: str = "") -> Column:
    """One CSV field with minimal quoting: enclosed in quotes, inner quotes doubled,
    exactly when it holds a comma, a quote, CR or LF.  NULL becomes ``null_text``; with
    ``quote_empty`` the empty string is written ``""`` to keep it apart from a blank NULL."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.rlike('[,"\r\n]')
    if quote_empty:
        needs_quotes = needs_quotes | (text == "")
    return F.when(text.isNull(), F.lit(null_text)).when(needs_quotes, quoted).otherwise(text)


def csv_line(*values: Column, quote_empty: bool = False, null_text: str = "") -> Column:
    """A CSV record (without its line end) from field columns."""
    return F.concat_ws(",", *[csv_field(v, quote_empty, null_text) for v in values])
