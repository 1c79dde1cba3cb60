"""Column helpers used across the reports and jobs. All are built-in expressions (JVM side)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.sources.schemas import RATINGS, TS

# Audience age implied by each film rating, in rating order.
AUDIENCE_AGE = {"G": "0+", "PG": "10+", "PG-13": "13+", "R": "17+", "NC-17": "18+"}

# Binary size units used by the footprint report, smallest first; each is 1024 of the previous.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped."""
    return F.concat_ws(" ", col(first), col(last))


def address_label(address: str | Column = "address", address2: str | Column = "address2") -> Column:
    """Address lines joined by one space: a NULL second line adds nothing, an empty one a blank."""
    return F.concat_ws(" ", col(address), col(address2))


def map_values(c: str | Column, mapping: dict, default=None) -> Column:
    """Code to label through a fixed mapping; unknown codes give ``default`` (NULL by default)."""
    expr = None
    for code, label in mapping.items():
        cond = col(c) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def audience_age(rating: str | Column = "rating") -> Column:
    """Audience age of a rating, upper-cased but not trimmed; anything else is NULL."""
    return map_values(F.upper(col(rating)), AUDIENCE_AGE)


def normalized_rating(rating: str | Column = "rating") -> Column:
    """Rating trimmed of spaces and upper-cased when that is an allowed rating, else 'UNKNOWN'."""
    norm = F.upper(F.trim(col(rating)))
    return F.when(norm.isin(*RATINGS), norm).otherwise(F.lit("UNKNOWN"))


def ts_literal(value) -> Column:
    """A timestamp-without-zone literal from a string, date or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast(TS)


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open bounds [Jan 1 of year, Jan 1 of next year) as timestamp literals.

    Written as a range on the bare column (not ``year(ts) = y``) so Parquet row groups are pruned.
    """
    return ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")


def in_period(ts: str | Column, start, end=None) -> Column:
    """``start <= ts < end`` (open-ended without ``end``) on the bare column."""
    cond = col(ts) >= ts_literal(start)
    if end is not None:
        cond = cond & (col(ts) < ts_literal(end))
    return cond


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def add_days(ts: str | Column, days: str | Column) -> Column:
    """Add a per-row whole number of days to a timestamp, keeping the time of day."""
    return col(ts) + F.make_dt_interval(days=col(days).cast("int"))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier)."""
    seconds = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("int")


def fractional_days_between(start: str | Column, end: str | Column) -> Column:
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def size_pretty(nbytes: str | Column) -> Column:
    """Bytes as text in binary units, rounded to a whole number.

    A unit is kept until the value reaches 10,240 of it, then the next unit is used
    (e.g. ``9000 bytes``, ``12 kB``).
    """
    b = col(nbytes).cast("double")
    expr = None
    for i, unit in enumerate(SIZE_UNITS):
        scaled = b / F.lit(float(1024 ** i))
        text = F.concat(F.round(scaled, 0).cast("bigint").cast("string"), F.lit(" " + unit))
        if i == len(SIZE_UNITS) - 1:
            expr = expr.otherwise(text)
        else:
            cond = F.abs(scaled) < F.lit(10240.0)
            expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def trimmed_blank(c: str | Column) -> Column:
    """TRUE when the text is empty after trimming U+0020 only (a tab is not trimmed)."""
    return F.length(F.trim(col(c))) == 0


def now_as_of() -> _dt.datetime:
    """The current time, taken once, for jobs that should see one fixed "now" throughout a run."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
