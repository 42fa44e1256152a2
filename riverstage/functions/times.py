"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from calendar import monthrange
from collections.abc import Collection
from datetime import date, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_diff,
    date_format,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    format_string,
    lit,
    lpad,
    month,
    overlay,
    pmod,
    sequence,
    substr,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from riverstage.domain import (
    FLOOD_SEASON_MONTHS,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    Period,
)
from riverstage.functions.columns import ColumnOrName, as_column, case_when

MICROS_PER_SECOND = 1_000_000

# ISO 8601 date and time with a zone offset or Z. Spark's cast alone also accepts strings without
# a zone and would interpret them in the session time zone.
_DATETIME_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_MINUTE_TEXT_LENGTH = len("2024-01-01T00:00")

# Maximum number of date ranges pushed down to a single file scan.
MAX_PUSHDOWN_PERIODS = 16

# The meteorological seasons and their months.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``; return null for any other input."""
    text = as_column(text)
    text_with_seconds = overlay(text, lit(":00"), _MINUTE_TEXT_LENGTH + 1, 0)
    return (
        when(
            text.rlike(_DATETIME_MINUTE_PATTERN + _SECONDS_PATTERN + _ZONE_PATTERN),
            text,
        )
        .when(text.rlike(_DATETIME_MINUTE_PATTERN + _ZONE_PATTERN), text_with_seconds)
        .try_cast("timestamp")
    )


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Rejects naive datetimes, which depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} needs a time zone")
    return lit(dt)


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add seconds to a timestamp. Interval arithmetic would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def time_bucket(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket, counted from the epoch."""
    return floor(unix_seconds(ts) / seconds)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the timestamp's UTC date. ``to_date`` would use the session time zone."""
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(time_bucket(ts, SECONDS_PER_HOUR), lit(24)).cast("int")


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def in_period(ts: ColumnOrName, period: Period) -> Column:
    """Return whether the timestamp is within the period. Supports predicate pushdown."""
    ts = as_column(ts)
    start = day_start(lit(period.first_day))
    end = day_start(date_add(lit(period.last_day), 1))
    return (ts >= start) & (ts < end)


def on_days(ts_col: str, days: Collection[date]) -> Column:
    """Return whether the timestamp falls on one of the UTC dates. Supports predicate pushdown.

    The dates are split at the widest gaps into ranges that are pushed down to the file scan.
    If those ranges still contain gaps, a residual filter selects the exact dates.
    """
    days = sorted(set(days))
    if not days:
        return lit(False)
    gaps = [gap for gap in pairwise(days) if (gap[1] - gap[0]).days > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : MAX_PUSHDOWN_PERIODS - 1
    ]
    bounds = sorted([days[0], *[day for gap in widest_gaps for day in gap], days[-1]])
    periods = map(Period, bounds[::2], bounds[1::2])
    range_filter = reduce(or_, [in_period(ts_col, period) for period in periods])
    return (
        range_filter
        if len(widest_gaps) == len(gaps)
        else range_filter & in_dates(utc_date(ts_col), days)
    )


def in_dates(day: Column, days: Collection[date]) -> Column:
    """Like ``day.isin(days)``, but uses a single mask literal to keep plans with many dates small."""
    if not days:
        return lit(False)
    first_day = min(days)
    ordinals = {d.toordinal() for d in days}
    mask = "".join(
        "x" if n in ordinals else "-" for n in range(min(ordinals), max(ordinals) + 1)
    )
    position = date_diff(day, lit(first_day)) + 1
    return (position > 0) & (substr(lit(mask.encode()), position, lit(1)) == lit(b"x"))


def month_key(day: ColumnOrName) -> Column:
    """Return the date's month as a YYYYMM integer."""
    return year(day) * 100 + month(day)


def in_months(ts_col: str, months: Collection[int]) -> Column:
    """Like ``on_days``, but for whole months given as YYYYMM integers."""
    years_and_months = [divmod(key, 100) for key in months]
    days = [
        date(*ym, day + 1)
        for ym in years_and_months
        for day in range(monthrange(*ym)[1])
    ]
    return on_days(ts_col, days)


def period_days(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return sequence(lit(period.first_day), lit(period.last_day))


def format_utc_seconds(ts: ColumnOrName) -> Column:
    """Format a timestamp in whole seconds for the service: ``2024-01-31T23:59:59.000+00:00``."""
    epoch_seconds = unix_seconds(ts)
    return format_string(
        "%sT%02d:%02d:%02d.000+00:00",
        utc_date(ts).cast("string"),
        utc_hour(ts),
        pmod(floor(epoch_seconds / 60), lit(60)),
        pmod(epoch_seconds, lit(60)),
    )


def format_utc_micros(ts: ColumnOrName) -> Column:
    """Format a timestamp with microsecond precision: ``2024-01-31T23:59:59.000000Z``."""

    def format_component(value: Column, modulus: int) -> Column:
        return lpad(
            pmod(value, lit(modulus)).cast("string"), len(str(modulus - 1)), "0"
        )

    hour, minute, second = (time_bucket(ts, size) for size in (SECONDS_PER_HOUR, 60, 1))
    time_str = concat_ws(
        ":",
        format_component(hour, 24),
        format_component(minute, 60),
        format_component(second, 60),
    )
    fraction = format_component(unix_micros(ts), MICROS_PER_SECOND)
    date_str = utc_date(ts).cast("string")
    return concat(date_str, lit("T"), time_str, lit("."), fraction, lit("Z"))


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_label(day: ColumnOrName) -> Column:
    """Format the date's month as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")


def year_span_label(first_day: ColumnOrName, last_day: ColumnOrName) -> Column:
    """Format the years of two dates as a label such as ``2023 – 2026``."""
    return concat(
        year(first_day).cast("string"), lit(" – "), year(last_day).cast("string")
    )


def iso_year(day: ColumnOrName) -> Column:
    """Return the date's ISO week-numbering year."""
    return extract(lit("YEAROFWEEK"), day)


def season(day: ColumnOrName) -> Column:
    """Return the name of the date's meteorological season."""
    return case_when(
        (month(day).isin(*months), name) for name, months in SEASONS.items()
    )


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the date parts that reports can group by."""
    return {"year": year(day), "month": month(day), "season": season(day)}


def in_flood_season(day: ColumnOrName) -> Column:
    """Return whether the date is in the flood season, November through March."""
    return month(day).isin(*FLOOD_SEASON_MONTHS)
