"""Time parsing and formatting that do not depend on the session time zone.

Reading times carry no zone and are read as UTC wall-clock times.  Formatting
is done from the instant's microseconds since the epoch, so the session's
``spark.sql.session.timeZone`` never changes a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of reading and population times: a year, then month, day, hour,
# minute and second of one or two digits each.
DEFAULT_TIME_PATTERN = "y-M-d'T'H:m:s"
# The accepted shape of such a text: four-digit year, no zone, fraction or spaces.
DEFAULT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(
    text: Column,
    pattern: str = DEFAULT_TIME_PATTERN,
    shape: str | None = DEFAULT_TIME_SHAPE,
) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall-clock time; null when it does not fit.

    ``shape`` is a regular expression the whole text must match first (pass
    ``None`` to rely on the pattern alone).  Impossible times such as 30 February
    or hour 24 are null.  An explicit ``+0000`` offset is appended before parsing
    so that the session time zone plays no part.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def _utc_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))


def utc_date_text(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC as ``yyyy-MM-dd`` (calendar year, never week-based)."""
    return F.date_from_unix_date(_utc_day(ts)).cast("string")


def time_label(ts: Column) -> Column:
    """``ts`` in UTC as ``yyyyMMddHHmmss_SSS``, milliseconds truncated."""
    day = _utc_day(ts)
    micros_of_day = F.unix_micros(ts) - day * F.lit(_MICROS_PER_DAY)
    millis = F.floor(micros_of_day / F.lit(1000))

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.regexp_replace(F.date_from_unix_date(day).cast("string"), "-", ""),
        part(F.floor(millis / 3_600_000), 2),
        part(F.pmod(F.floor(millis / 60_000), F.lit(60)), 2),
        part(F.pmod(F.floor(millis / 1000), F.lit(60)), 2),
        F.lit("_"),
        part(F.pmod(millis, F.lit(1000)), 3),
    )


def batch_id(ts: Column, interval_seconds: int = 20) -> Column:
    """Micro-batch number of a landing time: ``floor(unix seconds / interval)``.

    Computed on exact integers, so a backfill assigns the same numbers as a live
    run whose trigger fires every ``interval_seconds``.
    """
    micros = F.unix_micros(ts)
    width = F.lit(int(interval_seconds * 1_000_000))
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")
