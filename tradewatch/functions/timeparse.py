"""Event-time parsing that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms accepted for a trade's event time: a date, or a date and time with optional
# seconds and fraction, each optionally followed by Z or a numeric offset in hours or hours and minutes.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
_DAY_MICROS = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Read ISO-8601 text as a timestamp; text without an offset is UTC.

    A bare date means midnight. Any other text, including empty text, gives NULL instead of an
    error, so a bad time never drops or fails its row.
    """
    is_date = F.length(text) == 10
    with_time = F.when(is_date, F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    full_offset = F.regexp_replace(F.regexp_replace(with_time, r"(T.*[+-]\d{2})$", "$1:00"), r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    with_time = F.regexp_replace(full_offset, r"T(\d{2}:\d{2})(?=$|Z|[+-])", "T$1:00")
    zoned = F.when(with_time.rlike(_HAS_OFFSET), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), F.try_to_timestamp(zoned))


def utc_days(ts: Column) -> Column:
    """Whole days since 1970-01-01 UTC of a timestamp, as a long."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(utc_days(ts).cast("int"))
