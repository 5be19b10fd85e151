"""The weekday run calendar: one run every Monday to Friday at 06:00:00 UTC.

Each run drains every topic record that arrived before it, so a record belongs to the first run
instant strictly later than its broker time. Runs are identified by their date as yyyymmdd.
All arithmetic is on epoch microseconds and day numbers, independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_SECOND_OF_DAY = 6 * 3600
_DAY_MICROS = 86_400_000_000
_RUN_MICROS = RUN_SECOND_OF_DAY * 1_000_000


def _weekday(day: Column) -> Column:
    """Monday = 0 ... Sunday = 6 for a day number (1970-01-01 was a Thursday)."""
    return F.pmod(day + F.lit(3), F.lit(7))


def run_day_after(ts: Column) -> Column:
    """Day number of the first weekday 06:00 run strictly after ``ts``."""
    micros = F.unix_micros(ts)
    time_of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    day = ((micros - time_of_day) / F.lit(_DAY_MICROS)).cast("long")
    candidate = F.when(time_of_day < F.lit(_RUN_MICROS), day).otherwise(day + F.lit(1))
    weekday = _weekday(candidate)
    return (
        F.when(weekday == 5, candidate + F.lit(2))
        .when(weekday == 6, candidate + F.lit(1))
        .otherwise(candidate)
    )


def run_instant(run_day: Column) -> Column:
    """The 06:00:00 UTC instant of a run day."""
    return F.timestamp_seconds(run_day * F.lit(86_400) + F.lit(RUN_SECOND_OF_DAY))


def batch_id_of_run(run_day: Column) -> Column:
    """The run's date written as the number yyyymmdd."""
    date = F.date_from_unix_date(run_day.cast("int"))
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast("long")


def window_open_day(run_day: Column) -> Column:
    """Day number of the previous weekday run, where a run's window of records opens."""
    return F.when(_weekday(run_day) == 0, run_day - F.lit(3)).otherwise(run_day - F.lit(1))


def run_day_of_batch(batch_id: Column) -> Column:
    """Inverse of batch_id_of_run: the day number of a yyyymmdd run id."""
    date = F.to_date(batch_id.cast("string"), "yyyyMMdd")
    return F.unix_date(date).cast("long")
