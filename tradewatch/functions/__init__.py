"""Column expressions shared by the operators; all are built-in Spark functions."""

from tradewatch.functions.grading import risk_level, signed_notional, trader_tier
from tradewatch.functions.rounding import round_half_up
from tradewatch.functions.schedule import batch_id_of_run, run_day_after, run_instant, window_open_day
from tradewatch.functions.timeparse import parse_event_time, utc_date

__all__ = [
    "batch_id_of_run",
    "parse_event_time",
    "risk_level",
    "round_half_up",
    "run_day_after",
    "run_instant",
    "signed_notional",
    "trader_tier",
    "utc_date",
    "window_open_day",
]
