"""UTC time arithmetic, independent of the session time zone. The run time is always supplied explicitly."""

import os
from datetime import UTC, datetime, timedelta

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_HOUR = 3_600
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
RUN_TIME_ENV_VAR = "SHELFLIFE_RUN_TIME"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time``, or the ISO timestamp a scheduler set in the environment. Raises if neither is set."""
    if run_time is None and not os.environ.get(RUN_TIME_ENV_VAR):
        raise ValueError(f"pass the run_time, or set {RUN_TIME_ENV_VAR}")
    return to_utc(run_time or datetime.fromisoformat(os.environ[RUN_TIME_ENV_VAR]))


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMP_LTZ '{to_utc(dt).isoformat()}'"


def run_stamp(run_time: datetime) -> str:
    """Format the UTC run date as ``yyMMdd``, used to label the run's outputs."""
    return to_utc(run_time).strftime("%y%m%d")


def epoch_day(timestamp: str) -> str:
    """Return the number of whole UTC days since the epoch."""
    return f"int(floor(unix_seconds({timestamp}) / {24 * SECONDS_PER_HOUR}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({epoch_day(timestamp)})"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, {SECONDS_PER_HOUR}))"


def days_between(start: str, end: str) -> str:
    """Return the fractional number of days from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_DAY})"


def ceil_days_between(start: str, end: str) -> str:
    """Return the number of days from ``start`` to ``end``, rounded up using exact integer arithmetic."""
    elapsed = f"(unix_micros({end}) - unix_micros({start}))"
    return f"(({elapsed} + pmod(-{elapsed}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})"
