"""Conversions to and from epoch microseconds, independent of session time zone and DST."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time_expr: str, data_type: DataType = TimestampNTZType()) -> str:
    """Convert a time to microseconds since the Unix epoch. Numeric input is read as seconds."""
    if isinstance(data_type, TimestampType):
        return f"unix_micros({time_expr})"
    if isinstance(data_type, TimestampNTZType | DateType):
        return f"((cast({time_expr} AS timestamp_ntz) - {_EPOCH}) div {_MICROSECOND})"
    return f"try_cast(round({time_expr} * {MICROS_PER_SECOND}L) AS bigint)"


def from_micros(micros: str, data_type: DataType = TimestampNTZType()) -> str:
    """Convert epoch microseconds to ``data_type``. This is the inverse of :func:`to_micros`."""
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({micros})"
    if isinstance(data_type, TimestampNTZType | DateType):
        return f"cast({_EPOCH} + {_MICROSECOND} * ({micros}) AS {data_type.simpleString()})"
    return f"cast(({micros}) * 0.000001 AS {data_type.simpleString()})"


def to_millis(time_expr: str) -> str:
    """Convert a timestamp without time zone to epoch milliseconds, rounding down."""
    micros = to_micros(time_expr)
    return f"(({micros} - pmod({micros}, 1000)) div 1000)"


def to_calendar_micros(time_expr: str) -> str:
    """Convert a time to microseconds on a calendar of 31-day months, with month-end as day 31.

    Monthly, quarterly and yearly times are evenly spaced on this calendar.
    """
    local_ts = f"cast({time_expr} AS timestamp_ntz)"
    month_index = f"(year({local_ts}) - 1970) * 12L + month({local_ts}) - 1"
    day_index = f"if(date({local_ts}) = last_day({local_ts}), 31, day({local_ts})) - 1"
    return f"((({month_index}) * 31 + {day_index}) * {_MICROS_PER_DAY} + pmod({to_micros(local_ts)}, {_MICROS_PER_DAY}))"


def from_calendar_micros(micros: str, data_type: DataType) -> str:
    """Invert :func:`to_calendar_micros`, clamping days past month-end to the month's last day."""
    micros_in_month = f"pmod({micros}, {31 * _MICROS_PER_DAY})"
    month_start = f"add_months(DATE '1970-01-01', int((({micros}) - {micros_in_month}) div {31 * _MICROS_PER_DAY}))"
    clamped_date = f"least(date_add({month_start}, int({micros_in_month} div {_MICROS_PER_DAY})), last_day({month_start}))"
    timestamp = from_micros(
        f"{to_micros(clamped_date)} + pmod({micros}, {_MICROS_PER_DAY})"
    )
    return f"cast({timestamp} AS {data_type.simpleString()})"
