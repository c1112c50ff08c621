"""Column expressions that render identifiers, durations and rounded numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def flow_id(user: Column, number: Column) -> Column:
    """'<user>_flow<NN>' with the number padded to at least two digits."""
    return F.format_string("%s_flow%02d", user, number)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def duration_text(micros: Column) -> Column:
    """HH:MM:SS of a non-negative duration, fraction cut and whole days dropped."""
    secs = F.floor(micros / F.lit(MICROS_PER_SECOND))
    day_secs = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d",
        (day_secs / 3600).cast("int"),
        F.pmod((day_secs / 60).cast("int"), F.lit(60)),
        F.pmod(day_secs, F.lit(60)).cast("int"),
    )


def round2(value: Column) -> Column:
    """Round half to even at two decimals."""
    return F.bround(value, 2)
