"""Flow record timestamps: strings on the wire, TIMESTAMP_NTZ or epoch microseconds in jobs.

`date_trunc`, `date_format` and `timestampdiff` convert TIMESTAMP_NTZ values through the session
time zone, which shifts values that fall in a DST gap. These functions are time zone independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hour, rpad, unix_micros, when

from netweir.functions.columns import column, with_non_null_column
from netweir.functions.numbers import floor_to

# Durations, in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?:19[7-9]\d|[2-9]\d{3})-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?\z"


def parse_time(text: Column | str) -> Column:
    """Parse a string as TIMESTAMP_NTZ, returning null if it is invalid.

    Valid timestamps use `yyyy-MM-dd HH:mm:ss` with an optional six-digit fraction and a year of 1970 or later.
    """
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def with_valid_time(records: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into epoch microseconds in `output_col`, dropping records with invalid timestamps."""
    return with_non_null_column(records, output_col, to_micros(parse_time(input_col)))


def flow_day() -> Column:
    """Return the flow's end date, or null if `timestamp_end` is invalid."""
    text = col("timestamp_end")
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def flow_hour() -> Column:
    """Return the flow's end hour (0 to 23), or null if `timestamp_end` is invalid."""
    return hour(parse_time("timestamp_end"))


# Time-based partition columns supported by flow tables.
TIME_PARTITIONS = {"flow_day": flow_day, "flow_hour": flow_hour}


def with_time_partitions(
    records: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the columns in `partition_cols` that are derived from the record's timestamp."""
    return records.withColumns(
        {
            name: TIME_PARTITIONS[name]()
            for name in partition_cols
            if name in TIME_PARTITIONS
        }
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp for a flow record, with six fractional digits or none for whole seconds."""
    text = column(timestamp).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def to_micros(timestamp: Column | str) -> Column:
    return ((column(timestamp) - expr(_EPOCH)).cast("decimal(18,6)") * SECOND).cast(
        "long"
    )


def from_micros(micros: Column | str) -> Column:
    return add_micros(expr(_EPOCH), column(micros))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to TIMESTAMP_NTZ in UTC."""
    return from_micros(unix_micros(instant))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return column(timestamp) + expr("INTERVAL 1 MICROSECOND") * micros


def floor_time(timestamp: Column | str, period: int) -> Column:
    """Truncate a timestamp to the start of its `period`, such as `MINUTE` or `HOUR`."""
    return from_micros(floor_to(to_micros(timestamp), period))
