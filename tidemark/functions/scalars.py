"""Small column helpers used by models: load stamps, time shifts, text affixes."""

from __future__ import annotations

import datetime as dt
from typing import Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar units accepted by timestamp_add, as Spark's TIMESTAMPADD names them.
TIME_UNITS = (
    "YEAR",
    "QUARTER",
    "MONTH",
    "WEEK",
    "DAY",
    "HOUR",
    "MINUTE",
    "SECOND",
    "MILLISECOND",
    "MICROSECOND",
)


def load_time_literal(loaded_at: Optional[dt.datetime] = None) -> Column:
    """One timestamp for a whole load.

    A given time without a zone is taken as UTC. Without one, the driver's
    clock is read once here, so every row and every re-read of a staged batch
    carries the same value (``current_timestamp()`` would be re-evaluated by
    each query that reads the plan).
    """
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
    elif loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    return F.lit(loaded_at)


def with_load_timestamp(
    df: DataFrame, loaded_at: Optional[dt.datetime] = None, column: str = "loaded_at"
) -> DataFrame:
    """Stamp every row with the load time in column ``column``."""
    return df.withColumn(column, load_time_literal(loaded_at))


def timestamp_add(col: Union[str, Column], number: int = 1, unit: str = "hour") -> Column:
    """Shift a timestamp by a signed number of calendar units.

    Month and year steps keep the day and time of day, using the month's last
    day when the day does not exist. A timestamp without a zone stays without
    one; NULL stays NULL.
    """
    unit = unit.upper()
    if unit not in TIME_UNITS:
        raise ValueError(f"unknown time unit {unit!r}; use one of {TIME_UNITS}")
    column = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add(unit, F.lit(int(number)), column)


def string_add(col: Union[str, Column], value: str, location: str = "append") -> Column:
    """Append or prepend a literal to a text column; NULL stays NULL.

    Any other location is rejected when the expression is built, before any
    row is read. The literal is bound as a value, so quotes in it are kept.
    """
    column = F.col(col) if isinstance(col, str) else col
    if location == "append":
        return F.concat(column, F.lit(value))
    if location == "prepend":
        return F.concat(F.lit(value), column)
    raise ValueError(f"location must be 'append' or 'prepend', not {location!r}")


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_micros(col: Union[str, Column]) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone.

    Built from the date and the time of day, which Spark reads from the
    value alone; ``timestamp_diff`` would instead pass through the session
    time zone and misplace wall-clock times around daylight-saving changes.
    """
    column = F.col(col) if isinstance(col, str) else col
    seconds = F.date_part(F.lit("SECOND"), column)
    return (
        F.unix_date(F.to_date(column)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(column).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(column).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def wall_clock_to_instant(col: Union[str, Column]) -> Column:
    """The instant whose UTC reading is the given wall-clock time.

    Event-time operators such as watermarks need an instant; mapping the wall
    clock onto UTC keeps hour windows aligned to the written hours whatever
    the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(col))


def instant_to_wall_clock(col: Union[str, Column]) -> Column:
    """Inverse of :func:`wall_clock_to_instant`: the UTC reading, without zone."""
    column = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), F.lit(_EPOCH).cast("timestamp_ntz"))
