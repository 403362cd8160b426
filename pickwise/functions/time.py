"""Calendar month of an epoch-seconds column, as an integer ``yyyyMM``.

The month never depends on the session time zone. Fixed offsets (``UTC``,
``+08:00``, ``UTC+8``) use integer day arithmetic; region zones such as
``Europe/Berlin`` go through ``from_utc_timestamp`` so that daylight saving
is honoured.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Name of the month function registered for SQL use.
MONTH_FUNCTION = "yyyymm"

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def fixed_offset_seconds(tz: str) -> int | None:
    """Offset of ``tz`` from UTC in seconds when it is a fixed offset, else None."""
    if tz.upper() in ("UTC", "GMT", "Z", "+00:00"):
        return 0
    m = _OFFSET.match(tz.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def _yyyymm(local_seconds: Column) -> Column:
    day = F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_of(ts: Column, tz: str = "UTC") -> Column:
    """The calendar month of epoch seconds ``ts`` read in ``tz``, as ``yyyyMM``."""
    offset = fixed_offset_seconds(tz)
    if offset is not None:
        return _yyyymm(ts + F.lit(offset))
    shifted = F.from_utc_timestamp(F.timestamp_seconds(ts), tz)
    return _yyyymm(F.unix_seconds(shifted))


def register_month_function(spark: SparkSession, tz: str = "UTC", name: str = MONTH_FUNCTION) -> str:
    """Register ``name(ts BIGINT) RETURNS INT`` for SQL and return its name.

    The function is a SQL expression, not a Python UDF, so queries that call
    it keep whole-stage code generation.
    """
    offset = fixed_offset_seconds(tz)
    if offset is not None:
        local = f"(ts + {offset})"
    else:
        local = f"unix_seconds(from_utc_timestamp(timestamp_seconds(ts), '{tz}'))"
    day = f"date_from_unix_date(CAST(floor({local} / {SECONDS_PER_DAY}) AS INT))"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts BIGINT) RETURNS INT "
        f"RETURN CAST(year({day}) * 100 + month({day}) AS INT)"
    )
    return name


def register_sql(spark: SparkSession, ratings, view: str = "ratings", tz: str = "UTC") -> str:
    """Expose ``ratings`` to SQL as the temporary view ``view`` with the month function; return the function name.

    ``SELECT productId, yyyymm(timestamp) AS time FROM ratings`` then works in
    ``spark.sql``.
    """
    ratings.createOrReplaceTempView(view)
    return register_month_function(spark, tz)
