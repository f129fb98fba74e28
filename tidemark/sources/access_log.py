"""Web-server access lines.

A line is split on single spaces (empty fields count) into
``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url ...``. It is well formed when
it has at least seven fields, field 4 is a ``dd/MM/yyyy:HH:mm:ss`` local
time, field 5 a ``+HHMM`` / ``-HHMM`` offset and fields 6 and 7 are not
empty. The local time is converted to UTC with the line's own offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ZONE_SHAPE = r"^[+-][0-9]{4}\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, F.lit(i - 1))


def parse_access_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add typed request columns and a ``malformed`` reason (null when well formed)."""
    parts = F.split(F.col(line), " ", -1)
    f4, f5, f6, f7 = (_field(F.col("_parts"), i) for i in (4, 5, 6, 7))
    local = F.try_to_timestamp(f4, F.lit(TIME_PATTERN))
    sign = F.when(F.substring(f5, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (F.substring(f5, 2, 2).cast("int") * 3600 + F.substring(f5, 4, 2).cast("int") * 60)
    shape_ok = f4.rlike(_TIME_SHAPE) & local.isNotNull()
    reason = (F.when(F.col(line).isNull(), F.lit("null line"))
              .when(F.size("_parts") < 7, F.lit("fewer than 7 fields"))
              .when(~shape_ok, F.lit("bad time"))
              .when(~f5.rlike(_ZONE_SHAPE), F.lit("bad zone"))
              .when((f6 == "") | (f7 == ""), F.lit("empty method or url")))
    return (lines.withColumn("_parts", parts)
            .withColumn("malformed", reason)
            .withColumn("ip", _field(F.col("_parts"), 1))
            .withColumn("user", F.when(_field(F.col("_parts"), 2) != "-", _field(F.col("_parts"), 2)))
            .withColumn("ts", F.when(F.col("malformed").isNull(),
                                     F.timestamp_seconds(F.unix_seconds(local) - offset_s)))
            .withColumn("method", f6)
            .withColumn("url", f7)
            .drop("_parts"))


def requests(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as request rows."""
    return parsed.where(F.col("malformed").isNull()).select("seq", "ip", "user", "ts", "method", "url")


def malformed_lines(parsed: DataFrame, line: str = "line") -> DataFrame:
    """Malformed lines with their seq and the reason, for the quarantine table."""
    return parsed.where(F.col("malformed").isNotNull()).select("seq", line, F.col("malformed").alias("reason"))
