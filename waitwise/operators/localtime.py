"""Local wall time for many rows at the cost of integer arithmetic.

Converting an instant with the zone rules (``convert_timezone``,
``from_utc_timestamp``) costs several microseconds per row, more than the
scan and the aggregation of a dashboard query together. A zone's UTC offset
changes at most once on any UTC day, so offsets are computed once per zone and
day instead, for the start of each day. Where a day and the next start with the
same offset, the row's local time is its epoch microseconds plus that offset;
on the few days holding a daylight-saving change, and outside the years of the
table, the exact rule is applied to the row itself, so the result always equals
the zone rules.

The table depends on the zones alone, not on the rows, which are scanned once. It
holds one array of offsets per zone and 512 days, at most 600 zones, and is
broadcast. All expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
BLOCK_DAYS = 512
OFFSET_DAYS = 17_532, 22_645  # days since 1970 with known offsets: 2018 to 2031


def _offset(instant: Column, zone: Column) -> Column:
    """UTC offset of ``zone`` at ``instant``, in microseconds."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone)) - F.unix_micros(instant)


def zone_offsets(df: DataFrame, zones: DataFrame | str) -> DataFrame:
    """Per zone and block of days: the offsets at the start of each day, and of the day after the block.

    ``zones`` is one zone, or a table whose ``timezone`` names those of ``df``, beside UTC.
    """
    named = df.sparkSession.range(1).select(F.lit(zones if isinstance(zones, str) else "UTC").alias("__oz"))
    if not isinstance(zones, str):
        named = named.union(zones.select("timezone")).distinct()
    blocks = named.select("__oz", F.explode(F.sequence(*[F.lit(day // BLOCK_DAYS) for day in OFFSET_DAYS])).alias("__ob"))
    days = F.sequence(F.col("__ob") * BLOCK_DAYS, (F.col("__ob") + 1) * BLOCK_DAYS)
    start = F.transform(days, lambda day: _offset(F.timestamp_micros(day.cast("long") * MICROS_PER_DAY), F.col("__oz")))
    return blocks.select("__oz", "__ob", start.alias("__offsets"))


def with_local_parts(df: DataFrame, zones: DataFrame | str, ts_col: str = "timestamp_utc", zone_col: str = "zone",
                     parts: tuple[str, ...] = ("local_ts", "local_date", "year", "hour", "minute"),
                     prefix: str = "") -> DataFrame:
    """Add local wall-time parts of ``ts_col`` in the zone named by ``zone_col``, one of ``zones``.

    ``parts`` chooses among local_ts (TIMESTAMP_NTZ), local_date, year, hour,
    minute and local_micros (wall time as epoch microseconds); ``prefix`` is
    put before each added column name. Zones missing from ``zones`` cost more but give the same.
    """
    offsets = F.broadcast(zone_offsets(df, zones))
    day = F.floor(F.unix_micros(F.col(ts_col)) / MICROS_PER_DAY).cast("int")
    keyed = df.withColumn("__day", day)
    block = F.floor(keyed["__day"] / BLOCK_DAYS).cast("int")
    joined = keyed.join(offsets, (keyed[zone_col] == offsets["__oz"]) & (block == offsets["__ob"]), "left")
    place = F.pmod("__day", F.lit(BLOCK_DAYS))
    first, after = F.get("__offsets", place), F.get("__offsets", place + 1)
    exact = _offset(F.col(ts_col), F.col(zone_col))
    offset = F.when(first == after, first).otherwise(exact)
    lm = F.unix_micros(F.col(ts_col)) + offset
    out = joined.withColumn("__lm", lm)
    lm_col = F.col("__lm")
    local_day = F.floor(lm_col / MICROS_PER_DAY).cast("int")
    date = F.date_from_unix_date(local_day)
    exprs = {
        "local_micros": lm_col,
        "local_ts": F.timestamp_add("MICROSECOND", lm_col - local_day.cast("long") * MICROS_PER_DAY, date.cast("timestamp_ntz")),
        "local_date": date,
        "year": F.year(date),
        "hour": F.pmod(F.floor(lm_col / MICROS_PER_HOUR), F.lit(24)).cast("int"),
        "minute": F.pmod(F.floor(lm_col / MICROS_PER_MINUTE), F.lit(60)).cast("int"),
    }
    return out.select(*df.columns, *[exprs[p].alias(prefix + p) for p in parts])
