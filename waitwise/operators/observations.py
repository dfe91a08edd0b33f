"""Row-level operators on the fact table (observations).

Each takes an observations DataFrame with the nine fact columns and returns a
DataFrame; dimensions are joined with size-checked broadcasts, so none of
these shuffles the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, HOME_PARK_ID, HOME_ZONE
from waitwise.dims import keep_allowed, small, with_zone
from waitwise.facts import MONTH, utc_month
from waitwise.functions.time import ts_to_second
from waitwise.operators.localtime import with_local_parts
from waitwise.sources.calendar import load_operating_calendar


def attach_timezone(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Add ``zone``: the park's venue time zone, UTC for unknown parks."""
    return with_zone(obs, venues)


def with_local_time(obs: DataFrame, venues: DataFrame,
                    parts: tuple[str, ...] = ("local_ts", "local_date", "year", "hour", "minute")) -> DataFrame:
    """Add zone and the chosen parts of the park's wall time (DST-aware)."""
    return with_local_parts(with_zone(obs, venues), venues, parts=parts)


def keep_rides(obs: DataFrame, attractions: DataFrame, list_name: str = "clean") -> DataFrame:
    """Rows of rides on the named allow-list (``clean``, ``load`` or ``live``)."""
    return keep_allowed(obs, attractions, list_name)


def drop_outliers(obs: DataFrame, lo: int | None = 0, hi: int | None = 300) -> DataFrame:
    """Rows with lo <= wait_time <= hi (either bound may be None); null waits drop."""
    cond = F.col("wait_time").isNotNull()
    if lo is not None:
        cond = cond & (F.col("wait_time") >= lo)
    if hi is not None:
        cond = cond & (F.col("wait_time") <= hi)
    return obs.where(cond)


def positive_waits(obs: DataFrame) -> DataFrame:
    """Rows with a wait above zero: the means of profiles and daily averages exclude zeros."""
    return obs.where(F.col("wait_time") > 0)


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` is null (no id, no parsed time, ...)."""
    return df.dropna(subset=columns)


def mask_closed(wait: F.Column) -> F.Column:
    """A wait of 0 or less, or a missing one, becomes null: a stoppage in a heatmap cell."""
    return F.when(wait > 0, wait)


def find_park(parks: DataFrame, name: str) -> DataFrame:
    """The first park (lowest id) with this exact name, as a one-row DataFrame."""
    return parks.where(F.col("park_name") == name).orderBy("park_id").limit(1)


OPEN_RULES = ("zero_closes", "zero_closes_positive_opens", "non_negative", "always", "flag_and_positive")


def open_flag(rule: str = "zero_closes"):
    """The recomputed is_open column under one of the five rules."""
    w, f = F.col("wait_time"), F.col("is_open")
    if rule == "zero_closes":
        return F.when(w == 0, F.lit(False)).otherwise(f)
    if rule == "zero_closes_positive_opens":
        return F.when(w == 0, F.lit(False)).when(w > 0, F.lit(True)).otherwise(f)
    if rule == "non_negative":
        return F.coalesce(w >= 0, F.lit(False))
    if rule == "always":
        return F.lit(True)
    if rule == "flag_and_positive":
        return F.coalesce(f & (w > 0), F.lit(False))
    raise ValueError(f"unknown open rule {rule!r}; expected one of {OPEN_RULES}")


def derive_open_flag(obs: DataFrame, rule: str = "zero_closes") -> DataFrame:
    """Every row with only is_open replaced by the chosen rule."""
    return obs.withColumn("is_open", open_flag(rule))


def keep_local_hours(obs: DataFrame, venues: DataFrame, lo: int = 8, hi: int = 22) -> DataFrame:
    """Rows whose local whole hour is in [lo, hi]; adds local_ts."""
    z = with_local_parts(with_zone(obs, venues, "__zone"), venues, zone_col="__zone", parts=("local_ts", "hour"))
    return z.where(F.col("hour").between(lo, hi)).select(*obs.columns, "local_ts")


def near_day(obs: DataFrame, park_id: int | None = None, day: str | None = None) -> DataFrame:
    """Rows of one park, and of a UTC range that holds the local date ``day`` in every zone.

    Both filters reach the scan, which prunes row groups before any zone-aware test.
    """
    if park_id is not None:
        obs = obs.where(F.col("park_id") == park_id)
    if day is not None:
        start = F.lit(f"{day} 00:00:00Z").cast("timestamp")
        obs = obs.where((F.col("timestamp_utc") >= start - F.expr("INTERVAL 1 DAY"))
                        & (F.col("timestamp_utc") < start + F.expr("INTERVAL 2 DAYS")))
    return obs


def slice_day(obs: DataFrame, venues: DataFrame, park_id: int, day: str) -> DataFrame:
    """One park's rows on one local date, with local_ts."""
    d = F.lit(day).cast("date")
    near = near_day(obs, park_id, day)
    z = with_local_parts(with_zone(near, venues, "__zone"), venues, zone_col="__zone", parts=("local_ts", "local_date"))
    return z.where(F.col("local_date") == d).select(*obs.columns, "local_ts")


def attach_land(obs: DataFrame, attractions: DataFrame, default: str = "Outros",
                park_id: int = HOME_PARK_ID) -> DataFrame:
    """Home-park rows with ``land_resolved``: the ride's land, ``default`` when none."""
    lands = small(attractions.select(F.col("ride_id").alias("__rid"), F.col("land").alias("__land")))
    rows = obs.where(F.col("park_id") == park_id)
    out = rows.join(lands, rows["ride_id"] == lands["__rid"], "left")
    return out.withColumn("land_resolved", F.coalesce("__land", F.lit(default))).drop("__rid", "__land")


def with_calendar(rows: DataFrame, operating_days: DataFrame, date_col: str,
                  park_id: int = HOME_PARK_ID, how: str = "inner") -> DataFrame:
    """Join the park's calendar (dates given once) on ``date_col``; adds opening_us, closing_us, park_open."""
    cal = small(
        load_operating_calendar(operating_days.where(F.col("park_id") == park_id)).select(
            F.col("date").alias("__date"), "park_open", "opening_us", "closing_us"
        )
    )
    return rows.join(cal, rows[date_col] == cal["__date"], how).drop("__date")


def keep_open_days(obs: DataFrame, operating_days: DataFrame, park_id: int = HOME_PARK_ID,
                   zone: str = HOME_ZONE) -> DataFrame:
    """Home-park rows whose local date is an open day given once in the calendar."""
    rows = with_local_parts(obs.where(F.col("park_id") == park_id).withColumn("__zone", F.lit(zone)), zone,
                            zone_col="__zone", parts=("local_date",), prefix="__")
    joined = with_calendar(rows, operating_days, "__local_date", park_id)
    return joined.where(F.col("park_open") == F.lit(True)).select(*obs.columns)


def keep_opening_hours(obs: DataFrame, operating_days: DataFrame, park_id: int = HOME_PARK_ID,
                       zone: str = HOME_ZONE) -> DataFrame:
    """As :func:`keep_open_days`, and opening <= local time of day <= closing."""
    rows = with_local_parts(obs.where(F.col("park_id") == park_id).withColumn("__zone", F.lit(zone)), zone,
                            zone_col="__zone", parts=("local_micros", "local_date"), prefix="__")
    joined = with_calendar(rows, operating_days, "__local_date", park_id)
    tod = F.pmod(F.col("__local_micros"), F.lit(86_400_000_000))
    keep = (F.col("park_open") == F.lit(True)) & tod.between(F.col("opening_us"), F.col("closing_us"))
    return joined.where(keep).select(*obs.columns)


def _utc_day(ts):
    return F.floor(F.unix_micros(ts) / 86_400_000_000)


def stored_keys(existing: DataFrame, park_id: int | None = None, batch: DataFrame | None = None,
                park_col: str | None = "park_id") -> DataFrame:
    """(park_id, ride_id, second) of stored fact rows, repeats included.

    With ``batch`` only stored rows on the (park, UTC day)s that the batch
    touches are kept, so an incremental load compares against the affected
    days instead of shuffling the whole fact table, and of a table stored by
    month only the affected folders are read. The batch's days have at
    most parks x days-spanned rows (3.7 million for 1,000 parks over ten
    years, about 60 MB), so they are broadcast without a counting job.
    """
    rows = existing if park_id is None else existing.where(F.col("park_id") == park_id)
    if batch is not None:
        cols = [_utc_day(F.col("timestamp_utc")).alias("__bday")]
        if park_col is not None:
            cols.insert(0, F.col(park_col).alias("__bpid"))
        days = batch.select(*cols).where(F.col("__bday").isNotNull()).distinct()
        if MONTH in rows.columns:  # a comparison, since only a selective filter makes Spark prune by a join
            days = days.withColumn("__bmonth", utc_month(F.timestamp_micros(F.col("__bday") * 86_400_000_000))).where("__bmonth > 0")
        days = F.broadcast(days)
        cond = _utc_day(rows["timestamp_utc"]) == days["__bday"]
        if MONTH in rows.columns:
            cond = cond & (rows[MONTH] == days["__bmonth"])
        if park_col is not None:
            cond = cond & (rows["park_id"] == days["__bpid"])
        rows = rows.join(days, cond, "left_semi")
    return rows.select(
        F.col("park_id").alias("__pid"),
        F.col("ride_id").alias("__rid"),
        ts_to_second(F.col("timestamp_utc")).alias("__sec"),
    )


def new_rows_only(batch: DataFrame, existing: DataFrame, park_col: str | None = "park_id",
                  park_id: int | None = None) -> DataFrame:
    """Drop batch rows whose (park, ride, UTC second) is already stored.

    Keys come from the stored rows only, so repeats inside the batch all
    survive together. A left anti-join against the stored keys of the days
    the batch touches; repeats among those don't matter to it, and to remove
    them would take memory for every key of an input split. With ``park_id`` the
    stored side is restricted to one park (pushed into the scan) and
    ``park_col`` may be None.
    """
    keys = stored_keys(existing, park_id, batch, park_col)
    cond = (batch["ride_id"] == keys["__rid"]) & (ts_to_second(batch["timestamp_utc"]) == keys["__sec"])
    if park_col is not None:
        cond = cond & (batch[park_col] == keys["__pid"])
    return batch.join(keys, cond, "left_anti")


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)
