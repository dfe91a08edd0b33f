"""Column expressions for instants, local wall time and calendar parts.

Fact timestamps are UTC instants (``TIMESTAMP``). Local wall time is a
``TIMESTAMP_NTZ`` obtained with ``convert_timezone`` from each row's IANA zone,
so daylight saving follows the rules of the sample's own date. All of these
are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitwise.functions.cast import try_cast

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall(ts: Column | str, zone: Column | str) -> Column:
    """UTC instant -> wall time (TIMESTAMP_NTZ) in ``zone``, DST-aware.

    ``zone`` is a column (or column name) holding an IANA zone per row; pass
    ``F.lit("America/Sao_Paulo")`` for one fixed zone.
    """
    return F.convert_timezone(F.current_timezone(), _col(zone), _col(ts))


def utc_wall(ts: Column | str) -> Column:
    """UTC instant -> its UTC wall time as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts))


def shifted_wall(ts: Column | str, hours: int) -> Column:
    """UTC instant shifted by a constant number of hours, as wall time (no zone rules)."""
    return utc_wall(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def instant_from_micros(micros: Column) -> Column:
    """Microseconds since the epoch -> UTC instant, independent of the session zone."""
    return F.timestamp_micros(micros)


def parse_utc_instant(text: Column | str) -> Column:
    """Parse an ISO stamp as a UTC instant; a stamp without a zone is read as UTC.

    ``2024-09-24T12:09:20.000Z``, ``2024-09-24 12:09:20+00:00`` and
    ``2024-09-24 12:09:20`` all parse; anything else (such as
    ``not available`` or a bare ``12:30:00``) gives null. Each step refers to the text once, so
    filters that repeat the expression stay cheap.
    """
    dated = F.regexp_extract(_col(text), r"^\s*(\d{4}-\d{2}-\d{2}.*?)\s*$", 1)
    return try_cast(F.regexp_replace(dated, r"^(.{10}(?:[ T][\d:.]*)?)$", "$1Z"), "timestamp")


def parse_date_any(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, ``DD/MM/YYYY`` or ``YYYY-MM-DD 00:00:00`` to a DATE."""
    t = F.trim(_col(text))
    iso = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})( 00:00:00)?$", 1)
    dmy = F.regexp_extract(t, r"^(\d{2}/\d{2}/\d{4})$", 1)
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.nullif(dmy, F.lit("")), "dd/MM/yyyy"),
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` DATE; anything else gives null."""
    t = _col(text)
    return F.try_to_date(F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t), "yyyy-MM-dd")


_TIME_RE = r"^(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?$"
_STRICT_TIME_RE = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def time_of_day_micros(text: Column | str, strict: bool = False) -> Column:
    """Microseconds since midnight from ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.ffffff``.

    With ``strict`` only zero-padded ``HH:MM:SS`` without blanks is accepted. Out-of-range
    parts and anything else give null.
    """
    t = F.when(_col(text).rlike(_STRICT_TIME_RE), _col(text)) if strict else F.trim(_col(text))
    h = F.regexp_extract(t, _TIME_RE, 1)
    m = F.regexp_extract(t, _TIME_RE, 2)
    s = F.regexp_extract(t, _TIME_RE, 3)
    frac = F.regexp_extract(t, _TIME_RE, 4)
    ok = t.rlike(_TIME_RE)
    hi, mi = h.cast("long"), m.cast("long")
    si = F.when(s == "", F.lit(0)).otherwise(s).cast("long")
    fi = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0")).cast("long")
    valid = ok & (hi < 24) & (mi < 60) & (si < 60)
    return F.when(valid, ((hi * 60 + mi) * 60 + si) * MICROS_PER_SECOND + fi)


def wall_from_date_and_micros(date: Column, micros: Column) -> Column:
    """DATE plus microseconds since midnight -> TIMESTAMP_NTZ wall time."""
    return F.timestamp_add("MICROSECOND", micros, date.cast("timestamp_ntz"))


def instant_from_local(date: Column, micros: Column, offset_hours: int) -> Column:
    """Local DATE and time of day, read with a constant UTC offset, -> UTC instant.

    ``offset_hours`` is what to add to local time to reach UTC (3 for UTC-3).
    Computed from epoch arithmetic, so the session zone plays no part.
    """
    epoch_micros = (
        F.unix_date(date).cast("long") * MICROS_PER_DAY
        + micros
        + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)
    )
    return instant_from_micros(epoch_micros)


def wall_micros_of_day(wall: Column | str) -> Column:
    """Microseconds since midnight of a TIMESTAMP_NTZ wall time."""
    w = _col(wall)
    return F.timestamp_diff("MICROSECOND", F.to_date(w).cast("timestamp_ntz"), w)


def hhmmss(wall: Column | str) -> Column:
    """Wall time -> ``HH:MM:SS`` text (fractions dropped)."""
    return F.date_format(_col(wall), "HH:mm:ss")


def iso_week_adjusted(date: Column | str) -> Column:
    """ISO week, but 0 for January dates whose ISO week exceeds 50."""
    d = _col(date)
    w = F.weekofyear(d)
    return F.when((F.month(d) == 1) & (w > 50), F.lit(0)).otherwise(w)


def monday_week_of_year(date: Column | str) -> Column:
    """Monday-based week of the year (``%W``): days before the first Monday are week 0."""
    d = _col(date)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def monday_week_of_month(date: Column | str) -> Column:
    """Monday-based week of the month, 0 to 5: (day + weekday of the 1st - 1) div 7."""
    d = _col(date)
    return F.floor((F.dayofmonth(d) + F.weekday(F.trunc(d, "MM")) - 1) / 7).cast("int")


def ts_to_second(ts: Column | str) -> Column:
    """Truncate an instant to the whole second."""
    return F.date_trunc("second", _col(ts))
