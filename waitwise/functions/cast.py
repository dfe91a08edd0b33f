"""Null-on-failure casts (ANSI mode raises on a plain cast of bad text)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_cast(col: Column, data_type: str) -> Column:
    return col.try_cast(data_type)


def number_to_long(text: Column | str) -> Column:
    """Decimal text, such as ``21306.0``, truncated to BIGINT; null for anything else.

    A cast to double would also accept ``12d`` and ``0x1p3``. One pattern tests and cuts the text.
    """
    return F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.\d*)?\s*$", 1).try_cast("bigint")


def whole_number(text: Column | str) -> Column:
    """Text of a whole number, such as ``5`` or ``5.0``, as INT; null for ``5.7``."""
    return F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1).try_cast("int")
