"""Builders for small DataFrames used by the unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_DDL = ("park_id BIGINT, park_name STRING, land STRING, ride_id BIGINT, ride_name STRING, "
            "wait_time INT, is_open BOOLEAN, ts STRING, timezone STRING")

VENUES_DDL = "slug STRING, park_id BIGINT, park_name STRING, timezone STRING, priority INT"
VENUES = [
    ("mundo_carambola", 319, "Mundo Carambola", "America/Sao_Paulo", 0),
    ("harrow_fields", 3, "Harrow Fields", "Europe/London", 1),
    ("lunaria_paris", 11, "Lunaria Paris", "Europe/Paris", 2),
    ("cypress_bay", 12, "Cypress Bay", "America/New_York", 5),
    ("lunaria", 30, "Lunaria", "America/Los_Angeles", 11),
    ("cinema_world_orlando", 77, "Cinema World Orlando", "America/New_York", 17),
    ("cinema_world_hollywood", 81, "Cinema World Hollywood", "America/Los_Angeles", 18),
]


def facts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows from dicts; ``ts`` is an ISO UTC instant such as '2024-01-01T02:00:00Z'."""
    defaults = dict(park_id=319, park_name="Mundo Carambola", land="Motores", ride_id=21306,
                    ride_name="Torre Gigante", wait_time=10, is_open=True, ts="2024-03-01T13:00:00Z",
                    timezone="America/Sao_Paulo")
    data = [tuple({**defaults, **r}[k] for k in defaults) for r in rows]
    df = spark.createDataFrame(data, FACT_DDL)
    return df.withColumn("timestamp_utc", F.col("ts").try_cast("timestamp")).select(
        "park_id", "park_name", "land", "ride_id", "ride_name", "wait_time", "is_open", "timestamp_utc", "timezone"
    )


def venues(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENUES, VENUES_DDL)


def aliases(spark: SparkSession) -> DataFrame:
    rows = [
        ("contains_fix", "PISTA TURBO", "Pista Turbo", 1),
        ("contains_fix", "SPLASH ENCHARCADO", "Splash Encharcado", 2),
        ("contains_fix", "GIRO RADICAL", "Giro Radical", 3),
        ("dashboard", "Torre Gigante", "Queda Livre", 1),
        ("dashboard", "TORRE GIGANTE", "Queda Livre", 2),
        ("export_keys", "FURDUNCO", "Furdunço", 1),
        ("export_keys", "XICARAS DOIDAS", "Xícaras Doidas", 4),
        ("raw_keys", "Cine Carambola 4D", "Cine Carambola 2D", 1),
        ("raw_keys", "Furdunco", "Furdunço", 2),
        ("upper_keys", "CINE CARAMBOLA 4D", "Cine Carambola 2D", 1),
        ("upper_keys", "FURDUNCO", "Furdunço", 2),
        ("upper_keys", "XICARAS DOIDAS", "Xícaras Doidas", 3),
    ]
    return spark.createDataFrame(rows, "rule_set STRING, alias STRING, canonical STRING, priority INT")


def attractions(spark: SparkSession) -> DataFrame:
    rows = [
        (21304, 319, "Cine Carambola 2D", "Faroeste", ["clean", "load", "live"]),
        (21305, 319, "Queda Livre", "Motores", ["clean", "load", "live"]),
        (21306, 319, "Torre Gigante", "Motores", ["clean", "load", "live"]),
        (21311, 319, "Furdunço", None, ["clean", "load", "live"]),
        (21321, 319, "Xícaras Doidas", "Vila Miúda", ["clean", "load", "live"]),
        (21323, 319, "Safári Mirim", "Mundo Bicho", ["load", "live"]),
        (21324, 319, "Minhocão Baby", "Vila Miúda", ["live"]),
        (30400, 12, "Rocket Rapids", "Castle Green", []),
    ]
    return spark.createDataFrame(rows, "ride_id BIGINT, park_id BIGINT, ride_name STRING, land STRING, allow_lists ARRAY<STRING>")


def calendar(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(date, park_open, opening, closing) rows of park 319."""
    data = [(319, d, o, a, b) for d, o, a, b in rows]
    df = spark.createDataFrame(data, "park_id BIGINT, d STRING, park_open BOOLEAN, park_opening_time STRING, park_closing_time STRING")
    return df.select("park_id", F.to_date("d").alias("date"), "park_open", "park_opening_time", "park_closing_time")


def poll_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file STRING, line_no INT, line STRING")


def collect_sorted(df: DataFrame, *cols: str) -> list:
    return [tuple(r) for r in df.orderBy(*cols).collect()] if cols else sorted(tuple(r) for r in df.collect())
