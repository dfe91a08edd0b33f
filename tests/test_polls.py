"""Poll files: per-file headers, delimiters, bad lines, reports, park tags and windows."""

from __future__ import annotations

import datetime as dt

from tests.helpers import poll_lines, venues
from waitwise.sources.polls import ingest_report, parse_poll_lines, select_backfill_windows, select_file_dates, tag_parks

FILES = {
    "c/data/2026-04/mundo_carambola_2026-04-01.csv": [
        "id,name,is_open,wait_time,last_updated_api,collected_at",
        '21306.0,"Torre, Gigante",True,15,2026-04-01T12:01:03.000Z,2026-04-01 12:03:04',
        "",
        "21305,Queda Livre,False,,not available,2026-04-01 12:03:04",
        "21304,Cine,True,5,2026-04-01T12:01:03.000Z,2026-04-01 12:03:04,extra",
        "21321,Xicaras,true,-1,2026-04-01T12:01:03.000Z",
    ],
    "c/data/2026-04/disneyland_paris_2026-04-02.csv": [
        "name;wait_time;id;collected_at;is_open;last_updated_api;land",
        "Rocket;20;30400;2026-04-02 10:00:00;TRUE;2026-04-02T09:59:00Z;",
    ],
    "c/data/2026-04/lunaria_paris_2026-04-03.csv": ["ride,name,is_open", "1,x,True"],
    "c/data/2026-04/cypress_bay_2026-04-04.csv": ["id,name,is_open,wait_time,last_updated_api,collected_at"],
}


def test_parse_matches_columns_by_header_name(spark):
    rows = {(r.source_file.split("/")[-1], r.line_no): r for r in parse_poll_lines(poll_lines(spark, FILES)).collect()}
    home = "mundo_carambola_2026-04-01.csv"
    assert set(rows) == {(home, 1), (home, 3), (home, 5), ("disneyland_paris_2026-04-02.csv", 1)}
    first = rows[(home, 1)]
    assert (first.id, first.name, first.is_open, first.wait_time) == (21306, "Torre, Gigante", True, 15)
    assert first.collected_at.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2026, 4, 1, 12, 3, 4)
    blank = rows[(home, 3)]
    assert (blank.is_open, blank.wait_time, blank.last_updated_api) == (False, None, None)
    short = rows[(home, 5)]
    assert (short.is_open, short.wait_time, short.collected_at) == (True, -1, None)
    semi = rows[("disneyland_paris_2026-04-02.csv", 1)]
    assert (semi.id, semi.name, semi.wait_time, semi.is_open, semi.land) == (30400, "Rocket", 20, True, None)


def test_ingest_report_counts_lines_and_skips(spark):
    rep = {r.source_file.split("/")[-1]: r for r in ingest_report(poll_lines(spark, FILES)).collect()}
    home = rep["mundo_carambola_2026-04-01.csv"]
    assert (home.delimiter, home.data_lines, home.rejected, home.parsed, home.skipped) == (",", 4, 1, 3, False)
    assert rep["disneyland_paris_2026-04-02.csv"].delimiter == ";"
    assert rep["lunaria_paris_2026-04-03.csv"].skipped and rep["lunaria_paris_2026-04-03.csv"].parsed == 0
    assert rep["cypress_bay_2026-04-04.csv"].skipped and rep["cypress_bay_2026-04-04.csv"].data_lines == 0


def test_tagging_prefers_the_lower_priority_slug(spark):
    files = {"x/lunaria_paris_2026-04-01.csv": ["id"], "x/lunaria_2026-04-01.csv": ["id"],
             "x/mundo_carambola_2026-04-01.csv": ["id"], "x/unknown_2026-04-01.csv": ["id"]}
    tags = {r.source_file: r.park_id for r in tag_parks(poll_lines(spark, files), venues(spark)).collect()}
    assert tags == {"x/lunaria_paris_2026-04-01.csv": 11, "x/lunaria_2026-04-01.csv": 30}


def test_file_dates_and_backfill_windows(spark):
    files = {f"x/{slug}_2026-03-23.csv": ["id"] for slug in ("cinema_world_hollywood", "cinema_world_orlando", "cypress_bay")}
    files["x/cypress_bay_2026-04-30.csv"] = ["id"]
    files["x/cypress_bay_2026-13-01.csv"] = ["id"]
    lines = poll_lines(spark, files)
    kept = {r.source_file for r in select_backfill_windows(lines, venues(spark)).collect()}
    assert kept == {"x/cinema_world_orlando_2026-03-23.csv", "x/cypress_bay_2026-04-30.csv"}
    dated = {r.source_file for r in select_file_dates(lines, "2026-03-01", "2026-12-31").collect()}
    assert "x/cypress_bay_2026-13-01.csv" not in dated and len(dated) == 4
