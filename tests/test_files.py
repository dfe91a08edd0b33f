"""Collector folders read from disk: mixed delimiters and column orders, empty files, archives beside polls."""

from __future__ import annotations

import datetime as dt

from waitwise import jobs
from waitwise.sources.files import read_archive, read_polls

FILES = {
    "c1/data/2026-04/mundo_carambola_2026-04-01.csv": (
        'id,name,is_open,wait_time,last_updated_api,collected_at\n21306.0,"Torre, ""Gigante""",True,15,2026-04-01T12:01:03.000Z,2026-04-01 12:03:04\n\n'
        "21305, Queda Livre ,False,,not available,12:03:04\n21304,Cine,True,5,x,y,extra\n"),
    "c1/data/2026-04/cypress bay+1_2026-04-02.csv": "name;wait_time;id;collected_at\r\nRocket;20;30400;2026-04-02 10:00:00\r\n",
    "c1/data/2026-04/empty_2026-04-03.csv": "",
    "c1/data/2026-04/lunaria_2026-04-03.csv": "ride,name\n1,x",
    "mundo_carambola/2019/07.csv": 'id,name,is_open,wait_time,data_local,hora_local\n21306.0,Torre Gigante,True,10,01/07/2019,10:25\n,"A, B",,,2019-07-02,--\n',
    "mundo_carambola/2019/08.csv": "hora_local,data_local,id,name\n10:00:00,2019-08-01,21305,Queda Livre\n",
}


def write(folder):
    for path, text in FILES.items():
        file = folder / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())


def test_polls_are_matched_by_each_files_header(spark, tmp_path):
    write(tmp_path)
    found = {(r.source_file.split("/")[-1], r.line_no): (r.id, r.name, r.wait_time, r.collected_at is None) for r in read_polls(spark, str(tmp_path)).collect()}
    assert found == {
        ("mundo_carambola_2026-04-01.csv", 1): (21306, 'Torre, "Gigante"', 15, False),
        ("mundo_carambola_2026-04-01.csv", 3): (21305, " Queda Livre ", None, True),
        ("cypress bay+1_2026-04-02.csv", 1): (30400, "Rocket", 20, False),
    }


def test_archives_are_matched_by_each_files_header(spark, tmp_path):
    write(tmp_path)
    found = {tuple(r) for r in read_archive(spark, str(tmp_path)).collect()}
    assert found == {
        ("mundo_carambola/2019/07.csv", "21306.0", "Torre Gigante", True, 10, "01/07/2019", "10:25"),
        ("mundo_carambola/2019/07.csv", None, "A, B", None, None, "2019-07-02", "--"),
        ("mundo_carambola/2019/08.csv", "21305", "Queda Livre", None, None, "2019-08-01", "10:00:00"),
    }


def test_importing_a_backup_writes_samples_and_a_report(spark, tmp_path):
    write(tmp_path / "in")
    rows = jobs.import_backup(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    archive = [r for r in rows.collect() if r.source_file == "mundo_carambola/2019/07.csv"]
    assert len(archive) == 2 and rows.count() == 6
    first = next(r for r in archive if r.id)
    assert first.last_updated_api.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2019, 7, 1, 13, 25)
    report = {r.source_file.split("/")[-1]: (r.parsed, r.rejected, r.skipped) for r in spark.read.parquet(f"{tmp_path}/out/files").collect()}
    assert report["mundo_carambola_2026-04-01.csv"] == (2, 1, False) and report["07.csv"] == (2, 0, False)
    assert report["lunaria_2026-04-03.csv"] == (0, 0, True)
    assert "empty_2026-04-03.csv" not in report
