"""Name keys, accents, aliases, fixes, title case and id resolution."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import aliases, attractions
from waitwise.functions.names import name_key, name_key_text, replace_exact, title_case, unaccent, unaccent_text
from waitwise.plans.loading import fix_names
from waitwise.sources.exports import adapt_split_time_export, resolve_ride_ids, unresolved_names


def test_name_key_and_unaccent_text():
    assert name_key_text(" Xícaras Malucas ") == "XICARAS MALUCAS"
    assert name_key_text(None) == ""
    assert name_key_text("ﬁnal") == "FINAL"
    assert unaccent_text("Furdunço") == "Furdunco"
    assert unaccent_text("furdunço") == "furdunco"
    assert unaccent_text("Œuvre ﬁ") == "Œuvre ﬁ"
    assert unaccent_text(None) is None
    for s in ("Açaí", " Élan ", "ñandú"):
        assert name_key_text(name_key_text(s)) == name_key_text(s)
        assert unaccent_text(unaccent_text(s)) == unaccent_text(s)


def test_name_udfs_run_on_executors(spark):
    df = spark.createDataFrame([(" Xícaras Doidas ",), (None,), ("Furdunço",)], "n STRING")
    got = df.select(name_key(F.col("n")).alias("k"), unaccent(F.col("n")).alias("u")).collect()
    assert [(r.k, r.u) for r in got] == [("XICARAS DOIDAS", " Xicaras Doidas "), ("", None), ("FURDUNCO", "Furdunco")]


def test_exact_aliases_are_whole_value_and_case_sensitive(spark):
    df = spark.createDataFrame([("TORRE GIGANTE",), ("Torre gigante",), ("Torre Gigante ",), ("Torre Gigante",)], "ride_name STRING")
    out = replace_exact(df, "ride_name", "name", aliases(spark), ["dashboard"])
    assert dict((r.ride_name, r.name) for r in out.collect()) == {
        "TORRE GIGANTE": "Queda Livre", "Torre gigante": "Torre gigante",
        "Torre Gigante ": "Torre Gigante ", "Torre Gigante": "Queda Livre",
    }


def test_fix_names_first_contained_key_wins(spark):
    df = spark.createDataFrame([("Arena giro radical 2",), ("Nerf pista turbo giro radical",), ("Sacolejo",)], "ride_name STRING")
    out = dict((r.ride_name, r.fixed) for r in fix_names(df, aliases(spark)).collect())
    assert out == {"Arena giro radical 2": "Giro Radical", "Nerf pista turbo giro radical": "Pista Turbo", "Sacolejo": "Sacolejo"}


def test_title_case_capitalises_after_any_uncased_character(spark):
    cases = {"montanha-russa orchard's 2d": "Montanha-Russa Orchard'S 2D", "RIO  selvagem!": "Rio  Selvagem!",
             "élan vital": "Élan Vital"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "n STRING")
    got = dict((r.n, r.t) for r in df.select("n", title_case(F.col("n")).alias("t")).collect())
    assert got == {**cases, None: None}
    assert all(got[k] == k.title() for k in cases)


def test_resolution_exact_then_accent_free_case_sensitive(spark):
    # made-up export rows for the test
    rows = [("Furdunco", "2025-03-01", "10:00:00", 5), ("furdunco", "2025-03-01", "10:00:00", 5),
            ("Xicaras Doidas", "2025-03-01", "9:05", -1), ("CINE CARAMBOLA 4D", "2025-03-01", "99:99:99", None),
            ("Safári Mirim", "2025-03-02", "11:00:00", 20), (None, "2025-03-02", "11:00:00", 20)]
    df = spark.createDataFrame([("m.csv", *r) for r in rows], "source_file STRING, ride_name STRING, date STRING, time STRING, wait_time INT")
    ids = {r.ride_name: (r.name, r.id) for r in resolve_ride_ids(df, aliases(spark), attractions(spark)).collect()}
    assert ids["Furdunco"] == ("Furdunço", 21311)
    assert ids["furdunco"] == ("furdunco", None)
    assert ids["Xicaras Doidas"] == ("Xicaras Doidas", 21321)
    assert ids["CINE CARAMBOLA 4D"] == ("Cine Carambola 2D", 21304)
    assert ids["Safári Mirim"] == ("Safári Mirim", None)
    assert ids[None] == (None, None)
    unresolved = {r.name: r.rows for r in unresolved_names(df, aliases(spark), attractions(spark)).collect()}
    assert unresolved == {"furdunco": 1, "Safári Mirim": 1, None: 1}
    adapted = adapt_split_time_export(df, aliases(spark), attractions(spark)).orderBy("id").collect()
    assert [(r.id, r.is_open, r.hora_local) for r in adapted] == [(21304, False, None), (21311, True, "10:00:00"), (21321, False, None)]
