"""Spellings that typed columns accept, with values made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from pedalflow.functions import is_json
from pedalflow.functions.parsing import parse_trip_time, to_double
from pedalflow.functions.status import json_scalar_texts
from pedalflow.plans import trips


def values(spark, texts, column):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(column(F.col("t"))).collect()]


def test_coordinates_are_decimals(spark):
    assert values(spark, ["40.7", "-74", ".5", "NaN", "Infinity", "40.7d", "", None, "1e1"], to_double) == [
        40.7, -74.0, 0.5, None, None, None, None, None, 10.0
    ]


def test_trip_times_take_any_fraction(spark):
    texts = ["2025-05-01 08:00:00.123456789", "2025-05-01 08:00:00", "2025-05-01 08:00:00.", "2025-02-30 08:00:00"]
    got = values(spark, texts, parse_trip_time)
    assert got[0].microsecond == 123456 and got[1] is not None and got[2:] == [None, None]


def test_json_is_one_whole_document(spark):
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1,"a":2}', '{"a":1}] x', "", None, '{"a":', ' {"a":{"b":1}} ', '{"a":"{b"}', "1,2"]
    assert values(spark, texts, is_json) == [True, False, True, False, False, False, False, True, True, False]
    a = values(spark, texts, lambda t: json_scalar_texts(t, ["a"])["a"])
    assert a[0] == "1" and a[1] is None and a[2] is not None and a[7] is None and a[8] == "{b"


def test_clean_and_rejected_make_up_the_landed_rows(spark, scratch_dir):
    row = ("r1", "classic_bike", "2025-05-01 08:00:00", "2025-05-01 08:10:00", "A", "1", "B", "2", "40.7", "-74", "40.8", "-74", "member", "/x.csv")
    rows = [row] * 5 + [("r2", *row[1:])] + [("r3", row[1], "no time", *row[3:])]
    landed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in trips.LANDED_COLUMNS))
    for df in (landed, landed.repartition(7)):
        reasons = sorted(r["reason"] for r in trips.rejected_trips(df).collect())
        assert reasons == ["duplicate"] * 4 + ["missing_field"]
        assert trips.clean_trips(df).count() == 2
    assert trips.write_trips(spark, trips.clean_trips(landed.limit(0)), scratch_dir + "/none").count() == 0
