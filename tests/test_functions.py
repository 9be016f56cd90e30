"""Column helpers: time shifts, text affixes, type labels, parsing and JSON fields."""

# Values in this module, JSON text included, are made up for the test.

from __future__ import annotations

import datetime as dt

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import types as wt
from tidemark.functions.parsing import parse_bigint, parse_double, parse_timestamp_ntz
from tidemark.functions.scalars import (
    instant_to_wall_clock,
    string_add,
    timestamp_add,
    wall_clock_micros,
    wall_clock_to_instant,
)


def test_timestamp_add_clamps_to_month_end_and_keeps_ntz(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 1, 0, 0, 123456),), (None,)], "t timestamp_ntz")
    out = df.select(timestamp_add("t", 1, "month").alias("m"), timestamp_add("t", -36, "hour").alias("h"))
    assert dict(out.dtypes) == {"m": "timestamp_ntz", "h": "timestamp_ntz"}
    first, second = out.collect()
    assert first.m == dt.datetime(2024, 2, 29, 1, 0, 0, 123456)
    assert first.h == dt.datetime(2024, 1, 29, 13, 0, 0, 123456)
    assert second.m is None and second.h is None
    with pytest.raises(ValueError):
        timestamp_add("t", 1, "fortnight")


def test_string_add(spark):
    df = spark.createDataFrame([("iOS",), (None,), ("We b ",)], "p string")
    out = df.select(string_add("p", "_v2").alias("a"), string_add("p", "it's \"x\":", "prepend").alias("b"))
    assert [tuple(r) for r in out.collect()] == [
        ("iOS_v2", 'it\'s "x":iOS'), (None, None), ("We b _v2", 'it\'s "x":We b '),
    ]
    with pytest.raises(ValueError):
        string_add("p", "x", "middle")


def test_type_labels_and_flags(spark):
    rows = [("text", None), ("bigint", None), ("real", None), ("datetime", None), (None, None),
            ("foo", None), ("numeric", 0), ("numeric(12,2)", 2), ("varchar(256)", None), (" Double Precision ", None)]
    df = spark.createDataFrame(rows, "data_type string, numeric_scale int")
    label = wt.type_label("data_type")
    out = df.select(label.alias("label"), wt.is_integer("data_type", label, "numeric_scale").alias("i")).collect()
    assert [r.label for r in out] == ["VARCHAR", "NUMBER", "FLOAT", "TIMESTAMP_NTZ", "VARCHAR", "FOO",
                                      "NUMBER", "NUMERIC(12,2)", "VARCHAR(256)", "FLOAT"]
    assert [r.i for r in out] == [False, True, False, False, False, False, True, False, False, False]


def test_spark_types(spark):
    rows = [("int", None, None), ("number", None, None), ("number", 12, 2), ("numeric(12,2)", 12, 2),
            ("varchar(256)", None, None), ("geometry", None, None), ("TIMESTAMP_TZ", None, None),
            ("OBJECT", None, None), ("time", None, None)]
    df = spark.createDataFrame(rows, "data_type string, p int, s int")
    label = wt.type_label("data_type")
    got = [r[0] for r in df.select(wt.spark_type("data_type", label, "p", "s")).collect()]
    assert got == ["bigint", "decimal(38,0)", "decimal(12,2)", "decimal(12,2)", "string", None,
                   "timestamp", "map<string,variant>", "string"]


def test_parsing_accepts_exactly_one_form(spark):
    texts = ["\u00a042\t", "+7", "-3", "123.0", "N/A", "", None, "1e3", "9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(parse_bigint("x")).collect()] == [42, 7, -3, None, None, None, None, None, None]
    doubles = [r[0] for r in df.select(parse_double("x")).collect()]
    assert doubles == [42.0, 7.0, -3.0, 123.0, None, None, None, None, 9223372036854775808.0]
    stamps = ["2024-03-01 10:00:00.123456", "2024-03-01T10:00:00Z", " 2024-03-01 10:00:00 ",
              "01/03/2024 10:00", "2024-02-30 10:00:00", "not a date", "2024-03-01 10:00:00.1234567"]
    ts = spark.createDataFrame([(t,) for t in stamps], "x string").select(parse_timestamp_ntz("x")).collect()
    assert [r[0] for r in ts] == [dt.datetime(2024, 3, 1, 10, 0, 0, 123456), dt.datetime(2024, 3, 1, 10),
                                  dt.datetime(2024, 3, 1, 10), None, None, None, None]
    assert [r[0] for r in spark.createDataFrame([("1,5",), ("1.",), (".5",)], "x string")
            .select(parse_double("x")).collect()] == [None, None, None]


def test_wall_clock_round_trip_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York; the wall clock must survive anyway.
        t = dt.datetime(2024, 3, 10, 2, 30)
        df = spark.createDataFrame([(t,)], "t timestamp_ntz")
        row = df.select(wall_clock_micros("t").alias("us"),
                        instant_to_wall_clock(wall_clock_to_instant("t")).alias("back")).first()
        assert row.us == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert row.back == t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


DECLARED = [
    ("text", "string"), ("varchar(256)", "string"), ("char", "string"), ("bigint", "bigint"), ("int", "bigint"),
    ("number", "decimal(38,0)"), ("numeric(12,2)", "decimal(12,2)"), ("decimal", "decimal(38,0)"),
    ("double precision", "double"), ("real", "double"), ("float4", "double"), ("boolean", "boolean"),
    ("date", "date"), ("datetime", "timestamp_ntz"), ("timestamp", "timestamp_ntz"), ("time", "string"),
    ("timestamp_ltz", "timestamp"), ("timestamp_tz", "timestamp"), ("variant", "variant"),
    ("object", "map<string,variant>"), ("array", "array<variant>"), ("binary", "binary"),
    ("varbinary", "binary"), ("geography", "string"), ("geometry", "string"), (None, "string"),
]


@pytest.mark.parametrize("declared,spark_type", DECLARED)
def test_conform_every_declared_type(spark, declared, spark_type):
    from tidemark.functions.conform import conform_types

    samples = {
        "string": "x", "bigint": " 12 ", "decimal(38,0)": "7", "decimal(12,2)": "3.14", "double": "-2.5",
        "boolean": "true", "date": "2024-02-29", "timestamp_ntz": "2024-02-29T10:00:00Z",
        "timestamp": "2024-02-29 10:00:00", "variant": '{"a": 1}', "map<string,variant>": '{"a": 1}',
        "array<variant>": "[1, 2]", "binary": "ab",
    }
    df = spark.createDataFrame([(samples[spark_type], "not valid"), (None, None)], "v string, bad string")
    out = conform_types(df, {"v": declared, "bad": declared})
    assert out.schema["v"].dataType.simpleString() == spark_type
    first, second = out.collect()
    assert first["v"] is not None and second["v"] is None
    if spark_type not in ("string", "binary"):
        assert first["bad"] is None


def test_conform_rejects_unknown_type(spark):
    from tidemark.functions.conform import conform_types

    with pytest.raises(ValueError):
        conform_types(spark.createDataFrame([("1",)], "v string"), {"v": "foo"})


def _python_bigint(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**63) <= int(s) < 2**63:
        return int(s)
    return None


def _python_double(text):
    if text is None:
        return None
    s = text.strip()
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


# Made-up text fields mixing digits, signs, points, spaces and letters.
field = st.one_of(st.none(), st.text(alphabet="0123456789+-. eE,\t", max_size=8))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(field, min_size=1, max_size=20))
def test_parsers_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(parse_bigint("x").alias("i"), parse_double("x").alias("d")).collect()
    assert [r.i for r in got] == [_python_bigint(v) for v in values]
    assert [r.d for r in got] == [_python_double(v) for v in values]
