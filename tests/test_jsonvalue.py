"""Strict JSON admission: exactly one RFC 8259 value, typed fields."""

import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions import jsonvalue as J

# Made-up payloads, many of them deliberately broken.
CASES = ['{"a":1}', '{"a":1} xyz', "{'a':1}", "abc", "NaN", '{"a":NaN}', '{"a":01}', '[1, 2]', "42",
         "null", '"text"', '  {"a":1}  ', '{"a":1}]', '{"a":1}{"b":2}', '{"a":[1]]', "true", "{bad", "",
         " \t ", '{"a":1,"a":2}', '{"a":"é"}', "[", '{"a":1', "1 2", '{"a":1}\n']


def python_kind(text):
    if text is None or not text.strip(" \t\n\r\f\v"):
        return J.EMPTY
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return J.MALFORMED
    if value is None:
        return J.NULL_VALUE
    return J.OBJECT if isinstance(value, dict) else J.NOT_OBJECT


def test_kind_matches_a_strict_parser(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "t string")
    got = [r.k for r in df.select(J.json_kind(F.col("t"), J.wrapped_parse(F.col("t"))).alias("k")).collect()]
    assert got == [python_kind(c) for c in CASES]


@pytest.mark.parametrize("value,kind,expected", [
    ('{"f":"x"}', "string", "x"), ('{"f":7}', "string", None), ('{"f":{"a":1}}', "string", None),
    ('{"f":7}', "bigint", 7), ('{"f":"7"}', "bigint", None), ('{"f":7.5}', "bigint", None),
    ('{"f":true}', "boolean", True), ('{"f":"true"}', "boolean", None),
    ('{"f":12}', "scalar", "12"), ('{"f":"a"}', "scalar", "a"), ('{"f":[1]}', "scalar", None),
    ('{"g":1}', "string", None), ('{"f":null}', "bigint", None),
])
def test_typed_fields(spark, value, kind, expected):
    df = spark.createDataFrame([(value,)], "t string")
    got = df.select(J.typed(J.wrapped_parse(F.col("t")), J.json_path("f"), kind).alias("v")).first().v
    assert got == expected
