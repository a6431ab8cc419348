"""Kinds of values in JSON messages. The messages are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventide.functions.parsing import json_field_kinds


def kinds(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", json_field_kinds(F.col("t")).alias("k")).orderBy("i").collect()
    return [{f["field"]: f["kind"] for f in r["k"]} for r in found]


def test_kinds_of_values(spark):
    text = r"""{"a": null, "b": true, "c": {"x": "1", "x": 2}, "d": ["q", 1], "e": -5, "f": 1.0, "g": 1e3, "h": "-12", "i": "",
        "j": "1.5", "k": "null", "l": "{}", "~m": "~", "n\"o": "say \"7\": 8", "p": "true", "": "\\", "q": 123456789012345678901234567890, "r": "5\n"}"""
    assert kinds(spark, text) == [{
        "a": "null", "b": "boolean", "c": "object", "d": "array", "e": "integer", "f": "number", "g": "number", "h": "integer", "i": "empty",
        "j": "string", "k": "string", "l": "string", "~m": "string", 'n"o': "string", "p": "string", "": "string", "q": "integer", "r": "string",
    }]


def test_repeated_names_count_once_and_long_texts_are_read(spark):
    escapes = json.dumps({"long": '"\\' * 500_000, "n": 1})
    first, second, third = kinds(spark, '{"a": 1, "a": "x", "b": 2}', "{}", escapes)
    assert set(first) == {"a", "b"} and second == {} and third == {"long": "string", "n": "integer"}
