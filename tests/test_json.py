"""Exact one-value test and field access of JSON bodies."""

from pyspark.sql import functions as F

from sharetally.functions import json as J

CASES = [
    ('{"a":1}', True), (' {"a":1} \n', True), ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}]x', False), ('{"a":1}xyz', False), ('{"a":1', False), ('null', True), ('', False),
    ('   ', False), ('12', True), ('"x"', True), ('12 13', False), ('[1,2]', True),
    ('{"a":1,"a":2}', True), ('tru', False), ('true', True), ('<html><body>502</body></html>', False),
    ('{"a":1}}', False), ('[]', True), ('{"s":"a \\" } { b"}', True),
    # texts that carry the marker take the structural test
    ('{"a":1},"sharetally:end-of-body"]x', False), ('{"k":"sharetally:end-of-body"}', True),
]


def test_single_value(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = {r.t: r.ok for r in J.with_parsed(df, "t").select("t", F.col("v").isNotNull().alias("ok")).collect()}
    assert got == {t: ok for t, ok in CASES}


def test_repeated_key_keeps_last(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "t string")
    assert J.with_parsed(df, "t").select(F.variant_get("v", "$.a", "int")).first()[0] == 2


def test_presence_versus_null(spark):
    df = spark.createDataFrame([('{"a":null}',), ('{}',)], "t string")
    got = J.with_parsed(df, "t").select(J.has(F.col("v"), "$.a").alias("h")).collect()
    assert [r.h for r in got] == [True, False]


def test_number_kinds(spark):
    df = spark.createDataFrame([('{"n":5}',), ('{"n":"5"}',), ('{"n":"-5"}',), ('{"n":1.5}',), ('{"n":null}',)],
                               "t string")
    v = J.field(F.col("v"), "$.n")
    got = J.with_parsed(df, "t").select(J.json_integer(v).alias("i"), J.integer_or_integer_text(v).alias("t"))
    assert [(r.i, r.t) for r in got.collect()] == [(5, 5), (None, 5), (None, -5), (None, None), (None, None)]
