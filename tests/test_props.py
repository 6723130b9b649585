"""Property coercion, strict checks and packing: every cell of the coercion matrix."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphshard.operators.props import coerce_props, pack_props

ERROR = object()


def coerce_one(spark, value, ddl, declared):
    df = spark.createDataFrame([(value,)], f"p {ddl}")
    row = coerce_props(df, [("p", declared)], on_error="flag").first()
    return ERROR if row.error is not None else row.p


CASES = [
    # declared, input type, input, expected
    ("int", "string", None, 0), ("int", "string", "", 0), ("int", "string", "+7", 7), ("int", "string", "-5", -5),
    ("int", "string", "007", 7), ("int", "boolean", True, 1), ("int", "boolean", False, 0),
    ("int", "string", "9223372036854775808", -9223372036854775808), ("int", "string", "18446744073709551615", -1),
    ("int", "string", "18446744073709551616", ERROR), ("int", "string", "-9223372036854775809", ERROR),
    ("int", "string", " 12", ERROR), ("int", "string", "12 ", ERROR), ("int", "string", "1.5", ERROR),
    ("int", "string", "0x10", ERROR), ("int", "string", "7\n", ERROR), ("int", "double", 1.0, ERROR),
    ("int", "float", 1.0, ERROR), ("int", "tinyint", -3, -3), ("int", "smallint", 300, 300), ("int", "int", 5, 5),
    ("int", "binary", b"42", 42), ("timestamp", "string", "20240102", 20240102), ("int", "date", None, 0),
    ("double", "string", None, 0.0), ("double", "string", "", 0.0), ("double", "string", " 1.5 ", 1.5),
    ("double", "string", "1.5d", 1.5), ("double", "float", 0.1, 0.10000000149011612), ("double", "long", 3, 3.0),
    ("double", "string", " ", ERROR), ("double", "boolean", True, ERROR), ("double", "string", "abc", ERROR),
    ("bool", "int", None, False), ("bool", "int", 0, False), ("bool", "int", -3, True), ("bool", "boolean", True, True),
    ("bool", "string", "true", ERROR), ("bool", "double", 1.0, ERROR), ("bool", "binary", b"\x01", ERROR),
    ("string", "string", None, ""), ("string", "int", 42, "42"), ("string", "double", 1e7, "1.0E7"),
    ("string", "float", 0.1, "0.1"), ("string", "string", " Ünï ", " Ünï "), ("string", "boolean", True, ERROR),
    ("string", "binary", b"\xff\x00", b"\xff\x00"),
]


@pytest.mark.parametrize("declared,ddl,value,expected", CASES)
def test_coercion_matrix(spark, declared, ddl, value, expected):
    got = coerce_one(spark, value, ddl, declared)
    if expected is ERROR or isinstance(expected, (bool, str, bytes)):
        assert got is expected or got == expected
        assert type(got) is type(expected) or expected is ERROR
    else:
        assert got == expected and not isinstance(got, bool)


@pytest.mark.parametrize("declared", ["float", "INT", "Bool", "long"])
def test_unknown_type_names_are_refused_before_any_row(spark, declared):
    df = spark.createDataFrame([("1",)], "p string")
    with pytest.raises(ValueError):
        coerce_props(df, [("p", declared)])


def test_fail_mode_fails_the_job(spark):
    df = spark.createDataFrame([("1",), ("x",)], "p string")
    with pytest.raises(PySparkException):
        coerce_props(df, [("p", "int")], on_error="fail").collect()
    assert coerce_props(df.limit(1), [("p", "int")]).first().p == 1


def test_first_failing_column_in_schema_order(spark):
    df = spark.createDataFrame([("x", "y", 1)], "a string, b string, c int")
    row = coerce_props(df, [("c", "int"), ("b", "double"), ("a", "int")], on_error="flag").first()
    assert row.error == "b" and row.a is None and row.b is None and row.c is None


def test_pack_props_round_trips_values(spark):
    df = spark.createDataFrame([(1.5, 7, "héllo, \"x\"", True, b"\x00\xff")],
                               "amount double, fee int, memo string, flag boolean, photo binary")
    schema = [("amount", "double"), ("fee", "int"), ("memo", "string"), ("flag", "bool")]
    value = pack_props(df, schema).first().value
    assert list(json.loads(bytes(value).decode("utf-8")).items()) == [
        ("amount", 1.5), ("fee", 7), ("memo", "héllo, \"x\""), ("flag", True)]
    assert bytes(pack_props(df, []).first().value) == b"{}"


def test_pack_props_refuses_nulls(spark):
    df = spark.createDataFrame([(None,)], "fee long")
    with pytest.raises(PySparkException):
        pack_props(df, [("fee", "int")]).collect()


def test_float_widens_when_packed(spark):
    df = spark.createDataFrame([(0.5,)], "score float").withColumn("score", F.col("score").cast("float"))
    assert json.loads(bytes(pack_props(df, [("score", "double")]).first().value)) == {"score": 0.5}


def test_schema_loading(spark):
    from graphshard.sources.tables import load_prop_schema

    rows = [("s", 1, "b", "int"), ("s", 0, "a", "string"), ("s", 0, "a", "string"), ("t", 0, "x", "bool")]
    table = spark.createDataFrame(rows, "schema_name string, position int, column_name string, declared_type string")
    assert load_prop_schema(table, "s") == [("a", "string"), ("b", "int")]
    with pytest.raises(ValueError):
        load_prop_schema(table, "missing")
    clash = table.unionByName(spark.createDataFrame([("s", 1, "c", "int")], table.schema))
    with pytest.raises(ValueError):
        load_prop_schema(clash, "s")


def integer_rule(text):
    """The declared-int rule for text, written out directly: None means the row fails."""
    if text is None or text == "":
        return 0
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(text)
    if -(1 << 63) <= value < (1 << 63):
        return value
    if (1 << 63) <= value < (1 << 64):
        return value - (1 << 64)
    return None


texts = st.one_of(
    st.none(),
    st.text(alphabet="+-0123456789 x.\n", max_size=6),
    st.integers(-(1 << 65), 1 << 65).map(str),
    st.integers(0, 1 << 64).map(lambda v: "+" + str(v)),
    st.integers(0, 1000).map(lambda v: "00" + str(v)),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=25))
def test_integer_coercion_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p string")
    got = {r.i: (None if r.error else r.p) for r in coerce_props(df, [("p", "int")], on_error="flag").collect()}
    assert got == {i: integer_rule(v) for i, v in enumerate(values)}
