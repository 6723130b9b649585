"""Property schemas: coercion, strict checks, packing and fill counts.

A property schema is an ordered list of ``(column, declared_type)``.  The
driver turns it into one expression per column, chosen from the DataFrame's
own schema, so all the per-row work is a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.functions.coercion import COERCIBLE_TYPES, coerce_value, default_filled, strictly_fits

PropSchema = Sequence[tuple[str, str]]


def validate_schema(df: DataFrame, schema: PropSchema) -> None:
    """Refuse a schema with unknown type names or columns the table lacks."""
    for column, declared in schema:
        if declared not in COERCIBLE_TYPES:
            raise ValueError(f"property {column!r} has unsupported declared type {declared!r}")
        if column not in df.columns:
            raise ValueError(f"property column {column!r} is missing")


def coercion_columns(df: DataFrame, schema: PropSchema) -> tuple[dict[str, Column], Column]:
    """Coerced value of every property and the first failing property name (or null)."""
    validate_schema(df, schema)
    values: dict[str, Column] = {}
    errors = []
    for column, declared in schema:
        c = coerce_value(F.col(column), df.schema[column].dataType, declared)
        values[column] = c.value
        errors.append(F.when(c.error, F.lit(column)))
    error = F.coalesce(*errors) if errors else F.lit(None).cast("string")
    return values, error


def coerce_props(df: DataFrame, schema: PropSchema, on_error: str = "fail", error_col: str = "error") -> DataFrame:
    """Replace each property column by its coerced value.

    ``on_error='fail'`` fails the job on the first row that cannot be coerced;
    ``on_error='flag'`` adds ``error_col`` with the first failing column name in
    schema order and sets the coerced columns of that row to null.
    """
    values, error = coercion_columns(df, schema)
    if on_error == "fail":
        checked = df.where(F.when(error.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("cannot coerce property "), error)).cast("boolean")))
        return checked.withColumns(values)
    if on_error != "flag":
        raise ValueError("on_error must be 'fail' or 'flag'")
    flagged = df.withColumn(error_col, error)
    return flagged.withColumns({c: F.when(F.col(error_col).isNull(), v) for c, v in values.items()})


def pack_value(columns: Sequence[str]) -> Column:
    """UTF-8 JSON object of the given (coerced) columns in order; ``{}`` for none."""
    if not columns:
        return F.encode(F.lit("{}"), "UTF-8")
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in columns])), "UTF-8")


def pack_props(df: DataFrame, schema: PropSchema, out: str = "value") -> DataFrame:
    """Add the binary payload ``out`` packing the schema's columns in order.

    Packing widens byte, short and int to long and float to double; any other
    type fails, and so does a null value.
    """
    fields = []
    for column, _ in schema:
        dtype = df.schema[column].dataType
        if not isinstance(dtype, _PACKABLE):
            raise ValueError(f"property {column!r} of type {dtype.simpleString()} cannot be packed")
        c = F.col(column).cast(_packed_type(dtype))
        fields.append(F.when(c.isNotNull(), c).otherwise(
            F.raise_error(F.lit(f"property {column} is null")).cast(_packed_type(dtype))).alias(column))
    packed = F.to_json(F.struct(*fields)) if fields else F.lit("{}")
    return df.withColumn(out, F.encode(packed, "UTF-8"))


_PACKABLE = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
             T.StringType, T.BinaryType)


def _packed_type(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "long"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "double"
    return dtype.simpleString()


def check_props(spark: SparkSession, prop_schemas: DataFrame, tables: Mapping[str, DataFrame],
                table_of_schema) -> DataFrame:
    """Strictly check declared schemas against their tables, without converting.

    ``table_of_schema(schema_name)`` names the table a schema describes, or
    returns None to leave it out.  One row per ``(schema_name, position)`` with
    the column's actual type, whether it fits exactly (type names compared
    case-insensitively) and how many rows hold a null in it.
    """
    type_rows = []
    for name, df in tables.items():
        for f in df.schema.fields:
            type_rows.append((name, f.name, f.dataType.simpleString().lower(), f.dataType.json()))
    col_types = spark.createDataFrame(
        type_rows, "table string, column_name string, actual_type string, type_json string")
    columns = [(r.schema_name, r.column_name) for r in prop_schemas.select("schema_name", "column_name").distinct().collect()]
    mapping = {s: table_of_schema(s) for s, _ in columns if table_of_schema(s) is not None}
    null_counts = spark.createDataFrame([], "column_name string, null_rows long, table string")
    for name, df in tables.items():
        declared = sorted({c for s, c in columns if mapping.get(s) == name} & set(df.columns))
        if declared:  # other columns are not read
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in declared])
            null_counts = null_counts.union(counts.unpivot([], declared, "column_name", "null_rows").withColumn("table", F.lit(name)))
    mapping = spark.createDataFrame([*mapping.items()], "schema_name string, table string")
    # The broadcast sides hold one row per schema or per table column: table metadata, not data.
    declared = (prop_schemas.select("schema_name", "position", "column_name", "declared_type").distinct()
                .join(F.broadcast(mapping), "schema_name"))
    joined = (declared.join(F.broadcast(col_types), ["table", "column_name"], "left")
              .join(F.broadcast(null_counts), ["table", "column_name"], "left"))
    fit_expr = F.lit(False)
    for declared_name, accepted in _strict_table().items():
        fit_expr = F.when((F.lower(F.col("declared_type")) == declared_name) & F.col("actual_type").isin(*accepted),
                          F.lit(True)).otherwise(fit_expr)
    return joined.select(
        "schema_name", "position", "column_name", "declared_type", "actual_type",
        (F.col("actual_type").isNotNull() & fit_expr).alias("type_ok"),
        F.col("null_rows").cast("long").alias("null_rows"),
    )


def _strict_table() -> dict[str, list[str]]:
    """Declared type name to the accepted Spark type names (strict check)."""
    samples = [T.BooleanType(), T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(),
               T.DoubleType(), T.StringType(), T.BinaryType()]
    out: dict[str, list[str]] = {}
    for declared in ("bool", "int", "timestamp", "float", "double", "string"):
        out[declared] = [t.simpleString() for t in samples if strictly_fits(t, declared)]
    return out


def default_fill_counts(df: DataFrame, schema: PropSchema, schema_name: str) -> DataFrame:
    """Per property, how many rows coercion fills with a default because the value is missing."""
    aggs = [F.count_if(default_filled(F.col(c), df.schema[c].dataType, d)).alias(f"_f{i}")
            for i, (c, d) in enumerate(schema)]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("declared_type"),
                              F.col(f"_f{i}").alias("filled")) for i, (c, d) in enumerate(schema)])
    return counts.select(F.lit(schema_name).alias("schema_name"), F.inline(rows))
