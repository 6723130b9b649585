"""Headerless edge-list text: ``src,dst`` and then the properties that the caller declares.

A line splits on commas with no quoting; fields past the last property are
ignored and an empty last field counts.  Ids are signed 64-bit decimal text
with no spaces; properties are coerced from text to their declared types.  A
line that cannot be read gets the first reason that applies: ``short_line``
(too few fields, blank lines included), ``bad_src``, ``bad_dst`` or
``bad_<property>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphshard.functions.coercion import INTEGER_TEXT_PATTERN, coerce_value

#: Properties of follow lists, ``src,dst,name,cnt``.
FOLLOW_SCHEMA = (("name", "string"), ("cnt", "int"))


def _signed_id(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("long"))


def parse_edge_lines(df: DataFrame, line: str = "line", on_error: str = "flag",
                     schema: Sequence[tuple[str, str]] = FOLLOW_SCHEMA) -> DataFrame:
    """Parse a column of edge-list lines into ``src, dst``, the properties of ``schema`` and ``error``.

    With ``on_error='flag'`` a bad line keeps its row with ``error`` set and the
    parsed fields null; with ``'fail'`` the job fails on the first bad line.
    """
    fields = F.split(F.col(line), ",", -1)
    src = _signed_id(F.get(fields, 0))
    dst = _signed_id(F.get(fields, 1))
    props = {name: coerce_value(F.get(fields, i), T.StringType(), declared) for i, (name, declared) in enumerate(schema, 2)}
    error = (F.when(F.col(line).isNull() | (F.size(fields) < 2 + len(props)), F.lit("short_line"))
             .when(src.isNull(), F.lit("bad_src"))
             .when(dst.isNull(), F.lit("bad_dst")))
    for name, prop in props.items():
        error = error.when(prop.error, F.lit(f"bad_{name}"))
    parsed = df.withColumn("error", error)
    ok = F.col("error").isNull()
    if on_error == "fail":
        parsed = parsed.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad edge-list line ("), F.col("error"), F.lit("): "), F.col(line)))
            .cast("boolean")))
    elif on_error != "flag":
        raise ValueError("on_error must be 'fail' or 'flag'")
    return parsed.withColumns({
        "src": F.when(ok, src),
        "dst": F.when(ok, dst),
        **{name: F.when(ok, prop.value) for name, prop in props.items()},
    })


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` of every text file under ``path``, read with a fixed schema.

    Lines end at ``\\n`` only, so a stray carriage return stays in the line and
    makes it bad.
    """
    return (spark.read.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def read_edge_list(spark: SparkSession, path: str, on_error: str = "fail",
                   schema: Sequence[tuple[str, str]] = FOLLOW_SCHEMA) -> DataFrame:
    """Read and parse every edge-list text file under ``path``."""
    return parse_edge_lines(read_lines(spark, path), "line", on_error, schema)
