"""Column-expression builders used by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation; the one exception is
the vertex-id hash, an Arrow-batched UDF.
"""
