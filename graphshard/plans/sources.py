"""Turning each raw source table into validated edges or vertices.

Every function returns one row per input row with a ``reason`` column: null
for a row that goes into the export, otherwise the first rule it breaks.  Good
rows carry the record fields (``src, edge_type, rank, dst, version`` for
edges, ``vid, tag_id, version`` for vertices), the coerced properties and the
packed ``value`` payload, which is computed once before an edge is mirrored.
Each also names the order that picks the surviving row among rows giving the
same key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphshard.functions.compact_time import compact_time_version
from graphshard.functions.murmur import vertex_id_hash
from graphshard.operators.keys import MAX_TYPE
from graphshard.operators.props import PropSchema, coercion_columns, pack_value
from graphshard.sources.edge_list import FOLLOW_SCHEMA, parse_edge_lines

INT64_MIN_DOUBLE = -9.223372036854775808e18
INT64_LIMIT_DOUBLE = 9.223372036854775808e18


@dataclass
class Source:
    """Validated rows of one source and how duplicates of a key are resolved."""

    rows: DataFrame
    kind: str                       # "edge" or "vertex"
    props: list[str]                # property columns, in schema order
    order: list[tuple[str, bool]] = field(default_factory=list)   # (column, descending) picking the survivor
    carry: list[str] = field(default_factory=list)   # extra columns kept in the records
    quarantine: DataFrame | None = None   # rejected input rows as read, with their reason
    packed: Column | None = None    # the payload, if it is not all of ``props`` under their names
    accepted: DataFrame | None = None   # the good rows of ``rows``, if they can be had with less work
    fixed: dict[str, int] = field(default_factory=dict)   # ranks or versions (longs) that are the same in all rows

    @property
    def payload(self) -> Column:
        """A good row's payload, as in its column ``value``."""
        return pack_value(self.props) if self.packed is None else self.packed

    @property
    def order_by(self) -> list[Column]:
        return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in self.order]

    @property
    def good(self) -> DataFrame:
        return self.accepted if self.accepted is not None else self.rows.where(F.col("reason").isNull())

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows with ``reason``: the raw input columns when the source keeps them."""
        if self.quarantine is not None:
            return self.quarantine
        return self.rows.where(F.col("reason").isNotNull())


def _coerced(df: DataFrame, schema: PropSchema) -> tuple[dict[str, Column], Column]:
    values, error = coercion_columns(df, schema)
    return values, F.when(error.isNotNull(), F.concat(F.lit("bad_"), error))


def _first_reason(*checks: tuple[Column, str] | Column) -> Column:
    out = None
    for item in checks:
        if isinstance(item, tuple):
            cond, name = item
            expr = F.when(cond, F.lit(name))
        else:
            expr = item
        out = expr if out is None else F.coalesce(out, expr)
    return out


def _quarantine(raw: DataFrame, reason: Column) -> DataFrame:
    """Rejected input rows as read, with their reason; coerced values are never computed here."""
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _with_props(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the coerced properties (null on rejected rows) and ``value``."""
    good = F.col("reason").isNull()
    df = df.withColumns({c: F.when(good, v) for c, v in values.items()})
    return df.withColumn("value", F.when(good, pack_value(list(values))))


def _given(value: Column | str | int) -> Column:
    """A column as it is, by its name, or a fixed number."""
    return value if isinstance(value, Column) else F.col(value) if isinstance(value, str) else F.lit(value)


def _source(table: DataFrame, kind: str, fields: dict[str, Column], schema: PropSchema, reason: Column, order, carry, fixed) -> Source:
    props = [c for c, _ in schema]
    if clash := {c.lower() for c in (*props, *carry)} & {*fields, "reason", "value"}:
        raise ValueError(f"rename {sorted(clash)}: records have fields of these names")
    values, _ = _coerced(table, schema)
    named = [c.alias(name) for name, c in fields.items()]
    base = table.select(*carry, *named, reason.alias("reason"), *props)
    # Rows that pass need no further look at the rules, which else is repeated for each property.
    passed = table.where(reason.isNull()).select(*carry, *named, F.lit(None).cast("string").alias("reason"), *[values[c].alias(c) for c in props])
    return Source(_with_props(base, values), kind, props, order=list(order or [(c, False) for c in props]),
                  carry=list(carry), quarantine=_quarantine(table, reason), accepted=passed.withColumn("value", pack_value(props)),
                  fixed={c: n for c, n in fixed.items() if isinstance(n, int)})


def edges(table: DataFrame, src: Column | str, dst: Column | str, edge_type: Column | str | int, schema: PropSchema,
          rank: Column | str | int = 0, version: Column | str | int = 0, required: Sequence[str] = (),
          order: Sequence[tuple[str, bool]] | None = None, carry: Sequence[str] = ()) -> Source:
    """Edges of any table.

    ``src``, ``dst``, ``edge_type``, ``rank`` and ``version`` are each a column, a column's name
    or (but for the ends) a fixed number; ``schema`` names the properties and their declared
    types.  Rows are rejected, in this order, as ``null_<column>`` (an end, rank or ``required``
    column given by name is null), ``bad_type`` (outside ``1..2^30-1``), ``bad_time`` (no
    version) or ``bad_<column>`` (a property that does not coerce).  Among rows with one key the
    first by ``order`` (columns, and whether they descend) stays, else the smallest properties.
    ``carry`` names further columns to keep in the records.
    """
    needed = dict.fromkeys([*required, *[c for c in (src, dst, rank) if isinstance(c, str)]])
    fixed = {"rank": rank, "version": version}
    kind, version = _given(edge_type).cast("int"), _given(version).cast("long")
    reason = _first_reason(*[(F.col(c).isNull(), f"null_{c}") for c in needed],
                           (~F.coalesce(kind.between(1, MAX_TYPE), F.lit(False)), "bad_type"),
                           (version.isNull(), "bad_time"), _coerced(table, schema)[1])
    fields = {"src": _given(src), "edge_type": kind, "rank": _given(rank).cast("long"), "dst": _given(dst), "version": version}
    return _source(table, "edge", fields, schema, reason, order, [*carry], fixed)


def vertices(table: DataFrame, vid: Column | str, tag_id: Column | str | int, schema: PropSchema,
             version: Column | str | int = 0, required: Sequence[str] = (),
             order: Sequence[tuple[str, bool]] | None = None, carry: Sequence[str] = ()) -> Source:
    """Vertices of any table; arguments and rejections are those of :func:`edges`.

    A tag outside ``0..2^30-1`` is a ``bad_tag``.
    """
    needed = dict.fromkeys([*required, *([vid] if isinstance(vid, str) else [])])
    fixed = {"version": version}
    tag, version = _given(tag_id).cast("int"), _given(version).cast("long")
    reason = _first_reason(*[(F.col(c).isNull(), f"null_{c}") for c in needed],
                           (~F.coalesce(tag.between(0, MAX_TYPE), F.lit(False)), "bad_tag"),
                           (version.isNull(), "bad_time"), _coerced(table, schema)[1])
    return _source(table, "vertex", {"vid": _given(vid), "tag_id": tag, "version": version}, schema, reason, order, [*carry], fixed)


def transfer_reason(transfers: DataFrame, schema: PropSchema) -> Column:
    """Why a transfer row is rejected, or null when it qualifies.

    Rules, in order: ``bad_type`` (edge type outside ``1..2^30-1``),
    ``bad_time`` (event time null or rejected), ``bad_<column>`` (first
    property that does not coerce).
    """
    _, prop_error = _coerced(transfers, schema)
    version = compact_time_version(F.col("event_time"))
    return _first_reason((~F.col("edge_type").between(1, MAX_TYPE), "bad_type"), (version.isNull(), "bad_time"),
                         prop_error)


def transfer_edges(transfers: DataFrame, schema: PropSchema) -> Source:
    """Typed, time-versioned transfer edges; later arrivals win among equal keys.

    Rows are rejected by :func:`transfer_reason`.
    """
    return edges(transfers, F.col("src_id"), F.col("dst_id"), "edge_type", schema, rank="rank",
                 version=compact_time_version(F.col("event_time")), order=[("ingested_at", True), ("txn_id", True)],
                 carry=["txn_id", "ingested_at"])


def edge_list_edges(lines: DataFrame, schema: PropSchema = FOLLOW_SCHEMA, edge_type: int = 1) -> Source:
    """Edges of headerless edge-list lines (``file_name, line``) with the given properties; rank and version 0."""
    parsed = parse_edge_lines(lines, "line", on_error="flag", schema=schema)
    props = [c for c, _ in schema]
    rows = parsed.select(
        "file_name", "line", F.col("error").alias("reason"),
        "src", F.lit(edge_type).alias("edge_type"), F.lit(0).cast("long").alias("rank"), "dst",
        F.lit(0).cast("long").alias("version"), *props,
        F.when(F.col("error").isNull(), pack_value(props)).alias("value"))
    quarantine = parsed.where(F.col("error").isNotNull()).select("file_name", "line", F.col("error").alias("reason"))
    return Source(rows, "edge", props, order=[(c, False) for c in props], quarantine=quarantine, fixed={"rank": 0, "version": 0})


def follow_edges(lines: DataFrame) -> Source:
    """Follow edges of an edge list: type 1, rank 0, version 0, properties ``name, cnt``."""
    return edge_list_edges(lines)


LOGIN_EDGE_TYPE = 4


def login_edges(logins: DataFrame, schema: PropSchema) -> Source:
    """Login edges from accounts to hashed device ids, versioned by login time.

    Rules: ``null_fingerprint``, ``bad_time``, then ``bad_<column>``.
    """
    return edges(logins, F.col("account_id"), vertex_id_hash("fingerprint"), LOGIN_EDGE_TYPE, schema,
                 version=compact_time_version(F.col("login_time")), required=["fingerprint"])


def account_vertices(accounts: DataFrame, schema: PropSchema) -> Source:
    """Account vertex versions.  Rules: ``bad_tag`` (outside ``0..2^30-1``), ``bad_time``."""
    return vertices(accounts, F.col("account_id"), "tag_id", schema, version=compact_time_version(F.col("updated")))


def device_vertices(devices: DataFrame, schema: PropSchema) -> Source:
    """Device vertices keyed by the hash of their fingerprint, versioned by sighting time."""
    return vertices(devices, vertex_id_hash("fingerprint"), "tag_id", schema,
                    version=compact_time_version(F.col("seen_at")))


def supply_edges(lineitem: DataFrame, check_quantity: bool = True) -> Source:
    """Supplier to part edges of ``lineitem``: type 1, rank 0, version 0.

    Properties ``name`` (the return flag, null as empty) and ``cnt`` (the floor
    of the quantity, null as 0).  Rows with a null supplier or part are left
    out, and so are rows whose quantity is NaN, infinite or beyond 64 bits
    unless ``check_quantity`` is off (for counts that ignore properties).
    """
    q = F.col("l_quantity")
    usable_q = q.isNull() | (~F.isnan(q) & (q >= F.lit(INT64_MIN_DOUBLE)) & (q < F.lit(INT64_LIMIT_DOUBLE)))
    ok = F.col("l_suppkey").isNotNull() & F.col("l_partkey").isNotNull()
    if check_quantity:
        ok = ok & usable_q
    base = lineitem.select(
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("left_out")).alias("reason"),
        F.col("l_suppkey").alias("src"), F.lit(1).alias("edge_type"), F.lit(0).cast("long").alias("rank"),
        F.col("l_partkey").alias("dst"), F.lit(0).cast("long").alias("version"),
        F.coalesce(F.col("l_returnflag"), F.lit("")).alias("name"),
        F.when(ok & usable_q, F.coalesce(F.floor(q).cast("long"), F.lit(0).cast("long"))).alias("cnt"))
    rows = base.withColumn("value", pack_value(["name", "cnt"]))
    return Source(rows, "edge", ["name", "cnt"], order=[("name", False), ("cnt", False)], fixed={"rank": 0, "version": 0})


def customer_vertices(customer: DataFrame, tag_id: int = 2) -> Source:
    """Customers as vertices keyed by the hash of their name; version 0."""
    base = customer.select(
        F.when(F.col("c_name").isNotNull(), F.lit(None).cast("string")).otherwise(F.lit("left_out")).alias("reason"),
        vertex_id_hash("c_name").alias("vid"), F.lit(tag_id).alias("tag_id"), F.lit(0).cast("long").alias("version"),
        F.col("c_name").alias("name"),
        F.coalesce(F.col("c_nationkey").cast("long"), F.lit(0).cast("long")).alias("nationkey"),
        F.coalesce(F.col("c_acctbal"), F.lit(0.0)).alias("acctbal"),
        F.coalesce(F.col("c_mktsegment"), F.lit("")).alias("mktsegment"))
    props = ["name", "nationkey", "acctbal", "mktsegment"]
    rows = base.withColumn("value", pack_value(props))
    return Source(rows, "vertex", props, order=[(c, False) for c in props], fixed={"version": 0})


def event_edges(events: DataFrame, edge_type: int = 1) -> Source:
    """User to event-type edges versioned by the calendar day of the event.

    ``dst`` is the hash of the event type; the version comes from the stored
    timestamp's date written ``yyyyMMdd``, so all events of a day share it.
    """
    ok = F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull()
    version = compact_time_version(F.date_format(F.col("ts"), "yyyyMMdd"))
    base = events.select(
        F.when(~ok, "left_out").when(version.isNull(), "bad_time").alias("reason"),
        F.col("user_id").alias("src"), F.lit(edge_type).alias("edge_type"), F.lit(0).cast("long").alias("rank"),
        vertex_id_hash("event_type").alias("dst"),
        version.alias("version"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value_prop"))
    packed = F.encode(F.to_json(F.struct(F.col("value_prop").alias("value"))), "UTF-8")
    return Source(base.withColumn("value", packed), "edge", ["value_prop"], order=[("value_prop", False)], packed=packed, fixed={"rank": 0})


def _key_id(table: str, column: str) -> Column:
    """Vertex id of a row of a sales table: the hash of ``table:key``."""
    return vertex_id_hash(F.concat(F.lit(table + ":"), F.col(column).cast("string")))


def _labelled(table: DataFrame, label: str, amount: str) -> DataFrame:
    return table.withColumns({"label": F.col(label), "amount": F.col(amount)})


def _day_version(column: str) -> Column:
    return compact_time_version(F.date_format(F.col(column), "yyyyMMdd"))


SALES_SCHEMA = (("label", "string"), ("amount", "double"))


def sales_sources(customer: DataFrame, supplier: DataFrame, part: DataFrame, orders: DataFrame,
                  lineitem: DataFrame) -> dict[str, Source]:
    """A sales database as a graph: its parties, parts and orders, and how orders connect them.

    Vertices have tags 11 to 14.  Edges lead from an order to its customer (type 11, versioned by
    order date) and, for each line, to the part (12) and supplier (13), versioned by ship date.
    """
    def party(table: DataFrame, name: str, key: str, tag: int, label: str, amount: str) -> Source:
        return vertices(_labelled(table, label, amount), _key_id(name, key), tag, SALES_SCHEMA, required=[key])

    placed = edges(_labelled(orders, "o_orderpriority", "o_totalprice"), _key_id("orders", "o_orderkey"),
                   _key_id("customer", "o_custkey"), 11, SALES_SCHEMA, version=_day_version("o_orderdate"),
                   required=["o_orderkey", "o_custkey"])

    def line(name: str, key: str, edge_type: int) -> Source:
        return edges(_labelled(lineitem, "l_returnflag", "l_extendedprice"), _key_id("orders", "l_orderkey"),
                     _key_id(name, key), edge_type, SALES_SCHEMA, rank="l_linenumber",
                     version=_day_version("l_shipdate"), required=["l_orderkey", key])

    return {
        "customer": party(customer, "customer", "c_custkey", 11, "c_name", "c_acctbal"),
        "supplier": party(supplier, "supplier", "s_suppkey", 12, "s_name", "s_acctbal"),
        "part": party(part, "part", "p_partkey", 13, "p_name", "p_retailprice"),
        "orders": party(orders, "orders", "o_orderkey", 14, "o_orderstatus", "o_totalprice"),
        "orders to customer": placed,
        "lineitem to part": line("part", "l_partkey", 12),
        "lineitem to supplier": line("supplier", "l_suppkey", 13),
    }
