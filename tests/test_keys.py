"""Binary keys: golden encodings, exact byte layout and decoding round trips."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphshard.operators.keys import (classify_keys, decode_edge_keys, decode_vertex_keys, encode_edge_keys,
                                       encode_vertex_keys, from_key_order, key_order, to_key_order)

EDGE_GOLDEN = [  # src, type, rank, dst, version, key hex with 100 shards
    (1, 1, 0, 2, 0, "01020000" "0100000000000000" "01000040" "0000000000000000" "0200000000000000" "0000000000000000"),
    (2, -1, 0, 1, 0, "01030000" "0200000000000000" "FFFFFFFF" "0000000000000000" "0100000000000000" "0000000000000000"),
    (-1, 1, 0, 256, 0, "01100000" "FFFFFFFFFFFFFFFF" "01000040" "0000000000000000" "0001000000000000"
     "0000000000000000"),
]


def test_edge_key_golden(spark):
    df = spark.createDataFrame([g[:5] for g in EDGE_GOLDEN],
                               "src long, edge_type int, rank long, dst long, version long")
    got = [r.h for r in encode_edge_keys(df, 100).select(F.hex("key").alias("h")).collect()]
    assert got == [g[5] for g in EDGE_GOLDEN]


def test_vertex_key_golden(spark):
    df = spark.createDataFrame([(1, 2, 9221787115254775807)], "vid long, tag_id int, version long")
    got = encode_vertex_keys(df, 100).select(F.hex("key")).first()[0]
    assert got == "01020000" "0100000000000000" "02000000" "7FFA5E85AF08FFFF"


def edge_bytes(shard, src, t, rank, dst, version):
    return struct.pack("<iqIqq", (shard << 8) | 1, src, (t | 0x40000000) & 0xFFFFFFFF, rank, dst) + \
        struct.pack(">q", version)


longs = st.integers(-(1 << 63), (1 << 63) - 1)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(longs, st.integers(-(1 << 30) + 1, (1 << 30) - 1), longs, longs, longs),
                min_size=1, max_size=15))
def test_edge_keys_equal_struct_pack_and_decode_back(spark, edges):
    df = spark.createDataFrame(edges, "src long, edge_type int, rank long, dst long, version long")
    keyed = encode_edge_keys(df, 100).withColumn("shard", F.lit(None).cast("int"))
    rows = keyed.collect()
    for r in rows:
        shard = (r.src % (1 << 64)) % 100 + 1
        assert bytes(r.key) == edge_bytes(shard, r.src, r.edge_type, r.rank, r.dst, r.version)
    back = decode_edge_keys(keyed.select("key")).collect()
    assert sorted((r.src, r.edge_type, r.rank, r.dst, r.version) for r in back) == sorted(edges)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(longs, st.integers(0, (1 << 30) - 1), longs), min_size=1, max_size=15))
def test_vertex_keys_decode_back(spark, vertices):
    df = spark.createDataFrame(vertices, "vid long, tag_id int, version long")
    keyed = encode_vertex_keys(df, 7)
    for r in keyed.collect():
        shard = (r.vid % (1 << 64)) % 7 + 1
        assert bytes(r.key) == struct.pack("<iqi", (shard << 8) | 1, r.vid, r.tag_id) + struct.pack(">q", r.version)
    back = decode_vertex_keys(keyed.select("key")).collect()
    assert sorted((r.vid, r.tag_id, r.version) for r in back) == sorted(vertices)


def test_classify_mixed_records(spark):
    vertex = struct.pack("<iqi", (5 << 8) | 1, -7, 3) + struct.pack(">q", 42)
    edge = edge_bytes(9, 11, 2, 0, 12, 99)
    df = spark.createDataFrame([(vertex,), (edge,), (b"\x01\x02",), (b"",)], "key binary")
    got = [(r.kind, r.key_shard, r.vid, r.version) for r in classify_keys(df).collect()]
    assert got == [("vertex", 5, -7, 42), ("edge", 9, 11, 99), ("invalid", None, None, None),
                   ("invalid", None, None, None)]


def test_unsigned_byte_order_is_binary_order(spark):
    # Destination 256 sorts before destination 2: fields are little-endian.
    df = spark.createDataFrame([(1, 1, 0, 2, 0), (1, 1, 0, 256, 0)],
                               "src long, edge_type int, rank long, dst long, version long")
    order = [r.dst for r in encode_edge_keys(df, 100).orderBy("key").collect()]
    assert order == [256, 2]


def test_mirror_keeps_everything_but_direction(spark):
    from graphshard.operators.mirror import mirror_edges

    df = spark.createDataFrame([(1, 5, 2, 7, "x"), (3, 0, 3, 0, None), (4, -(1 << 31), 9, 1, "y")],
                               "src long, edge_type int, dst long, rank long, p string")
    got = sorted(tuple(r) for r in mirror_edges(df).collect())
    assert got == sorted([(1, 5, 2, 7, "x"), (2, -5, 1, 7, "x"), (3, 0, 3, 0, None), (3, 0, 3, 0, None),
                          (4, -(1 << 31), 9, 1, "y"), (9, -(1 << 31), 4, 1, "y")])


def test_fields_in_key_order_sort_as_their_keys_and_can_be_restored(spark):
    ids, types = [0, 1, 255, 256, -1, -256, (1 << 63) - 1, -(1 << 63)], [1, 256, (1 << 30) - 1, -1, -256]
    edges = [(v, t, ids[i % 8], ids[i % 7], ids[i % 5]) for i, (v, t) in enumerate((v, t) for v in ids for t in types)]
    edges += [(7, 1, r, d, v) for r in ids[:5] for d in ids for v in ids]
    df = spark.createDataFrame(edges, "src long, edge_type int, rank long, dst long, version long").withColumn("shard", F.lit(3))
    keyed = to_key_order(encode_edge_keys(df, 100, shard="shard"), "src", "edge_type", F.lit(True))
    rows = from_key_order(keyed.coalesce(1).sortWithinPartitions(*key_order(df, "src", "edge_type")), "src", "edge_type").collect()
    assert [r.key for r in rows] == sorted(r.key for r in rows)
    assert sorted(tuple(r)[:5] for r in rows) == sorted(edges)
    vertices = [(v, t, n) for v in ids for t in (0, 1, 256, (1 << 30) - 1) for n in ids]
    df = spark.createDataFrame(vertices, "vid long, tag_id int, version long").withColumn("shard", F.lit(3))
    keyed = to_key_order(encode_vertex_keys(df, 100, shard="shard"), "vid", "tag_id", F.lit(False))
    rows = from_key_order(keyed.coalesce(1).sortWithinPartitions(*key_order(df, "vid", "tag_id")), "vid", "tag_id").collect()
    assert [r.key for r in rows] == sorted(r.key for r in rows)
    assert sorted(tuple(r)[:3] for r in rows) == sorted(vertices)
