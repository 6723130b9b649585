"""Column functions: unsigned placement, compact times, hashing and sizes."""

import datetime as dt
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphshard.functions.compact_time import compact_time_seconds, compact_time_version
from graphshard.functions.murmur import murmur64a, vertex_id_hash
from graphshard.functions.sizes import readable_size
from graphshard.operators.placement import bucket_of, shard_of

PLACEMENT_GOLDEN = [  # vid, shard, bucket with 100 shards of 3 buckets
    (0, 1, 0), (1, 2, 3), (99, 100, 297), (100, 1, 1), (256, 57, 170), (-1, 16, 45),
    (-9223372036854775808, 9, 24), (9223372036854775807, 8, 21),
]


def test_placement_golden(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in PLACEMENT_GOLDEN], "vid long")
    got = df.select("vid", shard_of("vid", 100).alias("s"), bucket_of("vid", 100, 3).alias("b")).collect()
    assert {(r.vid, r.s, r.b) for r in got} == set(PLACEMENT_GOLDEN)


def test_placement_with_layout_columns(spark):
    df = spark.createDataFrame([(v, 100, 3) for v, _, _ in PLACEMENT_GOLDEN], "vid long, p int, s int")
    got = df.select("vid", shard_of("vid", F.col("p")).alias("s"), bucket_of("vid", F.col("p"), F.col("s")).alias("b"))
    assert {(r.vid, r.s, r.b) for r in got.collect()} == set(PLACEMENT_GOLDEN)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-(1 << 63), (1 << 63) - 1), min_size=1, max_size=20),
       st.integers(1, 1000), st.integers(1, 7))
def test_placement_matches_unsigned_arithmetic(spark, ids, p, s):
    df = spark.createDataFrame([(v,) for v in ids], "vid long")
    got = df.select("vid", shard_of("vid", p).alias("s"), bucket_of("vid", p, s).alias("b")).collect()
    for r in got:
        u = r.vid % (1 << 64)
        assert r.s == u % p + 1
        assert r.b == s * (u % p) + (u % (p * s)) // p
        assert s * (r.s - 1) <= r.b <= s * r.s - 1


HASH_GOLDEN = {"": 6142509188972423790, "a": 4993892634952068459, "hello": 2762169579135187400,
               "12345678": -8332907654791504731, "Customer#000000001": 136885218890711657,
               "图": -3196908175954085642}


def murmur_by_blocks(data: bytes, seed: int = 0xC70F6907) -> int:
    """Straightforward MurmurHash64A, one block at a time."""
    m, r, mask = 0xC6A4A7935BD1E995, 47, (1 << 64) - 1
    h = (seed ^ (len(data) * m)) & mask
    n = len(data) // 8
    for i in range(n):
        k = struct.unpack_from("<Q", data, 8 * i)[0]
        k = (k * m) & mask
        k ^= k >> r
        k = (k * m) & mask
        h ^= k
        h = (h * m) & mask
    tail = data[8 * n:]
    if tail:
        for i, b in enumerate(tail):
            h ^= b << (8 * i)
        h = (h * m) & mask
    h ^= h >> r
    h = (h * m) & mask
    h ^= h >> r
    return h - (1 << 64) if h >= 1 << 63 else h


def test_hash_golden_values():
    got = murmur64a(pa.array(list(HASH_GOLDEN)))
    assert got.to_pylist() == list(HASH_GOLDEN.values())


@settings(max_examples=50, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=70)), max_size=30))
def test_hash_matches_block_by_block_version(values):
    got = murmur64a(pa.array(values, type=pa.binary())).to_pylist()
    assert got == [None if v is None else murmur_by_blocks(v) for v in values]


def test_hash_in_spark(spark):
    df = spark.createDataFrame([(k,) for k in [*HASH_GOLDEN, None]], "k string")
    got = {r.k: r.h for r in df.select("k", vertex_id_hash("k").alias("h")).collect()}
    assert got == {**HASH_GOLDEN, None: None}
    binary = spark.createDataFrame([(b"hello",)], "k binary").select(vertex_id_hash("k").alias("h")).first().h
    assert binary == HASH_GOLDEN["hello"]


TIME_GOLDEN = {  # compact text, epoch seconds (UTC), version
    "2020": (1577836800, 9221794200054775807),
    "202003": (1583020800, 9221789016054775807),
    "20203": (1583020800, 9221789016054775807),
    "20200230": (1583020800, 9221789016054775807),
    "20200323": (1584921600, 9221787115254775807),
    "2020032312": (1584964800, 9221787072054775807),
    "20200323123045": (1584966645, 9221787070209775807),
    "20201301": (1609459200, 9221762577654775807),
    "19691231": (None, None),
    "": (None, None),
    "202003231230451": (None, None),
    "2020-03-23": (None, None),
    "202": (None, None),
    "٢٠٢٠": (None, None),  # non-ASCII digits
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_compact_time_golden_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in [*TIME_GOLDEN, None]], "t string")
        got = df.select("t", compact_time_seconds("t").alias("s"), compact_time_version("t").alias("v")).collect()
        assert {r.t: (r.s, r.v) for r in got} == {**TIME_GOLDEN, None: (None, None)}
        gap = spark.createDataFrame([("20200308023045",)], "t string")
        assert gap.select(compact_time_seconds("t")).first()[0] == 1583634645
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_compact_time_in_another_zone(spark):
    df = spark.createDataFrame([("20200323123045",)], "t string")
    assert df.select(compact_time_seconds("t", tz="Asia/Shanghai")).first()[0] == 1584937845


def test_newer_time_gives_smaller_version(spark):
    df = spark.createDataFrame([("20240101",), ("20240102",), ("2024010200",), ("20240102000001",)], "t string")
    versions = [r.v for r in df.select(compact_time_version("t").alias("v")).collect()]
    assert versions[0] > versions[1] == versions[2] > versions[3]


def test_readable_size(spark):
    cases = {0: "0 B", -5: "0 B", 1: "1.000 B", 1023: "1023.000 B", 1024: "1.000 kB", 2048: "2.000 kB",
             1536: "1.500 kB", 1048576: "1.000 MB", 5 * 1024 ** 3: "5.000 GB"}
    df = spark.createDataFrame([(n,) for n in cases], "n long")
    got = {r.n: r.t for r in df.select("n", readable_size(F.col("n")).alias("t")).collect()}
    assert got == cases


def compact_rule(text):
    """Epoch seconds of a compact time by plain date arithmetic (None when rejected)."""
    if text is None or not (4 <= len(text) <= 14) or not text.isascii() or not text.isdigit():
        return None

    def field(start, default):
        part = text[start:start + 2]
        return int(part) if part else default

    year, month, day = int(text[:4]), field(4, 1), field(6, 1)
    y, m = year + (month - 1) // 12, (month - 1) % 12 + 1
    if y < 1:
        return None
    first = dt.date(y, m, 1) + dt.timedelta(days=day - 1)
    secs = (first - dt.date(1970, 1, 1)).days * 86400 + field(8, 0) * 3600 + field(10, 0) * 60 + field(12, 0)
    return secs if secs >= 0 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda y, rest: f"{y:04d}{rest}", st.integers(1900, 9980), st.text(alphabet="0123456789", max_size=10)),
    st.text(alphabet="0123456789-: ", max_size=16)), min_size=1, max_size=25))
def test_compact_time_matches_date_arithmetic(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", compact_time_seconds("t").alias("s")).collect()}
    assert got == {i: compact_rule(v) for i, v in enumerate(values)}
