"""Properties from the whole graph, lookups, positions and as-of joins against brute force on small graphs."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphshard.graph.distance import first_arrivals, steps_to_nearest
from graphshard.graph.influence import influence, spread
from graphshard.graph.neighbours import core_numbers, triangles
from graphshard.layout import Layout
from graphshard.operators import dedupe, unique_ids
from graphshard.operators.as_of import join_as_of
from graphshard.plans import exports, repair, vertex_properties
from graphshard.plans.export import export_source
from graphshard.plans.sources import edges as edges_of
from graphshard.plans.workspace import materialize
from graphshard.sources import export as stored_export
from graphshard.sources.tables import read_table


def made_up_edges(seed: int = 1) -> set[tuple[int, int]]:
    """A made-up graph: a hub, a dense group, a chain, loops and a lone vertex."""
    random.seed(seed)
    edges = {(0, i) for i in range(1, 60)} | {(i, 0) for i in range(30, 50)}
    edges |= {(i, j) for i in range(60, 68) for j in range(60, 68) if random.random() < 0.7}
    edges |= {(random.randint(-60, 60), random.randint(-60, 60)) for _ in range(150)}
    return edges | {(100 + i, 101 + i) for i in range(8)} | {(200, 200)}


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(sorted(made_up_edges()), "src long, dst long")


def test_influence_solves_its_equation(edges):
    pairs = made_up_edges()
    ids = sorted({v for e in pairs for v in e})
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    out = Counter(a for a, _ in pairs)
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[place[b], place[a]] = 1 / out[a]
    for v in ids:
        if not out[v]:
            passed[:, place[v]] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.vid: r.score for r in influence(edges).collect()}
    assert len(got) == n and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] / expected[place[v]] - 1) < 5e-4 for v in ids)


def test_influence_shuffles_edges_once_for_several_steps(spark, edges):
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    parts = materialize(edges.withColumn("part", F.lit(0.1)))
    ones = materialize(edges.select(F.col("src").alias("vid")).distinct().withColumn("weight", F.lit(1.0)))
    joined = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = spread(parts, ones.select("vid"), ones, 4)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joined)
    # What is received in each step, the edges, the vertices and their first weights.
    assert len(re.findall(r"(?<!, )Exchange hashpartitioning", plan)) == 4 + 3


def test_triangles_and_cores_match_brute_force(edges):
    near = defaultdict(set)
    for a, b in made_up_edges():
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    got = {r.vid: r for r in triangles(edges).collect()}
    assert got.keys() == near.keys()
    for v, others in near.items():
        n = sum(b in near[a] for a in others for b in others if a < b)
        possible = len(others) * (len(others) - 1) / 2
        assert (got[v].neighbours, got[v].triangles) == (len(others), n)
        assert abs(got[v].clustering - (n / possible if possible else 0)) < 1e-12

    left, core, k = {v: set(o) for v, o in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    assert {r.vid: r.core for r in core_numbers(edges).collect()} == core


def test_cores_are_planned_at_their_true_size_after_many_rounds(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(16)], "src long, dst long")
    found = core_numbers(chain)
    assert {r.core for r in found.collect()} == {1}
    size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)).bit_length() < 200


def test_steps_match_a_search_from_each_target(spark, edges):
    targets, backwards = [3, 45, 107, 200, 999], defaultdict(set)
    for a, b in made_up_edges():
        backwards[b].add(a)
    expected = {}
    for target in targets:
        level, seen, steps = {target}, {target}, 0
        while level:
            for v in level:
                expected[v] = min(expected.get(v, (steps, target)), (steps, target))
            level = {a for v in level for a in backwards[v]} - seen
            seen |= level
            steps += 1
    frame = spark.createDataFrame([(t,) for t in [*targets, 3, None]], "vid long")
    assert {r.vid: (r.steps, r.nearest) for r in steps_to_nearest(edges, frame).collect()} == expected


def test_first_arrivals_follow_time(spark):
    random.seed(4)
    moves = [(random.randint(0, 40), random.randint(0, 40), random.randint(0, 50), random.random() < 0.05) for _ in range(150)]
    reached = {}
    for _ in moves:
        for a, b, at, marked in moves:
            if marked or reached.get(a, 99) < at:
                reached[b] = min(reached.get(b, 99), at)
    got = first_arrivals(spark.createDataFrame(moves, "src long, dst long, at long, marked boolean"), "at", "marked").collect()
    assert {r.vid: r.reached_at for r in got} == reached and len(reached) > 10


def test_erased_vertices_leave_no_record(spark, small_tables):
    graph, left = exports.graph_export(spark, small_tables).collect(), repair.erase_vertices(spark, small_tables).collect()
    lookups = read_table(spark, small_tables, "lookups").where("kind = 'vertex'").collect()
    gone = {r.vid for r in lookups}
    kept = {r.key_hex for r in graph if r.vid not in gone and r.dst not in gone}
    assert {r.key_hex for r in left} == kept and len(left) == len(kept) < len(graph)
    by_bucket = defaultdict(list)
    for r in left:
        by_bucket[r.shard, r.bucket].append((r.pos, bytes.fromhex(r.key_hex)))
    assert all([p for p, _ in sorted(x)] == [*range(len(x))] and [k for _, k in sorted(x)] == sorted(k for _, k in x) for x in by_bucket.values())


def test_money_trace_names_the_transfer_that_came_first(spark, small_tables):
    got = {r.vid: r for r in vertex_properties.flagged_money_trace(spark, small_tables).collect()}
    rows = [r for r in exports.transfer_edge_export(spark, small_tables).collect() if r.edge_type > 0]
    at = lambda r: ((1 << 63) - 1 - r.version) // 1_000_000
    came = defaultdict(list)
    for r in rows:
        if r.flagged or r.src in got and got[r.src].reached_at < at(r):
            came[r.dst].append((at(r), r.txn_id))
    assert got and {v: min(x) for v, x in came.items()} == {v: (r.reached_at, r.txn_id) for v, r in got.items()}


def test_a_graph_without_edges_has_no_properties(edges):
    none = edges.where("false")
    assert [f(none).count() for f in (influence, triangles, core_numbers)] == [0, 0, 0]
    assert steps_to_nearest(none, none.select(F.col("src").alias("vid"))).count() == 0


def test_clashing_keys_are_hashed_again(spark, monkeypatch):
    # A made-up hash with only 40 values makes many keys clash.
    monkeypatch.setattr(unique_ids, "vertex_id_hash", lambda c: F.pmod(F.xxhash64(c), F.lit(40)))
    keys = spark.createDataFrame([(f"key{i}",) for i in range(25)] + [("key1",), (None,)], "natural_key string")
    got = {r.natural_key: (r.vid, r.round) for r in unique_ids.unique_vertex_ids(keys).collect()}
    assert len(got) == 25 and len({v for v, _ in got.values()}) == 25 and max(r for _, r in got.values()) > 0
    assert got == {r.natural_key: (r.vid, r.round) for r in unique_ids.unique_vertex_ids(keys.orderBy(F.desc("natural_key"))).collect()}


def test_states_are_those_that_held(spark):
    random.seed(2)
    rows = [(i, random.choice([1, 1, 1, 2, 3, None]), random.randint(0, 100)) for i in range(300)]  # key 1 is hot
    states = [(random.choice([1, 2, 4]), random.randint(0, 100), random.randint(0, 9)) for _ in range(40)] + [(None, 5, 1), (1, None, 1)]
    got = join_as_of(spark.createDataFrame(rows, "i int, id long, version long"), spark.createDataFrame(states, "id long, version long, state int"), "id", "version", "state", slot=7)
    assert got.columns == ["i", "id", "version", "state"]

    def held(key, version):
        later = [(v, -s) for k, v, s in states if k is not None and v is not None and k == key and v >= version]
        return -min(later)[1] if later else None

    assert Counter(map(tuple, got.collect())) == Counter((i, k, v, held(k, v)) for i, k, v in rows)



def test_as_of_join_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(20).select("id", F.col("id").alias("at")).mapInArrow(count, "id long, at long")
    states = spark.range(20).select("id", F.lit(30).cast("long").alias("at"), F.lit("new").alias("state"))
    assert join_as_of(rows, states, "id", "at", "state").where("state = 'new'").count() == 20
    assert computed.value == 20


def test_positions_of_a_hot_group_are_ranked_in_many_tasks(spark):
    random.seed(3)
    rows = [(1, 0, bytes([random.randint(0, 9)])) for _ in range(2000)] + [(2, b, bytes([b, i])) for b in range(3) for i in range(50)] + [(None, 1, b"x")] * 3
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or these few rows would share a task
    placed = dedupe.with_position(spark.createDataFrame(rows, "shard int, bucket int, key binary"))
    tasks = [r.n for r in placed.where("shard = 1").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(tasks) > 2 and max(tasks) < 1000
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = defaultdict(list)
    for r in placed.collect():
        groups[r.shard, r.bucket].append((r.pos, bytes(r.key)))
    assert sum(map(len, groups.values())) == len(rows)
    for found in groups.values():
        found.sort()
        assert [p for p, _ in found] == [*range(len(found))] and [k for _, k in found] == sorted(k for _, k in found)


def test_lookups_read_few_records_of_a_shard(spark, scratch, monkeypatch):
    table = spark.range(60_000).select((F.col("id") % 3000).alias("a"), F.col("id").alias("b"))
    layout = Layout(2, 1)
    export = export_source(edges_of(table, "a", "b", 1, []), layout, os.path.join(scratch, "records"))
    requests = spark.createDataFrame([(1, 8, "edge", 1), (2, 8, "edge", 1), (3, 8, "edge", -1), (4, 7777, "edge", -1), (5, 8, "vertex", 1), (6, -1, "edge", 1), (7, 8, None, 1)],
                                     "request_id int, vid long, kind string, type_or_tag int")
    found = stored_export.lookup_records(spark, export.path, export.schema, layout, requests)
    expected = Counter({1: 20, 2: 20, 3: 1, 4: 1})
    assert Counter(r.request_id for r in found.collect()) == expected

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    scan = stored_export.scan_prefixes(spark, export.path, export.schema, [(1, 8, bytes.fromhex("01010000" "0800000000000000" "01000040"))])
    assert scan.count() == 20
    rows = scan.select("key")
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    read = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    spark.conf.unset("spark.sql.adaptive.enabled")
    assert 20 <= read <= 2 * stored_export.PAGE_ROWS
    monkeypatch.setattr(stored_export, "MOST_PUSHED", 1)
    whole = stored_export.lookup_records(spark, export.path, export.schema, layout, requests)
    assert Counter(r.request_id for r in whole.collect()) == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_transfers_carry_the_properties_of_their_time(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    accounts = defaultdict(list)
    for r in exports.account_vertex_export(spark, folder).where("tag_id = 1").collect():
        accounts[r.vid].append((r.version, r.level, r.verified))

    def held(vid, version):
        return min([s for s in accounts[vid] if s[0] >= version], default=(0, 0, False))

    expected = Counter()
    for r in exports.transfer_edge_export(spark, folder).collect():
        payer, payee = (r.src, r.dst) if r.edge_type > 0 else (r.dst, r.src)
        expected[(r.pos, r.key_hex, r.amount, *held(payer, r.version), *held(payee, r.version))] += 1
    got = vertex_properties.transfer_snapshot_export(spark, folder).drop("shard", "bucket", "src", "edge_type", "rank", "dst", "version")
    assert Counter(map(tuple, got.collect())) == expected


def test_properties_are_exported_for_every_account(spark, small_tables):
    follows = exports.follow_source(spark, small_tables).good.select("src", "dst").distinct()
    ids = {v for r in follows.collect() for v in r}
    scores = vertex_properties.influence_vertex_export(spark, small_tables).collect()
    assert {r.vid for r in scores} == ids and sum(r.followers for r in scores) == follows.count()
    circles = vertex_properties.triangle_vertex_export(spark, small_tables).collect()
    assert {r.vid for r in circles} == ids and sum(r.triangles for r in circles) % 3 == 0
    assert all(r.core <= r.neighbours for r in vertex_properties.core_number_vertex_export(spark, small_tables).collect())
    steps = {r.vid: (r.steps, r.nearest) for r in vertex_properties.flagged_distance_vertex_export(spark, small_tables).collect()}
    follow = defaultdict(set)
    for a, b in follows.collect():
        follow[a].add(b)
    assert all(n == 0 or any(steps.get(b) == (n - 1, t) for b in follow[v]) for v, (n, t) in steps.items())
