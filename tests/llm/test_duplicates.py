"""Exact and near duplicates, and shards, against brute force on small tables."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.llm import components, exact_dedup
from tabstat.llm.components import connected_components
from tabstat.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from tabstat.llm.sharding import balanced_shards, exchange_shares
from tabstat.llm.simhash import compare_blocks, fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, digest string, shard int"
LONG = " ".join(f"word{i % 977} {i}" for i in range(60_000))
# Made-up texts: copies, case, white space, empty, NULL, non-Latin, one very long.
TEXTS = ["A b c d e", "a B C d e", "a b c d e ", "", None, "   ", "É x", "é x", "one", "one two", LONG, LONG.upper(), "日本 語", "A b c d e"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA).repartition(3)


def test_golomb_code_is_lossless():
    rng = np.random.default_rng(1)
    for values in ([], [0], [2**64 - 1], [0, 2**64 - 1], rng.integers(0, 2**64, 5000, np.uint64), range(100)):
        values = np.unique(np.array(values, np.uint64))
        data = golomb_encode(values)
        assert (golomb_decode(data) == values).all()
    assert len(golomb_encode(np.unique(rng.integers(0, 2**64, 5000, np.uint64)))) < 5000 * 7


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in [*enumerate(TEXTS), (0, TEXTS[0])]:
        groups[(t or "").encode().lower()].append(i)
    want = Counter((i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g)
    assert Counter(tuple(r) for r in exact_duplicates(docs).collect()) == want
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("constant, value", [("MARKS", 32768), ("MARKS", 1), ("SENDERS", 1), ("PER_OWNER", 3)])
def test_exact_duplicates_do_not_depend_on_sizes(monkeypatch, docs, constant, value):
    want = Counter(exact_duplicates(docs).collect())
    monkeypatch.setattr(exact_dedup, constant, value)
    assert Counter(exact_duplicates(docs).collect()) == want


def test_only_suspects_are_marked(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) id")
    suspects = rows.where("id % 1000 = 3 or id is null")
    marked = {r.id for r in exact_dedup._marked(rows, suspects).collect()}
    assert {r.id for r in suspects.collect()} <= marked and len(marked) < 25


def test_fingerprint_by_definition():
    import xxhash

    words = "the cat sat on the cat sat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert fingerprint("The  cat\nsat on THE cat sat", 3) % 2**64 == want
    assert fingerprint(" \n", 3) == 0


def test_near_duplicates(docs):
    prints = {i: fingerprint(t or "", 3) % 2**64 for i, t in enumerate(TEXTS)}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3
    assert all(got[a].component_id == got[b].component_id for a in got for b in got if near(a, b))
    assert got[4].component_id == 3 and got[13].component_id == 0 and got[8].component_id == 8
    assert near_duplicates(docs.limit(0)).count() == 0


def test_all_pairs_within_radius_are_connected(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63, 300, np.int64)
    # Chains of small changes: near the next one, not near the first.
    values = {int(v) for v in base}
    for v in base[:40]:
        for _ in range(6):
            v = v ^ (np.int64(1) << np.int64(rng.integers(0, 63))) ^ (np.int64(1) << np.int64(rng.integers(0, 63)))
            values.add(int(v))
    values = np.array(sorted(values))
    label = {int(v): int(v) for v in values}
    for _ in values:
        before = dict(label)
        for v in values:
            for w in values[np.bitwise_count(values ^ v) <= 3]:
                label[int(v)] = min(label[int(v)], label[int(w)])
        if label == before:
            break
    found = connected_components(near_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), 3))
    groups = defaultdict(set)
    for node, component in found.collect():
        groups[component].add(node)
    want = defaultdict(set)
    for v, low in label.items():
        want[low].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_comparison_returns_few_links_for_many_matches():
    block = np.arange(8, dtype=np.int64)
    a, b = compare_blocks(block, block, 3)
    assert 7 <= len(a) <= 16


def test_components_of_a_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain).select("component").distinct().count() == 1
    assert connected_components(chain.limit(0)).count() == 0


def test_a_long_chain_in_any_order_stays_whole():
    order = np.random.default_rng(3).permutation(100_000)
    assert (components.smallest_reachable(len(order), order[:-1], order[1:]) == 0).all()


@pytest.mark.parametrize("few", [0, 40, 10**6])
def test_components_do_not_depend_on_rounds(spark, monkeypatch, capsys, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = spark.range(200).selectExpr("id * 7919 % 1009 a", "if(id % 10 = 0, id, id - 1) * 7919 % 1009 b")
    found = connected_components(links)
    groups = defaultdict(set)
    for node, component in found.collect():
        groups[component].add(node)
    assert all(component in nodes for component, nodes in groups.items())
    assert sorted(map(sorted, groups.values())) == sorted(sorted(i * 7919 % 1009 for i in range(t, t + 10)) for t in range(0, 200, 10))
    # A query on the result reads it, and doesn't plan the rounds again.
    found.explain()
    assert "Scan" in (plan := capsys.readouterr().out) and "Join" not in plan


def test_shards_are_even_and_keep_groups(spark):
    # One group holds a third of the rows; others have five members, or none.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i // 15}" if i % 3 == 1 else None) for i in range(3000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, group string"), shards=7).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.group].add(r.shard)
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert {len(s) for s in slots.values()} == {428, 429}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    split = [g for g, s in groups.items() if g not in (None, "hot") and len(s) > 1]
    assert len(split) < 20 and len(groups["hot"]) < 7
    empty = spark.createDataFrame([], "doc_id long, group string")
    assert balanced_shards(empty).count() == 0


@pytest.mark.parametrize("size", [2, 4])
def test_copies_share_a_shard_when_every_row_has_some(spark, size):
    rows = [(i, f"g{i % (4000 // size)}", i, "clash") for i in range(4000)]
    names = "doc_id long, group string, members int, one string"
    got = balanced_shards(spark.createDataFrame(rows, names).repartition(3)).collect()
    shards, groups = defaultdict(list), defaultdict(set)
    for r in got:
        assert r.members == r.doc_id and r.one == "clash"
        shards[r.shard].append(r.slot)
        groups[r.group].add(r.shard)
    assert all(sorted(s) == list(range(250)) for s in shards.values()) and len(shards) == 16
    assert sum(len(s) == 1 for s in groups.values()) >= 0.95 * len(groups)


def test_full_shards_exchange_rows():
    wanted = np.array([[0, 10, 0], [4, 0, 0], [0, 6, 0]])
    moved = lambda room: (wanted * exchange_shares(wanted, np.array(room))).tolist()
    assert moved([0, 0, 0]) == [[0, 4, 0], [4, 0, 0], [0, 0, 0]]
    assert moved([-5, 6, 0]) == [[0, 7, 0], [4, 0, 0], [0, 3, 0]]
    assert moved([0, 99, 0]) == wanted.tolist()
