from __future__ import annotations

import numpy as np
import pytest
import xxhash

from clickflow.llm.simhash import VantageTree, blocks_of, close_groups, document_groups, fingerprint, link_fingerprints, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, reach=3):
    """The smallest position that steps of at most ``reach`` bits reach from each value."""
    values = np.array(values, np.uint64)
    group = np.arange(len(values))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= reach) for v in values]
    changed = True
    while changed:
        smallest = np.array([group[n].min() for n in near])
        changed = (smallest != group).any()
        group = smallest
    return group.tolist()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents_match_all_pairs(spark, data_root, size):
    rows = sorted(map(tuple, spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()), key=lambda r: r[0])
    prints = [plain_fingerprint(t) for _, t in rows]
    expected = [(r[0], f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, plain_groups(prints), strict=True)]
    assert sorted(map(tuple, document_groups(spark, f"{data_root}/{size}").collect())) == sorted(expected)


def test_short_and_blank_texts():
    assert fingerprint(b"") == fingerprint(b" \n\t") == 0
    assert fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(b"w " * 200_000) == plain_fingerprint("w w w")


def clustered(n, seed=1):
    """Random values, each with copies that differ in a few bits."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**63, n // 8, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (2, n), np.uint64), 0)
    return np.unique(rng.choice(centres, n) ^ flips)


def test_every_close_pair_meets_in_a_leaf():
    values = clustered(3000)
    tree = VantageTree(values[::2], 50, 3)
    leaves = [set(rows.tolist()) for _, rows in tree.leaves(values)]
    assert len(leaves) > 8
    for i in range(0, len(values), 50):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            assert any(i in leaf and j in leaf for leaf in leaves)


def test_links_over_many_shards_give_the_same_groups(spark, monkeypatch):
    from clickflow.llm import simhash
    from clickflow.llm.components import connected_components

    monkeypatch.setattr(simhash, "SHARD_ROWS", 200)
    values = np.sort(clustered(4000).view(np.int64))
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(link_fingerprints(frame)).collect()}
    expected = [values[g] for g in plain_groups(values.view(np.uint64))]
    assert [found.get(int(v), int(v)) for v in values] == expected
    assert sum(len(g) for g in close_groups(values.view(np.uint64), 3)) == len(found)


def test_null_ids_extra_columns_and_empty_tables(spark):
    schema = "doc_id long, text string, fingerprint string"
    found = near_duplicate_groups(spark.createDataFrame([(None, "a b", "x"), (7, "A  b", "y"), (5, None, "z"), (6, "", "z")], schema))
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found.collect()) == [(0, 7), (5, 5), (6, 5), (7, 7)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []


def test_an_ascending_chain_is_joined_in_few_rounds(spark, monkeypatch):
    from clickflow.llm import components

    rounds, roots = [], components._roots
    monkeypatch.setattr(components, "_roots", lambda parents: rounds.append(1) or roots(parents))
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    found = components.connected_components(chain).collect()
    assert len(found) == 201 and {r["component"] for r in found} == {0}
    assert len(rounds) <= 3


def test_each_value_is_dealt_once_per_block(spark):
    values = clustered(3000)
    trees = [VantageTree(block, 50, 0) for block in blocks_of(values, 4)]
    for tree, block in zip(trees, blocks_of(values, 4), strict=True):
        assert sorted(np.concatenate([rows for _, rows in tree.leaves(block)]).tolist()) == list(range(len(values)))
