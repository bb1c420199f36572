"""Near-duplicate documents, vectors and passages against brute force."""

import numpy as np
import pytest
import xxhash

from churnscope.llm import embeddings, simhash
from churnscope.llm.shared import components


def roots(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def plain_fingerprint(text):
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(documents, prose):
    base = prose(1, 300)
    texts = [base, base.replace(base.split()[7], "other", 1), base.upper(), prose(2, 300), "one", "one two", "a b c"]
    docs = documents(*texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, tile_rows=2).collect()}
    given = [r.text for r in docs.orderBy("doc_id").collect()]
    prints = [plain_fingerprint(t) for t in given]
    assert [rows[k].fingerprint % (1 << 64) for k in range(len(given))] == prints
    links = [(a, b) for a in range(len(given)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [rows[k].component_id for k in range(len(given))] == roots(len(given), links)


def test_close_fingerprints_in_other_tiles_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([0, 1, 1 << 20, (1 << 63) | (1 << 40) | 1, 0b1111], np.uint64)
    prints = (base[:, None] ^ flips[None, :]).reshape(-1)
    rows = [(k, int(p)) for k, p in enumerate(prints.view(np.int64))]
    tiles = simhash._tiles(spark.createDataFrame(rows, "document long, fingerprint long"), tile_rows=10)
    groups = {r.node: r.component for r in components(simhash._links(tiles, 3), "left", "right").collect()}
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert [groups.get(k, k) for k in range(len(prints))] == roots(len(prints), list(zip(a.tolist(), b.tolist())))


def test_one_of_each_group_stays(documents, prose):
    docs = documents(prose(1, 100), prose(1, 100), prose(2, 100))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]  # the null text stands for the blank ones


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.1)]
    rows = [(k, [float(x) for x in v], k % 2 if k < 60 else 1) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<double>, label int, links string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table, tile_rows=7, n_pivots=20).collect()}
    x = np.array([r[1] for r in rows[:120]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:120]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(120, dtype=bool)
    true, found = near.sum(), sum(got[k][0] for k in range(120))
    assert true * 0.9 <= found <= true
    if found == true:
        assert [got[k][1] for k in range(120)] == roots(120, list(zip(*np.nonzero(near))))
    assert all(got[k] == (0, k) for k in (*range(1000, 1005), 2000))


def test_links_inside_a_large_group_of_near_vectors_are_found(spark):
    rng = np.random.default_rng(9)
    group = rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.13
    x = np.concatenate([group, rng.normal(size=(600, 64))])
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in embeddings.near_duplicates(table).collect())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.98).sum() - len(x)
    assert true > 80_000 and true * 0.9 <= found <= true
