"""Similar cost profiles against a comparison of all pairs (made-up entities)."""

import numpy as np
import pytest

from finledger import jobs
from finledger.operators import neighbours


def made_up_profiles(n, seed=4):
    """Profiles that spread around a few typical ones, over 12 categories that not all have."""
    rng = np.random.default_rng(seed)
    typical = rng.gamma(0.6, size=(25, 12))
    return typical[rng.integers(25, size=n)] * rng.lognormal(0, 0.35, (n, 12)) * (rng.random((n, 12)) < 0.9)


def all_pairs(vectors, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = unit @ unit.T
    np.fill_diagonal(likeness, -1)
    return likeness, np.argsort(-likeness, axis=1)[:, :k]


@pytest.mark.parametrize("cell, block, least", [(1000, 4000, 1.0), (60, 4000, 0.9), (60, 50, 0.9)])
def test_recall_against_all_pairs(spark, monkeypatch, cell, block, least):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    vectors = made_up_profiles(1500)
    rows = [(f"{i:04}", f"c{j}", float(v)) for i, x in enumerate(vectors) for j, v in enumerate(x) if v]
    profiles = neighbours.unit_vectors(spark.createDataFrame(rows, "e string, c string, v double"), "e", "c", "v").cache()
    found = neighbours.most_similar(profiles, cell=cell).collect()
    likeness, best = all_pairs(vectors)
    assert all(abs(r.similarity - likeness[int(r.name), int(r.peer)]) < 1e-12 for r in found)
    pairs = {(int(r.name), int(r.peer)) for r in found}
    assert len(pairs) == len(found) == 5 * len(vectors)
    assert np.mean([(i, j) in pairs for i, row in enumerate(best) for j in row]) >= least


def test_few_and_empty_profiles(spark):
    rows = [("a", "x", 3.0), ("a", "y", 4.0), ("b", "x", 30.0), ("b", "y", 40.0), ("c", "z", -1.0), ("zero", "x", 0.0), (None, "x", 1.0)]
    totals = spark.createDataFrame(rows, "e string, c string, v double")
    found = {(r.name, r.peer): (r.position, round(r.similarity, 12)) for r in neighbours.most_similar(neighbours.unit_vectors(totals, "e", "c", "v")).collect()}
    assert found == {("a", "b"): (1, 1), ("a", "c"): (2, 0), ("b", "a"): (1, 1), ("b", "c"): (2, 0), ("c", "a"): (1, 0), ("c", "b"): (2, 0)}
    assert neighbours.most_similar(neighbours.unit_vectors(totals.limit(0), "e", "c", "v")).collect() == []


def test_peers_of_the_shared_ledger(spark, sf001):
    rows = jobs.cost_profile_peers(spark, sf001).collect()
    assert rows and all(r.entity != r.peer_entity and r.similarity <= 1 + 1e-12 for r in rows)
    assert {sum(1 for x in rows if x.entity == r.entity) for r in rows} == {5}
