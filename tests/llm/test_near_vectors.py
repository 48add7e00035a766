"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import os

import numpy as np

from farebox.llm import near_vectors
from farebox.llm.near_vectors import near_vector_groups
from tests.llm.test_near_duplicates import roots

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 32))
    near = base[rng.integers(0, 300, 300)] + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.4, (300, 1))
    hot = base[0] + rng.normal(size=(120, 32)) * 0.15
    vectors = np.concatenate([base, near, hot, base[:20], np.tile(base[5], (30, 1))]).astype(np.float32)
    return vectors, spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], SCHEMA)


def test_recall_of_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "STORED_TOGETHER", 50)
    vectors, table = made_up(spark)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    rows = sorted(near_vector_groups(table).collect())
    links = np.array([r.n_links for r in rows])
    assert len(rows) == len(vectors) and (links <= alike.sum(axis=1)).all()
    assert links.sum() >= 0.99 * alike.sum()
    exact = roots(len(vectors), np.argwhere(np.triu(alike)))
    assert np.mean([r.component_id == e for r, e in zip(rows, exact, strict=True)]) > 0.98


def test_finds_every_link_when_few_directions_hold_most_of_the_spread(spark):
    rng = np.random.default_rng(8)
    spread = np.arange(1, 129) ** -1.0
    base = rng.normal(size=(400, 128)) * spread
    near = base + rng.normal(size=(400, 128)) * spread * rng.uniform(0.1, 0.3, (400, 1))
    vectors = np.concatenate([base, near])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert [r.n_links for r in sorted(near_vector_groups(table).collect())] == alike.sum(axis=1).tolist()


def test_links_in_the_middle_of_a_chain_join_both_ends(spark):
    turn = lambda degrees: [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]
    rows = [(1, turn(0)), (10, turn(15)), (11, turn(30)), (2, turn(45)), (3, turn(80))]
    table = spark.createDataFrame([(k, v, None) for k, v in rows], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(table, centroids=1).collect()}
    assert found == {1: (1, 1), 10: (2, 1), 11: (2, 1), 2: (1, 1), 3: (0, 3)}


def test_storage_does_not_grow_with_the_number_of_blocks(spark, monkeypatch):
    stored, sizes = near_vectors.stored, []

    def measured(*args):
        table = stored(*args)
        sizes.extend(os.path.getsize(path.removeprefix("file://")) for path in table.inputFiles())
        return table

    monkeypatch.setattr(near_vectors, "stored", measured)
    monkeypatch.setattr(near_vectors, "STORED_TOGETHER", 500)
    vectors = np.random.default_rng(4).normal(size=(4000, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], SCHEMA)
    assert near_vector_groups(table).count() == len(vectors)
    assert sum(sizes) < 4 * vectors.nbytes


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, None, [0.0, 0.0], [0.0, 0.0], [nan, 1.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [], [1.0], [1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [-1.0, 2.0]]
    rows = sorted(near_vector_groups(spark.createDataFrame([(k, v, None) for k, v in enumerate(odd)], SCHEMA)).collect())
    assert [r.n_links for r in rows] == [0] * 10 + [2, 2, 2, 0]
    assert [r.component_id for r in rows] == [*range(10), 10, 10, 10, 13]
    for odd in ([], [(1, None, None)]):
        assert len(near_vector_groups(spark.createDataFrame(odd, SCHEMA)).collect()) == len(odd)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [1.0, 0.0, 0.0]), (6, []), (7, None), (8, [3.0]), (9, [0.0])]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7), 8: (0, 8), 9: (0, 9)
    }
