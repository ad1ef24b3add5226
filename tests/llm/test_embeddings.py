"""Near embeddings and whitening against plain numpy, with odd rows.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.llm import near_vectors as N
from cohortlab.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def clustered(seed: int, groups: int = 60, dims: int = 24) -> list[tuple]:
    """Vectors in tight groups of 1 to 12, some copies, in three labels; the clashing column must not matter."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=dims)
        for _ in range(rng.integers(1, 13)):
            vector = centre + rng.normal(size=dims) * rng.choice([0, 0.08, 0.14])
            rows.append([float(x) for x in np.float32(vector * rng.choice([1, 3]))])
    ids = rng.permutation(len(rows))
    return [(int(i), v, int(i) % 3 and g % 3, "x") for g, (i, v) in enumerate(zip(ids, rows))]


def linked_by_brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """vec_id -> (links, least vec_id reached)."""
    vectors = np.array([r[1] for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    while True:
        lower = np.where(near, least, least.max()).min(axis=1)
        if (lower == least).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}
        least = lower


def test_near_vectors_equal_brute_force_when_every_cell_is_visited(spark):
    rows = clustered(3)
    df = spark.createDataFrame(rows, SCHEMA)
    want = linked_by_brute_force(rows)
    # recall 1 visits all cells that a partner was seen in; small blocks split the cells over many tasks
    for blocks in (4096, 20):
        got = {r.vec_id: (r.n_links, r.component_id) for r in N.group_near_vectors(df, recall=1.0, block_rows=blocks).collect()}
        assert got == want
    assert any(n > 5 for n, _ in want.values())


def test_index_reaches_its_recall_and_invents_no_link(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL_ROWS", 4)  # a fine grid, though the table is small
    rows = clustered(8, groups=150)
    got = {r.vec_id: r for r in N.group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = linked_by_brute_force(rows)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_visits_start_at_home_and_cover_each_cell_once():
    rng = np.random.default_rng(5)
    sample = N.unit_rows(rng.normal(size=(300, 7)))
    index = N.MultiIndex(sample, 5)
    index.reach = np.inf
    cells = [[] for _ in sample]
    for rows, places in index.visits(sample):
        for row, cell in zip(rows, places):
            cells[row].append(int(cell))
    assert all(sorted(c) == list(range(25)) for c in cells)


def test_near_vectors_with_odd_rows(spark):
    inf = float("inf")
    rows = [
        (5, [1.0, 0.0], 1, None), (3, [2.0, 0.0], 1, None), (5, [1.0, 0.0], 1, None),  # one direction, an id twice
        (None, [1.0, 0.01], 1, None), (1, [1.0, 0.0], None, None), (2, [1.0, 0.0], 2, None),
        (7, None, 1, None), (8, [], 1, None), (9, [0.0, 0.0], 1, None), (10, [None, 1.0], 1, None),
        (11, [inf, 1.0], 1, None), (12, [float("nan"), 1.0], 1, None), (13, [1.0, 0.0, 0.0], 1, None),
        (None, None, 1, None), (14, [3e38, 0.0], 3, None), (15, [1e-30, 0.0], 3, None),
    ]
    got = sorted(N.group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 7, 8, 9, 10, 11, 12, 13, None)]
    group = [(3, 3, 3, True), (5, 3, 3, False), (5, 3, 3, False), (None, 3, 3, False), (14, 1, 14, True), (15, 1, 14, False)]
    assert sorted(map(tuple, got), key=str) == sorted(alone + group, key=str)
    assert N.group_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 7, 40, 90])
def test_components_equal_a_symmetric_eigensolver(n):
    rng = np.random.default_rng(n)
    a = rng.normal(size=(n, 2 * n))
    a = a @ a.T
    values, vectors = W.principal_components(a, 16)
    want = np.linalg.eigvalsh(a)[::-1][:16]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-11 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_components_of_repeated_and_missing_variances():
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(7, 7)))
    a = turn @ np.diag([4.0, 4, 4, 1, 1, 0, 0]) @ turn.T
    values, vectors = W.principal_components((a + a.T) / 2, 7)
    assert np.allclose(values, [4, 4, 4, 1, 1, 0, 0], atol=1e-13)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(W.principal_components(np.zeros((3, 3)), 2)[0], 0)


def test_whitening_equals_numpy(spark):
    rows = clustered(4)
    df = spark.createDataFrame(rows + rows[:9], SCHEMA)
    got = W.whiten(df, components=5).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    variance, direction = np.linalg.eigh(centred.T @ centred / n)
    variance, direction = variance[::-1], direction[:, ::-1]
    want = (x - sums / n) @ direction[:, :5] / np.sqrt(variance[:5])
    assert len(got) == 5 * (len(rows) + 9)
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    table = table.loc[[r[0] for r in rows]].to_numpy()
    table *= np.sign((table * want).sum(axis=0))
    assert np.allclose(table, want, atol=1e-9)
    deviation = got.drop_duplicates("vec_id").set_index("vec_id").deviation.loc[[r[0] for r in rows]]
    assert (deviation.to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    assert np.allclose(sorted(set(got.explained), reverse=True), variance[:5] / variance.sum())


def test_whitening_with_odd_rows(spark):
    good = [(i, [float(i), float(i % 2), 2.0], None, "x") for i in range(1, 6)] + [(None, [9.0, 9.0, 2.0], 1, "x")]
    odd = [
        (20, None, 1, "x"), (21, [], 1, "x"), (22, [1.0, None, 1.0], 1, "x"), (23, [1.0, float("nan"), 1.0], 1, "x"),
        (24, [1.0, float("-inf"), 1.0], 1, "x"), (25, [1.0, 2.0], 1, "x"), (26, [1e30, 0.0, 1.0], 1, "x"),
    ]
    got = W.whiten(spark.createDataFrame(good + odd, SCHEMA)).toPandas()
    # the third dimension never changes, so there are two components
    assert len(got) == 12 and set(got.component) == {1, 2} and set(got.vec_id.dropna()) == {1, 2, 3, 4, 5}
    assert got.drop_duplicates("component").explained.sum() == pytest.approx(1)
    assert W.whiten(spark.createDataFrame(odd[:1] + good[:1] * 3, SCHEMA)).collect() == []
    assert W.whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[5, 2_000_000_000], [7, 7]])
    assert W._deviations(x, 2, np.array([12, 14])).to_pylist() == [None, 4]
    assert W._deviations(x, 3 * 10**9, np.array([15 * 10**9, 21 * 10**9])).to_pylist() == [None, None]
    assert W._deviations(x, 1, np.array([5, 7])).to_pylist() == [(2_000_000_000 - 7) ** 2, 4]
