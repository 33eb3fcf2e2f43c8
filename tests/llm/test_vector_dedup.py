"""Near-duplicate vectors against all pairs compared in full. All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from ticklake.llm import vector_dedup

KIND = "vec_id long, embedding array<float>, label int, links string, node int"


def brute_force(rows):
    """(vec_id, links, smallest vec_id reachable) of each row."""
    sound = [k for k, (_, v) in enumerate(rows) if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([np.array(rows[k][1], np.float32).astype(float) for k in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = np.zeros((len(rows), len(rows)), bool)
    near[np.ix_(sound, sound)] = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.array([i for i, _ in rows])
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 10**9).min(1))
    return Counter((i, int(n), int(g)) for (i, _), n, g in zip(rows, near.sum(1), group))


def made_up(seed: int, dims: int):
    """Vectors alone, copies, chains and groups around the least cosine, and odd ones."""
    draw = np.random.default_rng(seed)
    found = list(draw.normal(size=(300, dims)))
    for k in range(60):
        other = draw.normal(size=dims)
        other -= other @ found[k] / (found[k] @ found[k]) * found[k]
        other *= np.linalg.norm(found[k]) / np.linalg.norm(other)
        found += [found[k] + other * t for t in (0.2, 0.3, 0.32, 0.34, 0.6)]
    found += [found[0]] * 40 + [found[1] * 7] * 3
    odd = [None, [0.0] * dims, [float("nan")] + [1.0] * (dims - 1), [float("inf")] * dims, [None] + [1.0] * (dims - 1)]
    order = draw.permutation(len(found) + len(odd))
    return [(int(i), v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, v in zip(order, found + odd)]


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)  # several blocks to a list
    rows = made_up(1, 64)
    got = vector_dedup.near_vectors(spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], KIND)).collect()
    want = brute_force(rows)
    found = Counter((r.vec_id, r.n_links, r.component_id) for r in got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) <= sum(n * k for (_, n, _), k in want.items())
    assert (found & want).total() >= 0.99 * len(rows) and len(got) == len(rows)


def test_no_sound_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], KIND)).count() == 0
    rows = vector_dedup.near_vectors(spark.createDataFrame([(1, None, 1, "", 1), (2, [], 1, "", 1), (None, [0.0], 1, "", 1)], KIND)).collect()
    assert Counter(map(tuple, rows)) == Counter([(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)])


def test_one_vector_and_very_large_components(spark):
    rows = [(3, [1e38, 0.0]), (4, [2e38, 0.0]), (5, [0.0, 1e-30])]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
