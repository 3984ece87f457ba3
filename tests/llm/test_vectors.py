"""Vector codes and nearest vectors against plain versions, on small made-up vectors."""

import numpy as np
import pytest

from panelhouse.llm import nearest_vectors as nearest_module
from panelhouse.llm.metric_tree import build_tree, nearest_entries, squared_distances, sums_by_entry
from panelhouse.llm.nearest_vectors import coded, nearest_vectors, product_bounds
from panelhouse.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, code string, mark string, vector string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "clash", "clash", "clash", "clash") for i, v, label in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Whole and half numbers, so that ties are exact; a third of all rows share one vector."""
    rng = np.random.default_rng(3)
    made = [(i, (rng.integers(-6, 7, 16) / 2).tolist(), int(i % 3) or None) for i in range(300)]
    made = [(i, made[7][1] if i % 3 == 1 else v, label) for i, v, label in made]
    odd = [None, [], [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return made + [(300 + i, v, 1) for i, v in enumerate(odd)]


def usable(rows):
    return [(i, np.array(v), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all()]


def test_nearest_vectors(spark, rows, monkeypatch):
    rows = [*rows, (400, [0.0] * 16, 1), (401, [1.0] * 8, 1)]
    given = table(spark, rows)
    expected = {}
    full = [(i, v) for i, v, _ in usable(rows) if len(v) == 16 and v.any()]
    for q, x in full:
        if q % 5 == 0:
            expected[q] = sorted(((-float(x @ v), i) for i, v in full if i != q))[:7]

    def found(df):
        out = {}
        for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
            out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        return out

    assert found(nearest_vectors(given.where("vec_id % 5 = 0 and size(embedding) = 16"), given, k=7)) == expected
    monkeypatch.setattr(nearest_module, "BLOCK", 40)
    assert found(nearest_vectors(given.where("vec_id % 5 = 0 and size(embedding) = 16"), given.unionAll(given), k=7)) == expected
    few = given.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6
    assert nearest_vectors(few, given.limit(0)).count() == 0
    assert nearest_vectors(given.limit(0), given).count() == 0


def test_products_lie_within_their_bounds():
    rng = np.random.default_rng(4)
    left, right = rng.normal(size=(50, 33)) * 10.0 ** rng.integers(-3, 4, (50, 1)), rng.normal(size=(60, 33))
    near, off = product_bounds(coded(left), coded(right))
    assert (np.abs(near - left @ right.T) <= off).all()
    assert (off < 0.03 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))).all()


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).integers(-900, 900, (3000, 3)),
    np.random.default_rng(2).integers(0, 4, (2000, 2)),
    np.repeat([[5, -5]], 1000, axis=0),
    np.array([[1, 2]]),
])
def test_metric_tree_assigns_like_a_full_comparison(points):
    tree = type(built := build_tree(points)).from_bytes(built.to_bytes())
    for entries in (points[:9], np.vstack([points[:4], points[:4] + 1])):
        nearest = squared_distances(points, entries).argmin(axis=1)
        total, count = sums_by_entry(tree, entries)
        assert (nearest_entries(tree, entries) == nearest).all()
        assert (count == np.bincount(nearest, minlength=len(entries))).all()
        assert all((total[e] == points[nearest == e].sum(axis=0)).all() for e in range(len(entries)))


def test_vector_codes(spark, rows):
    kept = usable(rows)
    vectors = np.floor(4096 * np.array([v for _, v, _ in kept])).astype(int)
    codes, errors = [], 0
    for part in np.split(vectors, 4, axis=1):
        book = part[:5].copy()
        for _ in range(3):
            own = squared_distances(part, book).argmin(axis=1)
            book = np.array([part[own == e].sum(axis=0) // (own == e).sum() if (own == e).any() else book[e] for e in range(5)])
        away = squared_distances(part, book)
        codes.append(away.argmin(axis=1))
        errors = errors + away.min(axis=1)
    expected = {i: (bytes(int(c[n]) for c in codes), errors[n], label) for n, (i, _, label) in enumerate(kept)}
    out, _ = compress_vectors(table(spark, rows), parts=4, entries=5, rounds=3)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"], r["label"]) for r in out.collect()} == expected


def test_vector_codes_of_few_and_odd_tables(spark, rows):
    given = table(spark, rows)
    assert compress_vectors(given.limit(0)).rows.count() == 0
    two = compress_vectors(given.where("vec_id < 2"))
    assert two.codebooks.shape == (8, 2, 2) and {r["error"] for r in two.rows.collect()} == {0}
    with pytest.raises(ValueError):
        compress_vectors(given, parts=7)
    with pytest.raises(ValueError):
        compress_vectors(given, scale=2**27)
