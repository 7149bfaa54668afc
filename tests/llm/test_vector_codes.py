"""Vector codes against a plain version of Lloyd's rounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rowform.llm.vector_codes import compress_vectors, embedding_codes, nearest, reassign

COLUMNS = "vec_id long, embedding array<float>, label int, codes string, parts string"


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry each time."""
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    size = len(whole[0]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((distance(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for v in cut]
    found = assign()
    for _ in range(rounds):
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [v[p] for v, f in zip(cut, found) if f[p][1] == i]
                if mine:
                    books[p][i] = [sum(c) // len(mine) for c in zip(*mine)]
        found = assign()
    return [[i for _, i in f] for f in found], [sum(d for d, _ in f) for f in found], books


def made_up(n: int, width: int) -> list[list[float]]:
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (9, width))
    return (centres[rng.integers(0, 9, n)] + rng.normal(0, 0.02, (n, width))).astype("float32").tolist()


@pytest.mark.parametrize("n", [3, 200])
def test_codes_match_full_comparison(spark, n):
    vectors = made_up(n, 8)
    vectors[-1] = vectors[0]  # copies and ties
    codes, errors, books = plain_codes(vectors, 4, 16, 2)
    odd = [(1000, None, 1, "", ""), (1001, [0.0, None] * 4, 1, "", ""), (-5, [float("nan")] * 8, 1, "", ""), (1002, [float("inf")] * 8, None, "", ""), (1003, [], 1, "", ""), (1004, [1.0], 1, "", "")]
    rows = [(i, v, i % 2 or None, "x", "y") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + odd, COLUMNS).repartition(5)
    found, codebooks = compress_vectors(frame, parts=4, entries=16)
    assert codebooks.tolist() == books
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_lengths_are_filled_up_and_empty_tables_give_nothing(spark):
    frame = spark.createDataFrame([(i, [float(i), 1e30, -1e30], 0, "", "") for i in (1, 2, 2)], COLUMNS)
    found, codebooks = compress_vectors(frame, parts=2, entries=2, rounds=0)
    assert codebooks.shape == (2, 2, 2) and [r["codes"] for r in found.orderBy("vec_id").collect()] == [[0, 0], [1, 0], [1, 0]]
    found, _ = compress_vectors(frame.limit(0))
    assert found.count() == 0


def test_reassigning_keeps_lower_indexes_on_ties():
    rng = np.random.default_rng(1)
    parts, before = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (12, 2))
    for _ in range(50):
        moved = rng.random(12) < 0.3
        after = np.where(moved[:, None], rng.integers(-3, 4, (12, 2)), before)
        codes, distances = reassign(parts, *nearest(parts, before), after, moved)
        expected = nearest(parts, after)
        assert (codes == expected[0]).all() and (distances == expected[1]).all()
        before = after


def test_errors_add_up_by_label(spark, tmp_path):
    rows = [(i, v, (None, 1, 2)[i % 3], "x", "y") for i, v in enumerate(made_up(90, 32))]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == 90 and all(len(r["code"]) == 32 for r in found)
    for rest in range(3):
        group = [r for r in found if r["vec_id"] % 3 == rest]
        assert {r["label_error"] for r in group} == {sum(r["error"] for r in group)}
