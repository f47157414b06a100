"""Vector codes against plain rounds that measure every distance."""

import numpy as np
import pytest

from wattline.llm import vector_codes as vc


def plain_rounds(data, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors (sorted by id) by measuring all distances."""
    x = data.reshape(len(data), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for k in range(rounds + 1):
        d = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = d.argmin(axis=2)
        if k < rounds:
            for p in range(parts):
                for j in range(books.shape[1]):
                    if (codes[:, p] == j).any():
                        books[p, j] = x[codes[:, p] == j, p].sum(axis=0) // (codes[:, p] == j).sum()
    return codes, d.min(axis=2).sum(axis=1), books


def test_codes_equal_plain_rounds(spark):
    """Vectors with many ties; some rows are null, hold a null or a number that is not finite, or are short."""
    rng = np.random.default_rng(3)
    data = rng.integers(-40, 40, (900, 16))
    data[300:500] = data[7]
    data[600:, 8:] //= 20
    rows = [(i + 5, (x / 8 + 0.01).tolist(), int(i % 3) if i % 7 else None, "other") for i, x in enumerate(data)]
    data[-1, 10:] = 0
    rows[-1] = (*rows[-1][:1], rows[-1][1][:10], *rows[-1][2:])
    odd = [(1, None, 1, ""), (2, [1.0, None] * 8, 1, ""), (3, [float("nan")] * 16, 1, ""), (4, [float("inf")] * 16, None, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    codes, books = vc.vector_codes(table, parts=4, entries=40, rounds=3, scale=8)
    want, error, want_books = plain_rounds(data, 4, 40, 3)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()}
    assert got == {i + 5: (bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(want, error.tolist(), strict=True))}
    assert (books == want_books).all()


def test_bounds_save_distances():
    rng = np.random.default_rng(4)
    x, book = rng.normal(size=(5000, 4)) * 200, rng.normal(size=(64, 4)) * 200
    bounds, stamps = np.zeros((5000, 4), np.float16), np.zeros((5000, 4), np.int8)
    history = [book[None]]
    code, _, measured = vc.nearest(x, book, vc.displacements(history, 4)[:, 0], None, bounds, stamps)
    assert measured == 64 * 5000
    # There and nearly back again: the net displacement is small though each step was long.
    for step in (100.0, -99.0):
        history.append(history[-1] + step)
    code, d, measured = vc.nearest(x, history[-1][0], vc.displacements(history, 4)[:, 0], code, bounds, stamps)
    every = ((x[:, None] - history[-1][0]) ** 2).sum(axis=2)
    assert (code == every.argmin(axis=1)).all() and np.allclose(d, every.min(axis=1)) and measured < 0.6 * 64 * 5000


def test_no_vectors(spark):
    codes, books = vc.vector_codes(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books.size == 0


def test_components_beyond_the_range_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30], 2)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="is beyond"):
        vc.vector_codes(table)
