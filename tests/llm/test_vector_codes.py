"""Vector codes against plain Lloyd rounds that compare everything with everything."""

import numpy as np
import pytest

from recordbridge.llm import vector_codes
from recordbridge.llm.vector_codes import compress


def plain(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, distances and codebooks of the rows of ``x``, which are in order of their ids."""
    codes, errors, books = [], [], []
    for part in np.array_split(x, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(-1)
            code = away.argmin(1)
            if turn < rounds:
                for k in set(code.tolist()):
                    book[k] = part[code == k].sum(0) // (code == k).sum()
        codes.append(code)
        errors.append(away.min(1))
        books.append(book)
    return np.array(codes).T, np.array(errors).T, np.hstack(books)


@pytest.mark.parametrize("n, spread, width", [(400, 1000, 24), (400, 3, 24), (9, 50, 24), (60, 2, 10), (1, 5, 8)])
def test_against_plain_rounds(spark, monkeypatch, n, spread, width):
    monkeypatch.setattr(vector_codes, "BLOCK_NUMBERS", 700)
    x = np.random.default_rng(n + spread).integers(-spread, spread, (n, width))
    x[n // 2 :: 3] = x[0]  # equal vectors tie everywhere
    rows = [(i, v.tolist(), [i], "a") for i, v in enumerate(x)]
    rows += [(-1, None, [], "b"), (-2, [], [], "b"), (-3, [None] * width, [], "b"), (-4, [1], [], None), (-5, [2**40] * width, [], "b")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, codes array<int>, row string").repartition(5)
    if n == 1:
        table = table.where("vec_id <> -4")
    found, books = compress(table, parts=8, entries=16, rounds=6)
    found = sorted((r.row.vec_id, r.codes, r.distances) for r in found.collect())
    codes, errors, entries = plain(x, 8, 16, 6)
    assert [f[0] for f in found] == list(range(n))
    assert np.array_equal([f[1] for f in found], codes) and np.array_equal([f[2] for f in found], errors)
    assert np.array_equal(books.entries, entries)


def test_no_vectors_and_no_ids(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, vector array<long>")
    found, books = compress(none)
    assert found.count() == 0 and len(books.entries) == 0 and len(books.sha256()) == 64
    same = spark.createDataFrame([(None, [3] * 8), (7, [1] * 8), (7, [1] * 8)], none.schema)
    found, books = compress(same, entries=2)
    assert books.entries.tolist() == [[1] * 8] * 2  # the row without an id comes last and starts no entry
    assert sorted(sum(r.distances) for r in found.collect()) == [0, 0, 32]


def test_registered_columns_against_plain_rounds(spark, tmp_path):
    x = np.random.default_rng(3).normal(size=(90, 16)).astype(np.float32)
    rows = [(i * 2, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(x)] + [(-9, [float("nan")] * 16, 1), (1, None, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, entries = plain(np.floor(x.astype(float) * 4096).astype(int), 8, 16, 6)
    label = [None if i % 5 == 0 else i % 3 for i in range(90)]
    found = sorted(vector_codes.embedding_codes(spark, str(tmp_path)).collect())
    assert [r.vec_id for r in found] == list(range(0, 180, 2))
    assert [r.code for r in found] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [r.error for r in found] == errors.sum(1).tolist()
    assert [r.label_error for r in found] == [sum(e for e, m in zip(errors.sum(1).tolist(), label) if m == mine) for mine in label]
