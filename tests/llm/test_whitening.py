"""Whitened vectors against numpy on the whole table."""

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import whitening


def test_components_equal_those_of_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # several blocks
    draw = np.random.default_rng(2)
    data = (draw.normal(size=(75, 5)) @ draw.normal(size=(5, 5)) * 300 + 100_000).astype(int)
    rows = [(i % 50, [int(v) for v in row], "kept") for i, row in enumerate(data)]
    table = spark.createDataFrame([*rows, (99, None, "x"), (98, [1, None, 3, 4, 5], "x"), (97, [], "x"), (96, [1, 2], "x")], "vec_id long, embedding array<long>, whitened string")
    found = whitening.whiten(table.repartition(3), components=3)
    assert found.count == 75 and found.identity_error < 1e-9
    got = found.rows.collect()
    assert len(got) == 75
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(found.explained, values[::-1][:3] / values.sum())
    by_vector = {tuple(row): e for row, e in zip(data.tolist(), expected)}
    signs = np.sign(np.array(got[0].whitened) * by_vector[tuple(got[0].embedding)])
    sums = data.sum(0).tolist()
    for row in got:
        assert np.allclose(np.array(row.whitened) * signs, by_vector[tuple(row.embedding)])
        assert row.deviation == sum((75 * x - s) ** 2 for x, s in zip(row.embedding, sums))


def test_vectors_in_few_directions_have_few_components(spark):
    table = spark.range(20).select(F.array(F.col("id"), 2 * F.col("id"), F.lit(7).cast("long")).alias("embedding"))
    found = whitening.whiten(table)
    assert len(found.explained) == 1 and abs(found.explained[0] - 1) < 1e-12
    assert whitening.whiten(table.where("id = 3")) is None
    assert whitening.whiten(table.limit(0)) is None


def test_vectors_with_odd_entries_are_not_usable(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([],), (None,)]
    table = spark.createDataFrame(rows, "v array<double>")
    assert [r.ok for r in table.select(whitening.usable_vectors(table, "v").alias("ok")).collect()] == [True] + [False] * 5
