"""Exact nearest neighbours of vectors under the Hamming distance of their binary codes, by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import Workspace

#: A 64-bit code is cut into so many segments of equal width.
SEGMENTS = 4
WIDTH = 64 // SEGMENTS
#: Distinct codes that are indexed and searched together.
BLOCK = 1 << 18
#: Queries that one row takes to a block.
ASKED = 2_048


def binary_codes(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", seed: int = 11) -> DataFrame:
    """(id, code): the signs of 64 random projections of each vector.

    The angle between two vectors sets the expected distance of their codes.  Rows with a null id or vector, or with
    a null in the vector, are left out; an empty vector has code 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            codes = []
            for values in batch.column(1).to_pylist():
                size = len(values)
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((64, size))
                codes.append(int((powers * (planes[size] @ np.array(values, float) > 0)).sum(dtype=np.uint64).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])

    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").mapInArrow(run, "id bigint, code bigint")


@cache
def _changes(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


class CodeIndex:
    """Tables of the segment values of distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for segment in range(SEGMENTS):
            values = self._value(codes, segment)
            starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << WIDTH))])
            self.tables.append((np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _value(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes; ties go to the first place.

        One segment at a time is looked up at one more changed bit.  A code not found by then differs from the query in
        each segment by more bits than were tried there, so the search ends once the kth distance is below their sum.
        """
        k = min(k, len(self.codes))
        best = np.empty(0, np.int64)  # distance and place in one number
        for step in range(SEGMENTS * (WIDTH + 1)):
            radius, segment = divmod(step, SEGMENTS)
            order, starts = self.tables[segment]
            values = _changes(radius) ^ self._value(query, segment)
            first, size = starts[values], starts[values + 1] - starts[values]
            ends = np.cumsum(size)
            places = order[np.arange(ends[-1]) + np.repeat(first - ends + size, size)]
            found = np.bitwise_count(self.codes[places] ^ query).astype(np.int64) << 32 | places
            if len(best) == k:
                found = found[found < best[-1]]
            best = np.unique(np.concatenate([best, found]))[:k]
            if len(best) == k and (k == len(self.codes) or best[-1] >> 32 <= step):
                break
        return best & 0xFFFFFFFF, best >> 32


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column("codes"), batch.column("queries")):
                codes = block.values.field("code").to_numpy()
                firsts = block.values.field("first").to_numpy()
                index = CodeIndex(codes.view(np.uint64))
                queries = asked.values.to_numpy()
                found = [index.nearest(query, k) for query in queries.view(np.uint64)]
                places = np.concatenate([places for places, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(queries, [len(places) for places, _ in found])), pa.array(codes[places]), pa.array(firsts[places]),
                     pa.array(np.concatenate([distances for _, distances in found]).astype(np.int32))],
                    ["query", "code", "first", "distance"],
                )

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): for each of ``queries`` the ``k`` nearest others of ``codes`` (id, code).

    Ties go to the smaller id; with fewer than ``k`` others, all are returned.  Equal codes are one entry with its k + 1
    smallest ids, which is all that any result can need.  The entries are dealt into blocks of about ``BLOCK``; every
    query is looked up in the index of each block, and only the nearest entries of a block become rows.
    """
    work = Workspace(codes.sparkSession, "hamming-search")
    ranked = codes.distinct().withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id")))
    entries = work.keep(ranked.where(F.col("n") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = work.keep(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct())

    def dealt(frame: DataFrame, code: str, size: int) -> DataFrame:
        parts = -(-frame.count() // size) or 1
        return frame.withColumn("part", F.pmod(F.xxhash64(code), F.lit(parts)))

    entry = F.struct(F.col("ids")[0].alias("first"), "code")  # in the order of the smallest ids, so that places settle ties
    blocks = dealt(entries, "code", BLOCK).groupBy("part").agg(F.sort_array(F.collect_list(entry)).alias("codes")).select("codes")
    lists = dealt(asked.select("query").distinct(), "query", ASKED).groupBy("part").agg(F.collect_list("query").alias("queries")).select("queries")
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each code stands for its smallest id, so the k + 1 first codes hold the k first ids besides the query itself.
    found = blocks.crossJoin(F.broadcast(lists)).repartition(tasks).mapInArrow(_search(k + 1), "query bigint, code bigint, first bigint, distance int")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first"))
    nearest = work.keep(found.withColumn("place", place).where(F.col("place") <= k + 1).select("query", "code", "distance"))
    pairs = (
        asked.join(nearest, "query").join(entries, "code")
        .select("query_id", F.explode("ids").alias("neighbour_id"), "distance").where("query_id <> neighbour_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
