"""Whitens embeddings on distributed blocks: uncorrelated components of unit variance, by falling variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ordering import chronological_ids

#: Rows in a block; the columns of a vector lie in one block.
BLOCK_ROWS = 4096
#: Components whose variance is a smaller share of the largest one's only hold rounding errors.
LEAST_VARIANCE = 1e-12


def usable_vectors(table: DataFrame, vector: str) -> Column:
    """True where the vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _blocks(rows: DataFrame, height: int, width: int) -> BlockMatrix:
    """The matrix with a row for each (row, values) of ``rows``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("values").alias("values")), "values")
    return IndexedRowMatrix(vectors, height, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The products of all columns.  They make one block, so their sum over the rows is split among as many tasks as blocks."""
    turned, rows = matrix.transpose(), matrix._java_matrix_wrapper
    product = turned._java_matrix_wrapper.call("multiply", rows._java_model, matrix.numRowBlocks)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


@dataclass
class Whitened:
    """What ``whiten`` finds: ``rows`` has the input's columns, ``deviation`` and the array ``whitened``."""

    rows: DataFrame
    count: int
    explained: list[float]
    identity_error: float


def whiten(table: DataFrame, *, vector: str = "embedding", components: int = 8) -> Whitened | None:
    """Projects each vector of whole numbers on the table's main components, each scaled to unit variance.

    Rows without a usable vector are left out, and so are vectors of another length than most (of several such
    lengths, the longest stays).  Repeated rows count each.  There are fewer components where the vectors vary in fewer
    directions, and None comes back if they don't vary at all.  ``deviation`` is the sum of (n * x - S)^2, exactly, with
    S the column's sum over all n rows.  Means, sums and the table of products are as large as one vector and its
    square; all else stays distributed.  Columns of the table named as new ones are replaced.
    """
    usable = table.where(usable_vectors(table, vector)).withColumn("_size", F.size(vector))
    sizes = usable.groupBy("_size").count().orderBy(F.desc("count"), F.desc("_size")).first()
    if sizes is None:
        return None
    width, count = sizes
    usable = usable.where(F.col("_size") == width).drop("_size").withColumn("_order", F.monotonically_increasing_id())
    numbered = chronological_ids(usable, ["_order"], "_row").drop("_order")
    x = F.col(vector)
    sums = numbered.agg(*(F.sum(x[i].cast("long")).alias(f"s{i}") for i in range(width))).first()
    total = F.array(*(F.lit(int(s)).cast("long") for s in sums))
    centred = F.transform(F.arrays_zip(x.alias("x"), total.alias("s")), lambda p: p["x"] * F.lit(count) - p["s"])

    matrix = _blocks(numbered.select(F.col("_row").alias("row"), F.transform(centred, lambda v: v / float(count)).alias("values")), count, width)
    matrix.cache()
    covariance = _scatter(matrix) / count
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = int((variances[:components] > LEAST_VARIANCE * max(variances[0], 0)).sum())
    if not kept:
        return None
    weights = directions[:, :kept] / np.sqrt(variances[:kept])
    local = DenseMatrix(width, kept, weights.ravel(order="F"))
    spark = table.sparkSession
    across = IndexedRowMatrix(spark.sparkContext.parallelize(enumerate(local.toArray().tolist()), 1)).toBlockMatrix(width, kept)
    projected = matrix.multiply(across)
    error = np.abs(_scatter(projected) / count - np.eye(kept)).max()
    rows = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = rows.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened"))
    squares = F.aggregate(centred, F.lit(0).cast("long"), lambda a, v: a + v * v)
    rows = numbered.withColumn("deviation", squares).drop("whitened").join(found, "_row").drop("_row")
    return Whitened(rows, count, [float(v / np.trace(covariance)) for v in variances[:kept]], float(error))
