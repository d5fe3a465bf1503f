"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are rounded to a grid, so that sums are exact. The centred rows become
an MLlib block matrix; the product of its transpose with itself is the scatter
matrix, whose eigenvectors are found locally, and a second product projects
all rows. Only matrices as wide as a vector reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.operators.ranking import rank_rows
from rnaspark.session import materialize

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
#: Grid values beyond this count as this, so that sums of billions of rows fit a long.
FARTHEST = 1 << 31


def on_grid(vector: Column, scale: int, offset: int) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``."""
    def place(entry: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(entry.cast("double") * scale, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST))))
        return scaled.cast("long") + offset

    return F.transform(vector, place)


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers."""
    odd = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


class Centre:
    """The mean of n grid vectors, as a whole part and an exact remainder of n-ths."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole, self.rest = zip(*[divmod(s, n) for s in sums])

    def _each(self, x: Column, one) -> Column:
        parts = F.array(*[F.struct(F.lit(w).cast("long").alias("whole"), F.lit(r).cast("long").alias("rest"))
                          for w, r in zip(self.whole, self.rest)])
        return F.zip_with(x, parts, one)

    def centred(self, x: Column) -> Column:
        return self._each(x, lambda v, c: (v - c["whole"]).cast("double") - c["rest"] / F.lit(float(self.n)))

    def deviation(self, x: Column) -> Column:
        """Sum of the squares of n * x - sum, exact; null if it does not fit a long."""
        number = lambda c: c.cast("decimal(38,0)")
        squares = self._each(x, lambda v, c: F.try_multiply(*[F.try_subtract(
            F.try_multiply(number(v - c["whole"]), number(F.lit(self.n))), number(c["rest"]))] * 2))
        total = F.aggregate(squares, number(F.lit(0)), lambda a, b: number(F.try_add(a, b)))
        return total.try_cast("long")


def block_matrix(rows: DataFrame, centre: Centre, block_rows: int) -> BlockMatrix:
    """The centred vectors ``x`` of rows numbered by ``idx`` as a matrix in blocks."""
    vectors = rows.select("idx", array_to_vector(centre.centred(F.col("x"))).alias("v"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v"), numCols=len(centre.whole))
    return indexed.toBlockMatrix(block_rows, len(centre.whole))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. The sum over row blocks is split among as many
    tasks as there are blocks, which only the JVM's method offers; the default
    would bring all rows to the one task that holds the small result."""
    splits = -(-matrix.numRows() // matrix.rowsPerBlock)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns, with
    the largest entry positive. Directions without variance are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0.0) * len(covariance) * np.finfo(float).eps
    values, vectors = values[real], vectors[:, real]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values, vectors * signs


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000,
           block_rows: int = 4096) -> DataFrame:
    """One row per vector and component, for up to ``components`` components.

    Columns: ``vec_id``; ``component`` from 1, by falling variance; ``n``, the
    distinct grid vectors that the model is fitted on; ``deviation``, the exact
    sum of squares of n * x - sum; ``whitened``, the centred vector along the
    component in units of its standard deviation; ``explained``, its share of
    the variance; ``identity_error``, how far the covariance of the whitened
    fit list is from the identity.

    Vectors that are null or empty, or hold a null or non-finite entry, are left
    out, as are those of another length than most. Repeated rows each get
    their result but count once in the fit, so copies don't shift it. Fewer
    than two distinct vectors have no variance and give no rows, like an empty
    table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], RESULT)
    grid = vectors.where(is_finite(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding"), scale, offset).alias("x"))
    grid = materialize(spark, grid.withColumn("row_id", F.monotonically_increasing_id()), "grid-vectors")
    size = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return nothing
    width = size["size"]
    grid = grid.where(F.size("x") == width)
    fit = rank_rows(grid.select("x").distinct(), ["x"])
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    if n < 2:
        return nothing

    centre = Centre(n, sums)
    fitted = block_matrix(fit, centre, block_rows)
    covariance = scatter(fitted) / n
    values, axes = principal_axes(covariance, components)
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(
        width, len(values), (axes / np.sqrt(values)).ravel(order="F")))], 1), width, len(values))
    error = float(np.abs(scatter(fitted.multiply(projection)) / n - np.eye(len(values))).max())

    rows = materialize(spark, rank_rows(grid, ["row_id"]), "numbered-vectors")
    projected = block_matrix(rows, centre, block_rows).multiply(projection).toIndexedRowMatrix().rows
    whitened = spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())), "idx long, w array<double>")
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return (rows.select("idx", "vec_id", centre.deviation(F.col("x")).alias("deviation")).join(whitened, "idx")
            .select("vec_id", "deviation", F.posexplode(F.arrays_zip("w", explained.alias("e"))).alias("at", "c"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("c.w").alias("whitened"), F.col("c.e").alias("explained"), F.lit(error).alias("identity_error")))
