"""Approximate nearest neighbours by cross-polytope hashing with several probes, ranked by exact distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoferry.llm.text import stored
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

# Candidates of one bucket are compared in blocks of so many vectors.
BLOCK = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        half *= 2
    return x / np.sqrt(x.shape[1])


def axes(vectors: np.ndarray, scale: float, tables: int, probes: int, seed: int) -> np.ndarray:
    """For each vector and table the ``probes`` nearest signed axes, nearest first.

    Vectors are first mapped to the unit sphere by inverse stereographic
    projection, which keeps neighbours together whatever their lengths are and
    leaves vectors of length 1 / ``scale`` in their directions. Each table
    turns the sphere by three rounds of random signs and a Hadamard transform.
    """
    lengths = (scale * vectors) ** 2
    lengths = lengths.sum(1, keepdims=True)
    lifted = np.concatenate([2 * scale * vectors, 1 - lengths], 1) / (1 + lengths)
    width = 1 << (lifted.shape[1] - 1).bit_length()
    lifted = np.pad(lifted, ((0, 0), (0, width - lifted.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    found = np.empty((len(vectors), tables, probes), np.int32)
    for table in range(tables):
        turned = lifted
        for flip in signs[table]:
            turned = hadamard(turned * flip)
        both = np.concatenate([turned, -turned], 1)
        best = np.argpartition(-both, probes - 1, axis=1)[:, :probes] if probes > 1 else both.argmax(1)[:, None]
        found[:, table] = best
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a length other than 0 and only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rank_blocks(width: int, k: int):
    """Exact distances of the queries (side 1) to a block's candidates (side 0): the ``k`` nearest of each."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, matrix = None, [], [], None
        for batch in batches:
            out = []
            for cell, part, side, vec_id, vector in zip(*(batch[c].to_pylist() for c in range(5))):
                if (cell, part) != block:
                    block, ids, vectors, matrix = (cell, part), [], [], None
                vector = np.pad(np.array(vector, float), (0, width - len(vector)))
                if not side:
                    ids.append(vec_id)
                    vectors.append(vector)
                    continue
                if not ids:
                    continue
                if matrix is None:
                    matrix, names = np.stack(vectors), np.array(ids)
                far = np.sqrt(((matrix - vector) ** 2).sum(1))
                far[names == vec_id] = np.inf
                near = np.flatnonzero(far <= np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
                near = near[np.lexsort((names[near], far[near]))][:k]
                out += [(vec_id, int(names[i]), float(far[i])) for i in near if np.isfinite(far[i])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return rank


def _nearest_in_cells(candidates: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """Compare queries with the candidates of their ``cell``, which is cut into blocks by its size."""
    parts = candidates.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = (candidates.join(parts, "cell")
              .select("cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), F.lit(0).alias("side"), "vec_id", "vector"))
    asked = queries.join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("side"), "vec_id", "vector")
    return (placed.union(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "side")
            .mapInArrow(_rank_blocks(width, k), "query_id long, vec_id long, score double"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = 16, probes: int = 10, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for every query, by Euclidean distance.

    ``vectors`` has ``vec_id, embedding``. Each vector is kept once in every
    table; a query looks at ``probes`` cells of each. On 64 random dimensions,
    which have no structure to use, this finds over nine in ten true
    neighbours. A query with fewer than ``k`` finds is compared with all vectors
    instead. Vectors that are null, zero or not finite, or have no id, take no part; shorter
    ones end in zeros. A vector isn't its own neighbour, nor are rows that
    repeat its id. Ties go to the smaller id. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", is_query.alias("asked"), F.col("embedding").cast("array<double>").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    shape = rows.agg(F.max(F.size("vector")).alias("width"), F.avg(square).alias("square")).first()
    width, scale = shape["width"] or 1, (shape["square"] or 1.0) ** -0.5

    def hashed(count: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = np.arange(tables)[:, None] << 20
            for batch in batches:
                for few in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                    matrix = np.zeros((few.num_rows, width))
                    for i, vector in enumerate(few["vector"].to_pylist()):
                        matrix[i, :len(vector)] = vector
                    found = (axes(matrix, scale, tables, count, seed) + cells).reshape(few.num_rows, -1)
                    yield pa.RecordBatch.from_arrays([few["vec_id"], few["vector"], pa.array(list(found), pa.list_(pa.int32()))],
                                                     ["vec_id", "vector", "cells"])

        return assign

    def in_cells(these: DataFrame, count: int) -> DataFrame:
        return (these.select("vec_id", "vector").mapInArrow(hashed(count), "vec_id long, vector array<double>, cells array<int>")
                .select("vec_id", "vector", F.explode("cells").alias("cell")))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    queries = rows.where("asked")
    found = stored(ranked(_nearest_in_cells(in_cells(rows, 1), in_cells(queries, probes), width, k)), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti").select("vec_id", "vector", F.lit(0).alias("cell"))
    if short.isEmpty():
        return found
    everywhere = _nearest_in_cells(rows.select("vec_id", "vector", F.lit(0).alias("cell")), short, width, k)
    return found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(ranked(everywhere))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest(load_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
