"""Searching a set of query vectors against all vectors, block by block.

Vectors are dealt into blocks of bounded size by a hash of their id. Each
vector is sent once, and each block's index is built once in one task; the
queries then stream past it. Only the best few answers of each query leave a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Takes query ids and vectors, ids ascending, and returns the found query ids, candidate ids and scores.
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str, allow_zero: bool) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0)
    sound &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return sound if allow_zero else sound & F.exists(vector, lambda x: x != 0)


def best_in_blocks(
    vectors: DataFrame, is_query: Column, prepare: Callable[[np.ndarray, np.ndarray], Search], score_type: str, k: int, block_rows: int
) -> DataFrame:
    """Each query's ``k`` best answers over all blocks: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has columns ``id`` and ``vector``, usable ones only, and
    ``prepare`` turns a block's ids and vectors into a search. Vectors meet
    queries of the same length. Higher scores rank first, ties go to the
    smaller id. Rows that repeat an id count once.
    """
    vectors = vectors.withColumn("dims", F.size("vector"))
    blocks = max(1, -(-vectors.count() // block_rows))
    # Candidates come first in their block, as the sort order of asked shows.
    candidates = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "dims", F.lit(0).alias("asked"), "id", "vector")
    queries = vectors.where(is_query).groupBy("id", "dims").agg(F.min("vector").alias("vector"))
    queries = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "dims", F.lit(1).alias("asked"), "id", "vector")
    rows = candidates.union(queries).repartitionById(blocks, F.col("block")).sortWithinPartitions("dims", "asked", "id")
    kinds = (pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, held, search = None, [], None
        for batch in batches:
            dims, asked = batch.column("dims").to_numpy(), batch.column("asked").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(2 * dims + asked)) + 1).tolist(), len(dims)]
            for begin, end in zip(bounds, bounds[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if dims[begin] != length:
                    length, held, search = dims[begin], [], None
                if not asked[begin]:
                    held.append(part)
                    continue
                if held:
                    search, held = prepare(*_arrays(pa.Table.from_batches(held))), []
                if search:
                    found = search(*_arrays(pa.Table.from_batches([part])))
                    yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

    found = rows.mapInArrow(answer, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and their vectors; of differing vectors under one id the smallest counts."""
    ids = rows.column("id").to_numpy()
    vectors = rows.column("vector").combine_chunks()
    vectors = (vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors).flatten().to_numpy(zero_copy_only=False)
    vectors = vectors.reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*vectors.T[::-1], ids])
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], vectors[order]
