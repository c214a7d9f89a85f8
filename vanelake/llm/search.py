"""Exact top-k inner product search with block-max pruning.

Follows Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(SIGIR 2024), treating each vector component as a term. Components may be negative, so each block
stores the per-term minimum as well as the maximum.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vanelake.llm.skew import group_by_bucket
from vanelake.shipping import ship_package

_INT64_INFO = np.iinfo(np.int64)

# Each round multiplies the cumulative number of blocks considered per query by this factor.
_ROUND_GROWTH_FACTOR = 4

# Splits more imbalanced than this fall back to a median split, which bounds the recursion depth.
_MAX_SPLIT_IMBALANCE = 16
_SPLIT_STEPS = 4


class BlockIndex:
    """An index of integer vectors clustered into blocks, each with per-term minima and maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        blocks = list(_bisect_into_blocks(vectors, np.arange(len(ids)), block_size))
        self._ids = [ids[block] for block in blocks]
        self._forward = [vectors[block] for block in blocks]
        self._extremes = np.array(
            [[*v.max(axis=0), *v.min(axis=0)] for v in self._forward]
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` as (query indices, ids, scores), excluding its own id.

        Each query visits blocks in descending order of upper bound, until a bound falls below its
        k-th best score. Queries advance in rounds, so all that visit a block in the same round share
        one matrix multiplication.
        """
        query_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        upper_bounds = _inner_products(self._extremes, query_parts)
        block_ranks = np.argsort(np.argsort(~upper_bounds, axis=0), axis=0)
        found = np.zeros((len(queries), k), bool)
        scores = np.full(found.shape, _INT64_INFO.min)
        ids = np.zeros(found.shape, np.int64)
        rank_start, rank_end = 0, 1
        while rank_start < len(upper_bounds):
            for block, block_vectors in enumerate(self._forward):
                active = (block_ranks[block] >= rank_start) & (
                    block_ranks[block] < rank_end
                )
                active = np.flatnonzero(active & (upper_bounds[block] >= scores[:, -1]))
                if not len(active):
                    continue
                self.blocks_scored += len(active)
                products = _inner_products(queries[active], block_vectors)
                can_improve = products.max(axis=1) >= scores[active, -1]
                active = active[can_improve]
                products = products[can_improve]
                candidate_ids = np.broadcast_to(self._ids[block], products.shape)
                not_self = candidate_ids != query_ids[active, None]
                found[active], scores[active], ids[active] = _select_top_k(
                    np.hstack([found[active], not_self]),
                    np.hstack(
                        [scores[active], np.where(not_self, products, _INT64_INFO.min)]
                    ),
                    np.hstack([ids[active], candidate_ids]),
                    k,
                )
            rank_start = rank_end
            rank_end = rank_end * _ROUND_GROWTH_FACTOR
        return np.nonzero(found)[0], ids[found], scores[found]


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null, infinite or NaN."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_size: int = 64,
    shard_size: int = 16_384,
    group_size: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Each shard of about ``shard_size``
    vectors is cogrouped with each group of about ``group_size`` queries, so neither input has to
    fit in memory.

    Candidates with the query's own id are excluded, ties are broken by the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or component
    are dropped. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Duplicate queries are deduplicated, while duplicate candidates each get their own rank. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(vectors.sparkSession)
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    n_groups = max(1, math.ceil(queries.count() / group_size))

    def search(candidates: pa.Table, query_group: pa.Table) -> pa.Table:
        return _search_tile(candidates, query_group, k, block_size)

    def group_by_tile(
        df: DataFrame, split_col: str, n_splits: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        replicated = _deduplicate_vectors(df).withColumns(
            {
                split_col: F.pmod("identity", F.lit(n_splits)),
                replica_col: F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
            }
        )
        tile_id = (F.col("shard") * n_groups + F.col("group")).cast("int")
        bucketed = replicated.withColumn("bucket", tile_id).drop("shard", "group")
        return group_by_bucket(bucketed, n_shards * n_groups)

    top_k_per_tile = (
        group_by_tile(vectors, "shard", n_shards, "group", n_groups)
        .cogroup(group_by_tile(queries, "group", n_groups, "shard", n_shards))
        .applyInArrow(
            search, "query_id BIGINT, identity BIGINT, vec_id BIGINT, score BIGINT"
        )
    )
    rank_window = Window.partitionBy("query_id", "identity").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = top_k_per_tile.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and collapse duplicates into a ``copies`` count so they can't skew a tile."""
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return (
        typed.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("identity", F.xxhash64("vec_id", "vector"))
    )


def _search_tile(
    candidates: pa.Table, queries: pa.Table, k: int, block_size: int
) -> pa.Table:
    query_idx = ids = scores = np.zeros(0, np.int64)
    if candidates.num_rows and queries.num_rows:
        lengths = (
            pc.list_value_length(table["vector"]) for table in (candidates, queries)
        )
        n_dims = max(1, *(pc.max(length).as_py() for length in lengths))
        # At most k copies of a row can appear in the top k.
        copies = np.minimum(candidates["copies"].to_numpy(), k)
        index = BlockIndex(
            candidates["vec_id"].to_numpy().repeat(copies),
            _to_matrix(candidates["vector"], n_dims).repeat(copies, axis=0),
            block_size,
        )
        query_ids = queries["vec_id"].to_numpy()
        query_idx, ids, scores = index.search(
            query_ids, _to_matrix(queries["vector"], n_dims), k
        )
    query_id = queries["vec_id"].take(query_idx)
    identity = queries["identity"].take(query_idx)
    return pa.table(
        {"query_id": query_id, "identity": identity, "vec_id": ids, "score": scores}
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    mask = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _bisect_into_blocks(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Split rows into blocks by bisecting k-means, since similar vectors give tighter bounds."""
    if len(indices) <= block_size:
        yield indices
        return
    centred = vectors[indices] - vectors[indices].mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    threshold = 0.0
    for _ in range(_SPLIT_STEPS):
        mask = centred @ direction > threshold
        if min(mask.sum(), (~mask).sum()) <= len(indices) // _MAX_SPLIT_IMBALANCE:
            mask = np.argsort(np.argsort(centred @ direction)) < len(indices) // 2
            break
        mean_a = centred[mask].mean(axis=0)
        mean_b = centred[~mask].mean(axis=0)
        direction = mean_a - mean_b
        threshold = (mean_a @ mean_a - mean_b @ mean_b) / 2
    yield from _bisect_into_blocks(vectors, indices[mask], block_size)
    yield from _bisect_into_blocks(vectors, indices[~mask], block_size)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using floating point when no rounding can occur."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype("i8")
    )


def _select_top_k(
    found: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((ids, ~scores, ~found))[:, :k]
    return [
        np.take_along_axis(values, order, axis=1) for values in (found, scores, ids)
    ]
