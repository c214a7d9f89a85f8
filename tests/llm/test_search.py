import math
import random
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset, run_sql, add_conflicting_columns
from vanelake.llm import skew
from vanelake.llm.queries import nearest_embeddings
from vanelake.llm.search import BlockIndex, quantize_embedding, top_k_search


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>")


def brute_force_search(rows, queries, k):
    def filter_valid_vectors(rows):
        return [
            (i, tuple(v))
            for i, v in rows
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in set(filter_valid_vectors(queries)):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid_vectors(rows)
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("max_tasks", [2, 100])
def test_tiled_search_with_pruning_matches_brute_force(spark, monkeypatch, max_tasks):
    monkeypatch.setattr(skew, "_MAX_TASKS", max_tasks)
    rng = random.Random(9)
    rows = [(i - 50, [rng.randint(-2, 2) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, [2, 2, 2, 2]) for i in range(200)] + [
        (-60, [-2, -2, -2, -2])
    ] * 9
    edge_cases = [
        (2000, None),
        (2001, [1, None]),
        (2002, []),
        (2003, [9]),
        (None, [9, 9]),
        (0, [0] * 6),
    ]
    edge_cases += [
        (2004, [2**31 - 1, 1]),
        (2005, [2**31 - 1, 2]),
        (2006, [2**31 - 1, 3]),
    ]
    queries = rows[::20] + rows[-2:] + edge_cases
    result_df = top_k_search(
        add_conflicting_columns(
            create_vectors_df(spark, rows + edge_cases), "score", "tile", "bucket"
        ),
        create_vectors_df(spark, queries),
        block_size=8,
        shard_size=150,
        group_size=16,
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_search(rows + edge_cases, queries, 5)
    )


def test_handles_few_or_no_candidates(spark):
    two_row_df = create_vectors_df(spark, [(1, [1]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    assert to_multiset(top_k_search(two_row_df, two_row_df).collect()) == to_multiset(
        [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert (
        top_k_search(empty_df, two_row_df).collect()
        == top_k_search(two_row_df, empty_df).collect()
        == []
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(10)
    centroids = 200 * np.eye(16, dtype=int)
    vectors = centroids[rng.integers(16, size=4096)] + rng.integers(9, size=(4096, 16))
    index = BlockIndex(np.arange(4096), vectors, block_size=32)
    _, _, scores = index.search(np.full(50, -1), vectors[:50], 5)
    assert (scores.reshape(50, 5) == np.sort(vectors[:50] @ vectors.T)[:, :-6:-1]).all()
    assert index.blocks_scored < 0.25 * 50 * 128


def test_only_finite_embeddings_are_quantized(spark):
    rows = [([0.5, -0.001],), (None,), ([None],), ([math.nan],), ([1.0, -math.inf],)]
    actual = (
        spark.createDataFrame(rows, "x ARRAY<FLOAT>")
        .select(quantize_embedding(F.col("x")))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]


def test_sample_nearest_embeddings_match_reference_sql(spark, sample_data):
    expected = run_sql(
        files("vanelake.llm") / "nearest_embeddings.sql", sample_data, "embeddings"
    )
    assert to_multiset(nearest_embeddings(spark, sample_data).collect()) == expected
