"""Tests for cross-polytope LSH, and for nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from mentionlake.llm.cross_polytope import CrossPolytopeHash, hadamard
from mentionlake.llm.neighbours import nearest_neighbours
from mentionlake.llm.queries import embedding_neighbours
from tests.compare import read_rows, sorted_tuples


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.selectExpr(
        "*",
        "'x' AS id",
        "map(1, 2) AS vector",
        "0 AS rank",
        "0 AS score",
        "0 AS bucket",
    )


def compute_recall(result, vectors: np.ndarray, query_ids, k: int) -> float:
    """Verify the ranking and scores of all results, then return recall@k."""
    neighbours, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted_tuples(result):
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id]) and vec_id != query_id
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
    for query_id in query_ids:
        assert len(neighbours[query_id]) == k and neighbours[query_id] == sorted(
            neighbours[query_id]
        )
        ranked_ids = [
            n
            for n in np.argsort(
                -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
            )
            if n != query_id
        ]
        hits += len(
            {vec_id for _, vec_id in neighbours[query_id]} & set(ranked_ids[:k])
        )
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(hadamard(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(1).normal(size=(20, 5))
    lsh = CrossPolytopeHash(5, tables=2, bits=10)
    buckets = lsh.probe(vectors, 1024)
    assert np.array_equal(buckets[:, :, :1], lsh.probe(vectors * 7))
    assert np.array_equal(buckets[:, :, :9], lsh.probe(vectors, 9))
    assert np.all(np.sort(buckets.reshape(20, -1)) == np.arange(2048))


def test_similar_vectors_collide_more_often():
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash(64, tables=8, bits=7)
    vectors, noise = rng.normal(size=(2, 300, 64))
    buckets = lsh.probe(vectors)
    assert (
        np.mean(buckets == lsh.probe(vectors + 0.3 * noise))
        > 0.4
        > 0.03
        > np.mean(buckets == lsh.probe(noise))
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (4, [0.5, 1.0]),
        (3, [0.5]),
        (3, [0.5]),
        (4, [0.25, 9.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 0.0])]
    )
    result = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"), tables=2)
    assert sorted_tuples(result) == [(1, 1, 3, 0.5), (1, 2, 4, 0.5), (1, 3, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    rows = sorted(
        read_rows(data_root / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    result = embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
