"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its nearest buckets. Spark cogroups
each bucket's vectors and queries into tiles of bounded size, where candidates are ranked by exact score.
The bucket count grows with the dataset. The probe count is calibrated as the minimum that reaches the
target recall on a sample of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    row_number,
    xxhash64,
)

from mentionlake.llm.arrays import lengths_to_offsets, parent_indices
from mentionlake.llm.cross_polytope import CrossPolytopeHash
from mentionlake.operators.skew import lookup_join
from mentionlake.scratch import materialize, materialize_and_measure

# Approximate maximum number of vectors on each side of a tile. Does not affect results.
TILE_VECTORS = 2048

_PROBES_PER_CALL = 1 << 13
_ROUNDING_TOLERANCE = 1e-12
_SCORED_SCHEMA = "query_id bigint, id bigint, score double"


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one `id, vector` row per non-null id, keeping only finite, non-zero vectors."""
    element_type = (
        "float" if df.select(vector_column).dtypes[0][1] == "array<float>" else "double"
    )
    typed_df = df.select(
        col(id_column).cast("bigint"), col(vector_column).cast(f"array<{element_type}>")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.toDF("id", "vector").filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `dimension`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if np.all(lengths == dimension):
        return values.reshape(-1, dimension).astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    matrix = np.zeros((len(vectors), max(dimension, lengths.max())))
    matrix[
        parent_indices(offsets),
        np.arange(len(values)) - np.repeat(offsets[:-1], lengths),
    ] = values
    return matrix[:, :dimension]


def _rerank(
    dimension: int, k: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return each query's top `k` candidates, including ties and excluding self-matches.

    Matrix multiplication rounding depends on operand shape, so it is only used for shortlisting. Scores are
    then recomputed pairwise, so a pair scores the same in every bucket and identical vectors score equally.
    """
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"], dimension) for table in (queries, candidates)
    )
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    pair_mask = query_ids[:, None] != candidate_ids
    if len(candidate_ids) > k:
        approx_scores = np.where(pair_mask, query_matrix @ candidate_matrix.T, -np.inf)
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(candidate_matrix).max()
        )
        pair_mask &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_idx, candidate_idx = np.nonzero(pair_mask)
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(query_matrix.T, candidate_matrix.T):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Add `rank` and keep the top `k` candidates per query, deduplicating repeated pairs."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        scored.withColumn("rank", dense_rank().over(rank_window))
        .filter(f"rank <= {k}")
        .distinct()
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    vectors: DataFrame
    dimension: int
    hashing: CrossPolytopeHash
    k: int

    def _in_buckets(self, df: DataFrame, probes: int) -> DataFrame:
        """Return `bucket, id, vector` rows. Materializing before the explode stores each vector only once."""
        hashing = self.hashing
        dimension = self.dimension
        chunk_size = max(_PROBES_PER_CALL // probes, 1)

        @arrow_udf("array<bigint>")
        def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    keys = hashing.probe(
                        _to_matrix(batch[start : start + chunk_size], dimension), probes
                    )
                    yield pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, keys[0].size, "i4"), keys.ravel()
                    )

        hashed = materialize(
            df.select("id", "vector", assign_buckets("vector").alias("buckets"))
        )
        return hashed.select(explode("buckets").alias("bucket"), "id", "vector")

    def probes_for(self, queries: DataFrame, recall: float, sample_size: int) -> int:
        """Return the number of probes per table needed to reach `recall` on a sample of queries."""
        sample = queries.orderBy(xxhash64("id")).limit(sample_size).toArrow()
        rerank = partial(_rerank, self.dimension, self.k, sample)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from rerank(pa.table(batch)).to_batches()

        ground_truth = _select_top_k(
            self.vectors.mapInArrow(score_batches, _SCORED_SCHEMA), self.k
        )
        neighbours = self.vectors.join(broadcast(ground_truth), "id").toArrow()
        if not len(neighbours):
            return 1
        neighbour_buckets = self.hashing.probe(
            _to_matrix(neighbours["vector"], self.dimension)
        )[:, :, 0]
        query_ids = neighbours["query_id"].to_numpy()
        query_matrix = _to_matrix(sample["vector"], self.dimension)
        probes = 1
        while True:
            probes = min(4 * probes, self.hashing.buckets)
            probes_to_hit = np.full(len(neighbours), np.inf)
            for query_id, probed_buckets in zip(
                sample["id"].to_numpy(), self.hashing.probe(query_matrix, probes)
            ):
                hits = (
                    neighbour_buckets[query_ids == query_id][:, :, None]
                    == probed_buckets
                ).any(axis=1)
                probes_to_hit[query_ids == query_id] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
            required_probes = np.quantile(probes_to_hit, recall, method="higher")
            if required_probes <= probes:
                return int(required_probes)

    def _scored(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Rerank within each bucket, splitting buckets with many vectors or queries into a grid of tiles."""
        bucket_rows = candidates.selectExpr("bucket", "true AS is_stored").union(
            queries.selectExpr("bucket", "false")
        )
        split_counts = bucket_rows.groupBy("bucket").agg(
            expr(f"ceil(count_if(is_stored) / {TILE_VECTORS}) AS stored_parts"),
            expr(f"ceil(count_if(NOT is_stored) / {TILE_VECTORS}) AS asking_parts"),
        )
        split_counts = materialize(
            split_counts.filter("greatest(stored_parts, asking_parts) > 1")
        )

        def group_by_tile(df: DataFrame, side: str, other_side: str):
            return (
                lookup_join(df, split_counts, ["bucket"], "left", salt_by=["id"])
                .selectExpr(
                    "bucket",
                    f"pmod(hash(id), greatest({side}_parts, 1)) AS {side}_part",
                    f"explode(sequence(0L, greatest({other_side}_parts, 1) - 1)) AS {other_side}_part",
                    "id",
                    "vector",
                )
                .groupBy("bucket", "stored_part", "asking_part")
            )

        rerank = partial(_rerank, self.dimension, self.k)
        tiles = group_by_tile(queries, "asking", "stored").cogroup(
            group_by_tile(candidates, "stored", "asking")
        )
        return tiles.applyInArrow(
            lambda queries, candidates: rerank(queries, candidates), _SCORED_SCHEMA
        )

    def run(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's top candidates, retrying with more probes when fewer than `k` are found."""
        candidates = self._in_buckets(self.vectors, 1)
        results = None
        while True:
            top_k = _select_top_k(
                self._scored(candidates, self._in_buckets(queries, probes)), self.k
            )
            if results is not None:
                completed_results = results.join(
                    queries.selectExpr("id AS query_id"), "query_id", "left_anti"
                )
                top_k = top_k.unionByName(completed_results)
            results = materialize(top_k)
            completed_ids = results.filter(f"rank = {self.k}").selectExpr(
                "query_id AS id"
            )
            queries, num_pending = materialize_and_measure(
                queries.join(completed_ids, "id", "left_anti"), F.count("*")
            )
            if not num_pending or probes == self.hashing.buckets:
                return results
            probes = min(8 * probes, self.hashing.buckets)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 12,
    bucket_size: int = 512,
    sample_size: int = 128,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, as `query_id, rank`, id, `score`.

    Both inputs need an integer id and a vector. A query never matches its own id, and it matches all other rows
    if there are at most `k`. Ties go to the smaller id. Scores are exact, in double precision. The probe count
    is calibrated to reach `recall` on `sample_size` queries, measured against a brute-force search of all rows.

    Rows are ignored if the id is null or the vector is null, all zeros, or has a null or non-finite component.
    Duplicate ids keep the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    # Only the first k + 1 copies of a vector can appear in a result. Each task drops the rest before the shuffle.
    row_num = row_number().over(Window.partitionBy("vector").orderBy("id"))
    eligible = (
        _select_valid_vectors(rows, id_column, vector)
        .withColumn("copy", row_num)
        .filter(f"copy <= {k + 1}")
        .drop("copy")
    )
    vectors, (count, dimension) = materialize_and_measure(
        eligible, expr("(count(*), max(size(vector)))")
    )
    queries = materialize(_select_valid_vectors(queries, id_column, vector))
    dimension = dimension or 1

    bits_per_polytope = (dimension - 1).bit_length() + 1
    hashing = CrossPolytopeHash(
        dimension,
        tables,
        max(bits_per_polytope, (count // bucket_size).bit_length()),
        seed,
    )
    search = _NeighbourSearch(vectors, dimension, hashing, k)
    results = search.run(queries, search.probes_for(queries, recall, sample_size))
    return results.select("query_id", "rank", col("id").alias(id_column), "score")
