"""Exact Jaccard self-join on word shingles using signature trees, producing connected components or link counts.

1. Identical shingle sets are deduplicated.
2. A tree over the whole corpus would have every bit set, so the corpus is split into blocks: sets of
   similar size that share a prefix token. Every similar pair shares a block.
3. Blocks are split into tiles of bounded size. A task builds signature trees over a tile and traverses them
   against each other, pruning node pairs by an upper bound on their overlap.
4. The remaining candidate pairs are verified against their exact shingles.

The members of a large block are first compared only with a pivot, its most typical member. This links most
of a large near-duplicate group in linear time, and the full traversal then skips pairs in the same component.
Counting links cannot skip pairs, so its cost is quadratic in the size of such a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    first,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from mentionlake.llm.columns import (
    map_slices,
    broadcast_function,
    use_small_batches,
    sanitize_text,
)
from mentionlake.llm.shingles import (
    COUNT_BUCKETS,
    SKETCH_SCHEMA,
    Sketcher,
    count_cells,
    exact_shingles,
)
from mentionlake.llm.signature_tree import build_tree, candidate_pairs, build_leaf
from mentionlake.operators.graph import connected_components
from mentionlake.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
    salted_join,
)
from mentionlake.scratch import materialize, materialize_and_measure, materialize_result

# Block size above which the pivot pass runs, and target number of sets per tile side. Neither affects results.
CROWD = 16
TILE_SETS = 128

_PAIRS_PER_BATCH = 100_000

# Within a tile, _LEFT sets are compared with _RIGHT sets, and _BOTH sets are compared with each other.
_LEFT, _BOTH, _RIGHT = -1, 0, 1


def _tile_candidate_pairs(
    rows: list[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    bitmap_width = min(len(row[-1]) for row in rows)
    trees = {
        side: build_tree([build_leaf(*row[2:], bitmap_width) for row in members])
        for side, members in groupby(rows, itemgetter(1))
    }
    for left, right in ((_LEFT, _RIGHT), (_BOTH, _BOTH)):
        if left in trees and right in trees:
            yield from candidate_pairs(trees[left], trees[right], threshold)


def _traverse_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    pairs = (
        pair
        for _, tile in groupby(rows, itemgetter(0))
        for pair in _tile_candidate_pairs(list(tile), threshold)
    )
    while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
        pair_ids = np.array(pair_batch, np.int64)
        yield pa.record_batch({"a": pair_ids.min(axis=1), "b": pair_ids.max(axis=1)})


def _join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to its own aggregate, salting the hot keys identified by the count column `n`."""
    summary = materialize(summary)
    return salted_join(
        df, summary, [key], how, find_hot_keys_from_counts(summary, [key], "n"), ["id"]
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of a Jaccard self-join over `texts`, a DataFrame of `id, text`."""

    texts: DataFrame
    width: int
    threshold: Fraction

    def _overlap_needed(self, total_size: str) -> str:
        """Return SQL for the minimum overlap of two similar sets whose sizes sum to `total_size`."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        return f"((({total_size}) * {numerator} + {denominator - 1}) DIV {denominator})"

    def _sketches(self) -> DataFrame:
        cells = self.texts.select("text").mapInArrow(
            partial(count_cells, self.width), "cell int, shingles bigint"
        )
        totals = (
            cells.groupBy("cell").agg(F.sum("shingles").alias("shingles")).toArrow()
        )
        counts = np.zeros(COUNT_BUCKETS)
        counts[totals["cell"].to_numpy()] = totals["shingles"].to_numpy()
        sketch = map_slices(
            col("text"),
            broadcast_function(Sketcher(self.width, self.threshold, counts)),
            SKETCH_SCHEMA,
        )
        return materialize(
            self.texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
        )

    def _blocks(self, sets: DataFrame) -> DataFrame:
        """Return `block, id, position` rows for blocks with at least two sets.

        Sizes are bucketed by powers of two, and a set is added to the size class of every smaller set it could
        match. `position` is the index of the block's token in the set. A pair only needs to be found under its
        first shared token, so earlier tokens cannot contribute to its overlap.
        """
        min_size = f"((size * {self.threshold.numerator} - 1) DIV {self.threshold.denominator} + 1)"
        min_overlap = self._overlap_needed(
            f"size + greatest({min_size}, shiftleft(1L, size_class - 1))"
        )
        postings = (
            sets.selectExpr(
                "*",
                f"explode(sequence(length(bin({min_size})), length(bin(size)))) AS size_class",
            )
            .selectExpr(
                "id",
                "size_class",
                f"posexplode(slice(prefix, 1, int(size - {min_overlap} + 1)))",
            )
            .selectExpr("xxhash64(col, size_class) AS token", "id", "pos AS position")
        )
        shared_tokens = (
            postings.groupBy("token").agg(expr("count(*) AS n")).filter("n > 1")
        )
        postings = materialize(
            _join_summary(postings, shared_tokens, "token", "left_semi")
        )
        # Near-duplicates share many tokens. Keying blocks by a hash of their members deduplicates identical blocks.
        block_keys = postings.groupBy("token").agg(
            expr("count(*) AS n"), expr("bit_xor(xxhash64(id)) AS block")
        )
        block_postings = _join_summary(postings, block_keys, "token")
        return block_postings.groupBy("block", "id").agg(
            F.min("position").alias("position")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs `a, b` whose exact Jaccard similarity meets the threshold."""
        pairs, pair_count = materialize_and_measure(pairs, count("*"))
        if not pair_count:
            return pairs
        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS id").distinct()
        texts = materialize(
            lookup_join(self.texts, candidate_ids, ["id"], "left_semi").distinct()
        )
        joined = pairs
        for key in ("b", "a"):
            joined = salted_join(
                joined,
                texts.toDF(key, f"text_{key}"),
                [key],
                hot=find_hot_keys(pairs, [key], pair_count),
            )
        width, threshold = self.width, self.threshold

        def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a = exact_shingles(text_a.as_py(), width)
            b = exact_shingles(text_b.as_py(), width)
            overlap = len(a & b)
            return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

        @arrow_udf("boolean")
        def is_similar_udf(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            return pa.array(map(is_similar, texts_a, texts_b), pa.bool_())

        matches = joined.filter(
            is_similar_udf(col("text_a").cast("binary"), col("text_b").cast("binary"))
        )
        return materialize(matches.select("a", "b"))

    def _links(self, tiles: DataFrame, sketches: DataFrame) -> DataFrame:
        """Find the similar pairs `a, b` in each tile, given rows of `tile, side, id, position, component`."""
        pairs = (
            tiles.join(sketches.select("id", "size", "bitmap").filter("size > 0"), "id")
            .selectExpr(
                "tile",
                "side",
                "id",
                "size",
                "size - position AS reach",
                "component",
                "bitmap",
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "side")
            .mapInArrow(partial(_traverse_tiles, self.threshold), "a bigint, b bigint")
        )
        return self._verified(pairs.distinct())

    @staticmethod
    def _pivot_tiles(members: DataFrame) -> DataFrame:
        """Build tiles that compare the members of each large block with its `pivot`."""
        non_pivots = (
            members.filter(f"n > {CROWD} AND id <> pivot")
            .groupBy("pivot", "id")
            .agg(F.min("position").alias("position"), F.max("n").alias("n"))
            .withColumn(
                "tile", expr(f"xxhash64(pivot, pmod(hash(id), ceil(n / {TILE_SETS})))")
            )
        )
        pivots = non_pivots.selectExpr(
            "tile", f"{_LEFT} AS side", "pivot AS id", "0 AS position"
        ).distinct()
        tiles = pivots.union(
            non_pivots.selectExpr("tile", f"{_RIGHT} AS side", "id", "position")
        )
        return tiles.withColumn("component", lit(None).cast("bigint"))

    @staticmethod
    def _remaining_tiles(members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a block, except pairs within its largest known `component`."""
        component_sizes = members.groupBy("block", "component").agg(
            count("*").alias("n")
        )
        blocks = component_sizes.groupBy("block").agg(
            expr("sum(n) AS n"),
            expr("max(struct(IF(component IS NULL, 0, n) AS n, component)) AS main"),
        )
        blocks = blocks.filter("n > greatest(main.n, 1)").selectExpr(
            "block",
            "n",
            "main.component AS main",
            f"ceil((n - main.n) / {TILE_SETS}) AS loose_chunks",
            f"ceil(main.n / {TILE_SETS}) AS main_chunks",
        )
        chunk = "IF(component = main, loose_chunks + pmod(hash(id), main_chunks), pmod(hash(id), loose_chunks))"
        num_paired_chunks = "loose_chunks + IF(component = main, 0, main_chunks)"
        return (
            _join_summary(members, blocks, "block")
            .selectExpr(
                "*",
                f"{chunk} AS chunk",
                f"explode(sequence(0L, {num_paired_chunks} - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(block, least(chunk, other), greatest(chunk, other)) AS tile",
                "int(sign(chunk - other)) AS side",
                "id",
                "position",
                "component",
            )
        )

    def _members(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the block members that pass the positional filter, and the signatures of the distinct sets."""
        signatures = materialize(sets.select("id", "size", "typicality", "bitmap"))
        members = materialize(self._blocks(sets).join(signatures.drop("bitmap"), "id"))
        blocks = members.groupBy("block").agg(
            expr("count(*) AS n"),
            expr("min(size) AS smallest"),
            expr("min_by(id, struct(-typicality, id)) AS pivot"),
        )
        positional_filter = (
            f"size - position >= {self._overlap_needed('size + smallest')}"
        )
        return (
            materialize(
                _join_summary(members, blocks, "block").filter(positional_filter)
            ),
            signatures,
        )

    def _connecting_links(self, sets: DataFrame) -> DataFrame:
        """Return edges `a, b` that give the distinct sets the same components as the full similarity graph."""
        members, signatures = self._members(sets)
        pivot_components = connected_components(
            self._links(self._pivot_tiles(members), signatures)
        )
        members = members.select("block", "id", "position").join(
            pivot_components.toDF("id", "component"), "id", "left"
        )
        links = self._links(self._remaining_tiles(materialize(members)), signatures)
        return links.union(pivot_components)

    def components(self) -> DataFrame:
        """Return `id, size, component` for each row."""
        sketches = self._sketches()
        eligible = sketches.filter("id IS NOT NULL AND size > 0")
        duplicate_groups = (
            eligible.groupBy("digest")
            .agg(expr("count(*) AS n"), expr("min(id) AS b"))
            .filter("n > 1")
        )
        duplicates = materialize(
            _join_summary(
                eligible.select("id", "digest"), duplicate_groups, "digest"
            ).filter("id <> b")
        )
        sets = lookup_join(
            eligible,
            duplicates.select("id", "digest"),
            ["id", "digest"],
            "left_anti",
            ["id"],
        )
        links = self._connecting_links(sets).union(duplicates.select("id", "b"))
        labelled = sketches.join(
            connected_components(links).toDF("id", "component"), "id", "left"
        )
        return labelled.selectExpr("id", "size", "coalesce(component, id) AS component")

    def link_counts(self) -> DataFrame:
        """Return `id, n_links` for each text that contains words. Each id must identify a single text."""
        sketches = self._sketches().filter("size > 0")
        first_aggs = (
            first(name).alias(name)
            for name in sketches.columns
            if name not in ("id", "digest")
        )
        sets = materialize(
            sketches.groupBy("digest").agg(
                expr("count(*) AS n"), expr("min(id) AS id"), *first_aggs
            )
        )
        members, signatures = self._members(sets)
        members = members.selectExpr(
            "block", "id", "position", "bigint(NULL) AS component"
        )
        links = self._links(self._remaining_tiles(members), signatures)
        directed_links = links.union(links.select("b", "a")).toDF("id", "other")
        weighted = lookup_join(
            directed_links, sets.selectExpr("id AS other", "n"), ["other"]
        ).select("id", "n")
        totals = (
            weighted.union(sets.selectExpr("id", "n - 1"))
            .groupBy("id")
            .agg(F.sum("n").alias("n_links"))
        )
        set_counts = sets.join(totals, "id").select("digest", "n", "n_links")
        return _join_summary(
            sketches.select("id", "digest").distinct(), set_counts, "digest"
        ).select("id", "n_links")


def _build_self_join(
    docs: DataFrame, width: int, threshold: float, id_expr: Column, text: str
) -> _JaccardJoin:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    use_small_batches(docs.sparkSession)
    texts = docs.select(id_expr.alias("id"), sanitize_text(text).alias("text"))
    return _JaccardJoin(texts, width, Fraction(threshold).limit_denominator(1_000_000))


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace and ASCII-lowercased. Its shingles are the distinct sequences of `width`
    consecutive words; a shorter text forms a single shingle. Two rows are linked if the Jaccard similarity of
    their shingle sets is at least `threshold`. Null texts and texts without words have no links.

    Rows with the same id are treated as one document with the links of all its texts. Rows with a null id
    have no links and a null component.
    """
    join = _build_self_join(docs, width, threshold, col(id_column).cast("bigint"), text)
    return materialize_result(docs.sparkSession, join.components).toDF(
        id_column, "n_shingles", "component_id"
    )


def jaccard_link_counts(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id and `n_links`, the exact number of other rows with similar text.

    Links are defined as in `jaccard_components`, so null texts and texts without words have none. Ids do not
    affect the counts: every row is counted, even if its id is null or duplicated.
    """
    text_hash = xxhash64(sanitize_text(text))
    counts = materialize_result(
        docs.sparkSession,
        _build_self_join(docs, width, threshold, text_hash, text).link_counts,
    )
    df = docs.select(col(id_column).alias("row"), text_hash.alias("id"))
    return (
        lookup_join(df, counts, ["id"], "left")
        .select("row", zeroifnull("n_links"))
        .toDF(id_column, "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first row by id, then text, in each of the `jaccard_components`, plus all rows with a null id."""
    components = jaccard_components(docs, width, threshold, id_column, text).toDF(
        "id", "size", "component"
    )
    id_stats = components.groupBy("id").agg(
        count("*").alias("n"), expr("bool_or(id = component) AS leads")
    )
    duplicate_ids = materialize(id_stats.filter("n > 1 OR NOT leads").drop("n"))
    df = docs.select(
        col(id_column).cast("bigint").alias("id"), struct("*").alias("row")
    )
    row_text = col("row")[text]
    flagged = lookup_join(df, duplicate_ids, ["id"], "left", salt_by=[row_text])
    deduplicated = (
        flagged.filter("leads")
        .groupBy("id")
        .agg(min_by("row", sanitize_text(row_text)).alias("row"))
    )
    return (
        flagged.filter("leads IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
