"""Corpus-wide deduplication of runs of lines using winnowing.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
A window is a minimal run of lines that meets the length threshold, and its fingerprint is its minimum line
hash. Every qualifying duplicate contains a full window, so both copies select the same fingerprint.

Each fingerprint is joined only to its first occurrence, and the match is extended in both directions over
neighbouring lines. A common line may first occur in a different context, so windows that the match does
not cover are joined again, to the first occurrence of the whole window. This ensures no duplicate is missed.

Duplicates below the threshold contain no window. To detect them too, each line that is too short to form a
window is counted by hash and joined to its first occurrence in the same way.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    inline,
    inline_outer,
    struct,
    when,
    xxhash64,
    zip_with,
)

from mentionlake.llm.columns import map_slices, sanitize_text
from mentionlake.operators.bloom import flag_possible_matches
from mentionlake.operators.skew import find_hot_keys_from_counts, salted_join
from mentionlake.scratch import materialize, materialize_result

# `before` and `after` hold the hashes of the neighbouring lines, nearest first. For each window that selected
# the line, `windows` records how many lines it extends backward (`back`) and forward (`ahead`).
_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: bigint, line: int, before: array<bigint>, after: array<bigint>,
    windows: array<struct<back: int, ahead: int>>
>>"""


def _find_minimal_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> set[tuple[int, int]]:
    """Return the inclusive line ranges of the shortest qualifying runs that start or end at each line."""
    windows = set()
    for anchor_idx in range(len(word_counts)):
        forward = range(anchor_idx, min(anchor_idx + min_lines, len(word_counts)))
        backward = range(anchor_idx, max(anchor_idx - min_lines, -1), -1)
        for direction in (forward, backward):
            total_words = 0
            for length, line_idx in enumerate(direction, 1):
                total_words += word_counts[line_idx]
                if length == min_lines or total_words >= min_words:
                    windows.add((min(anchor_idx, line_idx), max(anchor_idx, line_idx)))
                    break
    return windows


def winnow(
    text: bytes, min_lines: int, min_words: int, short_repeats: bool = False
) -> list[tuple]:
    """Compute the fingerprints of a text. Line indices exclude blank lines.

    With `short_repeats`, each line with fewer than `min_words` words also gets a fingerprint with no neighbours.
    """
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    hashes = [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines]
    word_counts = [len(line.split(None, min_words)) for line in lines]
    windows_by_line = defaultdict(list)
    for first, last in sorted(_find_minimal_windows(word_counts, min_lines, min_words)):
        min_hash_idx = min(range(first, last + 1), key=hashes.__getitem__)
        windows_by_line[min_hash_idx].append(
            (min_hash_idx - first, last - min_hash_idx)
        )
    fingerprints = [
        (
            hashes[i],
            i,
            hashes[max(i - min_lines + 1, 0) : i][::-1],
            hashes[i + 1 : i + min_lines],
            windows,
        )
        for i, windows in windows_by_line.items()
    ]
    if short_repeats:
        # Invert the hash so that a single line is never mistaken for the first occurrence of a window.
        fingerprints += [
            (~hashes[i], i, [], [], [(0, 0)])
            for i, count in enumerate(word_counts)
            if count < min_words
        ]
    return fingerprints


def _document_key(id_column: str, text: str) -> Column:
    """Build the key that identifies and orders documents: id (nulls last), then text hash."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("version"),
    )


def _count_matching_neighbours(side: str) -> Column:
    """Count the consecutive neighbouring lines on one side that match those of the first occurrence."""
    match_flags = zip_with(
        side, f"first.{side}", lambda left, right: left.eqNullSafe(right)
    )
    return (array_position(array_append(match_flags, False), False) - 1).cast("int")


def _match_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Return each fingerprint's later occurrences, with `back` and `ahead` match lengths against the first."""
    first = F.min(struct("doc", "line", "before", "after")).alias("first")
    duplicates = materialize(
        occurrences.groupBy("fingerprint")
        .agg(F.count("*").alias("n"), first)
        .filter("n > 1")
    )
    hot_keys = find_hot_keys_from_counts(duplicates, ["fingerprint"], "n")
    return (
        salted_join(occurrences, duplicates, ["fingerprint"], hot=hot_keys)
        .filter("NOT (doc = first.doc AND line = first.line)")
        .withColumns(
            {
                "back": _count_matching_neighbours("before"),
                "ahead": _count_matching_neighbours("after"),
            }
        )
        .drop("first", "n")
    )


def _find_repeated_runs(
    docs: DataFrame,
    min_lines: int,
    min_words: int,
    id_column: str,
    text: str,
    short_repeats: bool,
) -> DataFrame:
    """Return the `runs` to remove from each `doc` with duplicates, as `first, last` ranges that may overlap."""

    def winnow_batch(texts: pa.Array) -> list:
        return [
            winnow(doc_text, min_lines, min_words, short_repeats)
            for doc_text in texts.to_pylist()
        ]

    fingerprints = map_slices(
        sanitize_text(text).cast("binary"), winnow_batch, _FINGERPRINTS_SCHEMA
    )
    occurrences = docs.select(
        _document_key(id_column, text).alias("doc"), inline_outer(fingerprints)
    )
    matches = materialize(
        _match_first_occurrence(
            materialize(occurrences.filter("fingerprint IS NOT NULL"))
        )
    )

    def is_covered(window: Column) -> Column:
        return (window["back"] <= col("back")) & (window["ahead"] <= col("ahead"))

    window_hash = "xxhash64(fingerprint, w.back, slice(before, 1, w.back), slice(after, 1, w.ahead))"
    uncovered = (
        matches.withColumn("w", explode("windows"))
        .filter(~is_covered(col("w")))
        .selectExpr("doc", "line", "before", "after", f"{window_hash} AS fingerprint")
    )
    run_exprs = ["doc", "struct(line - back AS first, line + ahead AS last) AS run"]
    confirmed = matches.filter(exists("windows", is_covered))
    runs = confirmed.selectExpr(*run_exprs).union(
        _match_first_occurrence(uncovered).selectExpr(*run_exprs)
    )
    return runs.groupBy("doc").agg(collect_set("run").alias("runs"))


def _remove_runs(
    text: bytes | None, runs: list[dict] | None
) -> tuple[bytes | None, int]:
    if not runs:
        return None, 0
    lines = text.split(b"\n")
    is_nonblank = np.array([bool(line.strip()) for line in lines])
    is_duplicate = np.zeros(is_nonblank.sum(), bool)
    for run in runs:
        is_duplicate[run["first"] : run["last"] + 1] = True
    # Blank lines are dropped with the preceding non-blank line; leading blanks with the first non-blank line.
    drop_mask = is_duplicate[np.maximum(np.cumsum(is_nonblank) - 1, 0)]
    return b"\n".join(line for line, drop in zip(lines, drop_mask) if not drop), int(
        is_duplicate.sum()
    )


def _remove_runs_batched(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct([("text", pa.string()), ("lines", pa.int64())])
    for texts, runs in batches:
        yield pa.array(
            list(map(_remove_runs, texts.to_pylist(), runs.to_pylist())), result_type
        )


def _deduplicate_lines(
    docs: DataFrame,
    min_lines: int,
    min_words: int,
    id_column: str,
    text: str,
    short_repeats: bool,
) -> DataFrame:
    """Return each `row` as a struct with its deduplicated text, plus the number of `lines` removed."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    find_runs = partial(
        _find_repeated_runs, docs, min_lines, min_words, id_column, text, short_repeats
    )
    runs = materialize_result(docs.sparkSession, find_runs)

    keyed_docs = docs.select(
        _document_key(id_column, text).alias("doc"), struct("*").alias("row")
    )
    # Use a Bloom filter to avoid shuffling the text of documents with no duplicates.
    keyed_docs = flag_possible_matches(keyed_docs, runs, "doc")
    original_text = col("row")[text]
    affected_text = when(
        col("runs").isNotNull(), sanitize_text(original_text).cast("binary")
    )
    return (
        keyed_docs.filter("possible")
        .join(runs.hint("merge"), "doc", "left")
        .withColumn(
            "new",
            arrow_udf(_remove_runs_batched, "text string, lines bigint")(
                affected_text, "runs"
            ),
        )
        .select(
            col("row")
            .withField(text, coalesce("new.text", original_text))
            .alias("row"),
            "new.lines",
        )
        .union(keyed_docs.filter("NOT possible").selectExpr("row", "0L"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "lines_removed",
    short_repeats: bool = False,
) -> DataFrame:
    """Remove duplicate runs of lines, keeping all rows and adding the removed line count as `output`.

    A run qualifies if it has at least `min_lines` lines or `min_words` words. It is a duplicate if it appears
    in a document with a smaller id or earlier in the same document, so each line's first occurrence is kept.
    Lines are compared by 64-bit hash after stripping ASCII whitespace; blank lines are ignored.
    With `short_repeats`, shorter runs are also removed, leaving only the first occurrence of each line.

    Null texts and texts with no duplicates are unchanged, and fully duplicated texts become empty.
    Rows with the same id and text are treated as one document and get the same result. Other rows that share
    an id are ordered by text hash, and null ids sort last.
    """
    deduplicated = _deduplicate_lines(
        docs, min_lines, min_words, id_column, text, short_repeats
    )
    return deduplicated.select(
        col("row").withField(output, col("lines")).alias("row")
    ).select("row.*")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text: str = "text",
    short_repeats: bool = False,
) -> DataFrame:
    """Like `remove_repeated_lines`, but omit the count column and drop rows emptied by deduplication."""
    deduplicated = _deduplicate_lines(
        docs, min_lines, min_words, id_column, text, short_repeats
    )
    should_keep = (col("lines") == 0) | (col("row")[text] != "")
    # A filter would be pushed down below the projection, evaluating the UDF twice for each text.
    return deduplicated.select(inline(when(should_keep, array("row"))))
