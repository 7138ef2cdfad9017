"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Intermediate results are materialized, so losing an
executor never triggers recomputation of an earlier stage.

All stages process texts of any length without truncation and return empty output for empty input. The first four
keep `n_chars` in sync with the text and pass all other columns through unchanged, regardless of name or nulls.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mentionlake.llm.jaccard_join import drop_near_duplicates
from mentionlake.llm.language import fit_language_model, filter_by_language
from mentionlake.llm.line_dedup import drop_repeated_lines
from mentionlake.llm.packing import unpack_pieces
from mentionlake.llm.queries import pack_documents, read_table
from mentionlake.llm.secret_scan import redact_secrets
from mentionlake.scratch import materialize_result, scratch_scope
from mentionlake.session import build_session


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for half of the words.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from training but still filtered; if no
    row is labeled, all texts with a letter are kept. Filtering is per row, so duplicates get the same outcome.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, and drop documents that become empty as a result.

    Documents are ordered by id, nulls last. Null and empty texts pass through unchanged. Rows with the same
    id and text count as one document and are not deduplicated against each other.
    """
    return _update_char_count(drop_repeated_lines(docs, short_repeats=True))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles).

    Rows with a null id, a null text or no words never match and are kept. Among rows that share an id,
    including exact duplicates, only the one with the minimum text value can be kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. All rows are kept, including duplicates, and null or empty texts are unchanged."""
    return _update_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text yields only the EOS token. All rows are packed, even those with null or duplicate ids.
    """
    return unpack_pieces(pack_documents(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
