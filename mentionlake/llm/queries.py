"""Predefined queries that run the corpus operators on the `documents`, `labels` and `embeddings` tables.

Each query takes `(spark, data_dir)` and scans its input in full. Large operator outputs are reported as
digests. Tokenizer files are loaded from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from mentionlake.llm import bpe
from mentionlake.llm.exact_dedup import find_exact_duplicates
from mentionlake.llm.jaccard_join import jaccard_components
from mentionlake.llm.language import fit_language_model, identify_language
from mentionlake.llm.line_dedup import remove_repeated_lines
from mentionlake.llm.neighbours import nearest_neighbours
from mentionlake.llm.packing import pack_harmonic, unpack_pieces
from mentionlake.llm.records import RecordSet
from mentionlake.llm.secret_scan import PATTERNS, scan_secrets
from mentionlake.llm.tokens import read_tokenizer, token_count, token_encoder
from mentionlake.llm.toxicity import fit_toxicity_model, score_toxicity
from mentionlake.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to the given holdout fold. False if `doc_id` is null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and all detected spans.

    Pattern spans cover the full match, so an assignment's span starts at the keyword.
    """
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that occur earlier in the corpus from each document's text."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        short_repeats=True,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its ids and decoded text, using the word tokenizer."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), read_tokenizer(WORD_TOKENIZER)
    ).select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels, holding out a quarter of the documents, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, output="score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as records to scratch space, read them back, and return token offsets and checksums."""
    encode = token_encoder(read_tokenizer(BYTE_TOKENIZER), BYTE_END_ID)
    records = RecordSet(spark, scratch_path(spark, "records"))
    records.write(
        read_table(spark, data_dir, "documents"), content="text", encode=encode
    )
    return records.read().select(
        col("key").alias("doc_id"),
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count language switches, with a third held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    return identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "greatest(size(language.spans) - 1, 0) AS n_switches",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Encode documents with the word tokenizer, append an EOS token to each, and pack into training sequences."""
    encode = token_encoder(read_tokenizer(WORD_TOKENIZER), WORD_END_ID)
    return pack_harmonic(docs, SEQUENCE_TOKENS, content="text", encode=encode)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    return unpack_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case. The largest id in a group is marked as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


# DuckDB equivalents of the queries that can be expressed in SQL.

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
