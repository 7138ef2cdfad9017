"""Match coin names and symbols in text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, posexplode_outer

from mentionlake.functions.text import extract_lowercase_terms, terms
from mentionlake.operators.skew import lookup_join


def _spellings(catalog: DataFrame) -> DataFrame:
    """Build a lookup table keyed by first term, with one row for each coin's name and one for its symbol."""
    names = catalog.select(
        "crypto_id", extract_lowercase_terms("name").alias("terms")
    ).selectExpr(
        "crypto_id AS named_id",
        "get(terms, 0) AS first_term",
        "size(terms) AS term_count",
        "array_join(terms, ' ') AS name",
    )
    symbols = catalog.selectExpr(
        "crypto_id AS named_id", "lower(symbol) AS first_term", "symbol"
    )
    return names.unionByName(symbols, allowMissingColumns=True).filter(
        "first_term IS NOT NULL"
    )


def find_coin_occurrences(
    df: DataFrame, keep_columns: Sequence[str], text: Column, catalog: DataFrame
) -> DataFrame:
    """Return one row per coin occurrence in `text`: `keep_columns`, `named_id`, `by_name`, `by_symbol`.

    Names match as a case-insensitive sequence of terms, symbols as a single case-sensitive term. Each
    term is looked up once in a join, so the cost does not grow with the catalog.
    """
    spellings = _spellings(catalog)
    max_term_count = spellings.agg(F.max("term_count")).first()[0] or 1
    tokens = (
        df.select(*keep_columns, terms(text).alias("_terms"))
        .select("*", posexplode_outer("_terms").alias("_pos", "_term"))
        .selectExpr(
            *keep_columns,
            "_term",
            f"slice(_terms, _pos + 1, {max_term_count}) AS _ahead",
        )
        .withColumn("first_term", lower("_term"))
    )
    candidates = lookup_join(tokens, spellings, ["first_term"])
    return candidates.selectExpr(
        *keep_columns,
        "named_id",
        "coalesce(lower(array_join(slice(_ahead, 1, term_count), ' ')) = name, false) AS by_name",
        "_term <=> symbol AS by_symbol",
    ).filter("by_name OR by_symbol")
