"""The sentiment lexicon: `token`, `kind` (word, booster, dampener, negation, idiom or mark) and `valence`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mentionlake.schemas import LEXICON
from mentionlake.sources.landed import scan_table

_TEXT_SUFFIXES = (".tsv", ".txt")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet lexicon, or a tab-separated one if the path ends in `.tsv` or `.txt`.

    Each line is either `token, kind, valence` or, as in the published word list, `token, valence`
    followed by extra columns. Other lines, such as a header, are skipped. Lines are deduplicated
    by token, keeping the entry with the largest absolute valence.
    """
    if not path.endswith(_TEXT_SUFFIXES):
        return scan_table(spark, path, LEXICON)
    lines = spark.read.csv(
        path, "token string, second string, third string", sep="\t", quote=""
    )
    has_kind = "second IN ('word', 'booster', 'dampener', 'negation', 'idiom', 'mark')"
    entries = lines.selectExpr(
        "lower(token) AS token",
        f"IF({has_kind}, second, 'word') AS kind",
        f"try_cast(IF({has_kind}, coalesce(third, '0'), second) AS DOUBLE) AS valence",
    ).dropna()
    strongest_entry = expr("max(struct(abs(valence), kind, valence)) AS entry")
    return (
        entries.groupBy("token")
        .agg(strongest_entry)
        .select("token", "entry.kind", "entry.valence")
    )
