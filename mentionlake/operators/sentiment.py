"""Rule-based sentiment scores between -1 and 1.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text" (ICWSM 2014). Texts are exploded into tokens and joined to the lexicon. For the
few tokens that carry sentiment, the three preceding tokens are also joined to the lexicon, and the
resulting weights are summed per text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, lower, when

from mentionlake.functions.text import has_mixed_case, is_all_caps, tokens
from mentionlake.operators.skew import lookup_join, ensure_size_stats

# Empirical word valence adjustments from the paper.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOSTER_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5

# The paper's punctuation adjustments to a text's total, and the constant that normalizes the total.
EXCLAMATION_GAIN, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALIZATION_ALPHA = 15

ROLES = ("valence", "boost", "negates")
_TEXT_FEATURE_COLUMNS = ("_gain", "_mixed_case", "_contrast")


@dataclass(frozen=True)
class RuleSet:
    """The configurable steps of sentiment scoring.

    `split` tokenizes a text, and `vocabulary` converts a lexicon to `token, valence, boost,
    negates`. `weight` is a SQL expression for a word's contribution to its text's score. It can
    reference the word's `pos`, the following tokens `next1` and `next2`, and `writtenN`, `shoutedN`,
    `valenceN`, `boostN` and `negatesN` for the word (N = 0) and the preceding tokens (N = 1 to 3).

    With `repeats_first`, a repeated word reuses the weight of its first occurrence. A total within
    `neutral_band` of zero scores 0.
    """

    split: Callable[[Column], Column]
    vocabulary: Callable[[DataFrame], DataFrame]
    weight: str
    repeats_first: bool = False
    neutral_band: float = 0.0


def lexicon_roles(lexicon: DataFrame) -> DataFrame:
    """Convert a lexicon from `token, kind, valence` to `token, valence, boost, negates`."""
    return lexicon.selectExpr(
        "token",
        "IF(kind = 'word', valence, NULL) AS valence",
        f"CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 END * {BOOSTER_INCREMENT}D AS boost",
        "kind = 'negation' AS negates",
    )


def _core_weight_sql() -> str:
    boosts = " + ".join(
        f"coalesce(boost{n}, 0) * {weight}D" for n, weight in BOOSTER_WEIGHTS.items()
    )
    is_negated = " OR ".join(f"negates{n}" for n in BOOSTER_WEIGHTS)
    adjusted_valence = f"valence0 + signum(valence0) * (IF(shouted0, {ALL_CAPS_INCREMENT}D, 0) + {boosts})"
    return f"({adjusted_valence}) * IF({is_negated}, {NEGATION_FACTOR}D, 1)"


# Covers capitalization, boosters and dampeners, negation, contrast and punctuation.
CORE_RULES = RuleSet(tokens, lexicon_roles, _core_weight_sql(), neutral_band=1e-9)


def _add_text_features(df: DataFrame, text: Column, rules: RuleSet) -> DataFrame:
    """Add `_tokens` and the text-level features used by the scoring rules."""
    punctuation_counts = {
        name: expr(f"octet_length(_text) - octet_length(replace(_text, '{mark}'))")
        for name, mark in (("_exclamations", "!"), ("_questions", "?"))
    }
    punctuation_gain = (
        f"{EXCLAMATION_GAIN}D * least(_exclamations, {MOST_EXCLAMATIONS})"
        f" + CASE WHEN _questions > 3 THEN {MANY_QUESTIONS_GAIN}D"
        f" WHEN _questions > 1 THEN {QUESTION_GAIN}D * _questions ELSE 0 END"
    )
    contrast_pos = (
        f"nullif(array_position(split(lower(_line), ' '), '{CONTRAST_WORD}'), 0) - 1"
    )
    return (
        df.withColumn("_text", coalesce(text, lit("")))
        .withColumns({"_tokens": rules.split(col("_text")), **punctuation_counts})
        .withColumn("_line", concat_ws(" ", "_tokens"))
        .withColumns(
            {
                "_gain": expr(punctuation_gain),
                "_mixed_case": has_mixed_case("_line"),
                "_contrast": expr(
                    f"IF(_line ILIKE '%{CONTRAST_WORD}%', {contrast_pos}, NULL)"
                ),
            }
        )
    )


def _compute_word_weights(
    texts: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str],
    rules: RuleSet,
) -> DataFrame:
    """Return a row per sentiment word, and one per text with its `passthrough_cols` in `_row`."""
    vocabulary = ensure_size_stats(
        rules.vocabulary(lexicon).selectExpr("token", "struct(*) AS entry")
    )

    def join_vocabulary(words: DataFrame, n: int) -> DataFrame:
        keyed = words.withColumn(f"token{n}", lower(f"written{n}"))
        entries = vocabulary.toDF(f"token{n}", f"entry{n}")
        return lookup_join(
            keyed, entries, [f"token{n}"], "left", salt_by=[*keys, "pos"]
        )

    is_first_token = "coalesce(pos, 0) = 0"
    words = texts.selectExpr(
        *keys,
        f"struct({', '.join(passthrough_cols)}) AS _row",
        *_TEXT_FEATURE_COLUMNS,
        "_tokens",
        "posexplode_outer(_tokens) AS (pos, written0)",
    ).selectExpr(
        *keys,
        f"IF({is_first_token}, _row, NULL) AS _row",
        *_TEXT_FEATURE_COLUMNS,
        "pos",
        "written0",
        *(f"get(_tokens, pos - {n}) AS written{n}" for n in BOOSTER_WEIGHTS),
        *(f"get(_tokens, pos + {n}) AS next{n}" for n in (1, 2)),
    )
    words = join_vocabulary(words, 0).filter(
        f"entry0.valence IS NOT NULL OR {is_first_token}"
    )
    for n in BOOSTER_WEIGHTS:
        words = join_vocabulary(words, n)

    context_cols = {}
    for n in (0, *BOOSTER_WEIGHTS):
        context_cols |= {f"{role}{n}": expr(f"entry{n}.{role}") for role in ROLES}
        context_cols[f"shouted{n}"] = when(
            expr("_mixed_case"), is_all_caps(f"written{n}")
        )
    contrast_factor = (
        f"CASE WHEN pos < _contrast THEN {BEFORE_CONTRAST}D"
        f" WHEN pos > _contrast THEN {AFTER_CONTRAST}D ELSE 1 END"
    )
    return words.withColumns(context_cols).selectExpr(
        *keys,
        "_row",
        "_gain",
        "pos",
        "written0",
        f"{rules.weight} AS weight",
        f"{contrast_factor} AS stress",
    )


def score_sentiment(
    df: DataFrame,
    text: Column,
    lexicon: DataFrame,
    keys: Sequence[str],
    rules: RuleSet = CORE_RULES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) and the `sentiment_score` of each row's `text`.

    `keys` must uniquely identify each row. Null text scores 0. With a lexicon small enough to
    broadcast, the input is read once and the core rules shuffle one row per text.
    """
    keep = keep or df.drop("sentiment_score").columns
    passthrough_cols = [name for name in keep if name not in keys]
    words = _compute_word_weights(
        _add_text_features(df, text, rules), lexicon, keys, passthrough_cols, rules
    )
    text_aggregates = [
        expr("max(_gain) AS _gain"),
        expr("first(_row) IGNORE NULLS AS _row"),
    ]
    if rules.repeats_first:
        words = words.groupBy(*keys, "written0").agg(
            expr("min_by(weight, pos) AS weight"),
            expr("sum(stress) AS stress"),
            *text_aggregates,
        )
    total = f"IF(abs(_sum) > {rules.neutral_band}D, _sum + signum(_sum) * _gain, 0)"
    return (
        words.groupBy(*keys)
        .agg(expr("sum(weight * stress) AS _sum"), *text_aggregates)
        .withColumn("_total", expr(total))
        .selectExpr(
            *(name if name in keys else f"_row.{name}" for name in keep),
            f"CAST(_total / sqrt(_total * _total + {NORMALIZATION_ALPHA}) AS DECIMAL(5, 4)) AS sentiment_score",
        )
    )
