"""Tokenization, extraction and normalization helpers for mention text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    rlike,
    rtrim,
    split,
    substring_index,
    trim,
    url_encode,
)

from mentionlake.schemas import DELETED_AUTHOR

# Word reports skip shorter terms, which are mostly stop words.
MIN_WORD_LENGTH = 4

_TERM_CHARACTER = r"[\p{L}\p{N}]"
TERM_PATTERN = f"{_TERM_CHARACTER}+"
_NOT_SPACE = r"\P{IsWhite_Space}"
_TOKEN_EDGE_CHARACTER = r"[^\p{IsWhite_Space}\p{Punct}]"
_TOKEN_START = rf"(?<!{_NOT_SPACE})"
_TRACKING_PARAMETERS = "ref|fbclid|gclid|utm_[a-z]+"


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), lit(group))


def concat_strict(*parts: Column | str) -> Column:
    """Concatenate the parts, returning null if any of them is null."""
    return concat(*parts)


def concat_null_as_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate the parts with `separator`, treating nulls as empty strings."""
    return array_join(array(*parts), separator, "")


def terms(text: Column | str, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` Unicode letters and digits, preserving case."""
    return _extract_matches(text, f"{_TERM_CHARACTER}{{{min_length},}}")


def wording(text: Column | str, min_length: int = 1) -> Column:
    """Normalize text to lowercase terms separated by single spaces, with punctuation removed."""
    return lower(concat_ws(" ", terms(text, min_length)))


def extract_lowercase_terms(text: Column | str, min_length: int = 1) -> Column:
    """Return the lowercased terms, or an empty array for null text."""
    return array_remove(split(wording(text, min_length), " "), "")


def pieces(text: Column | str, affixes: Iterable[str]) -> Column:
    """Split on whitespace into tokens of two or more characters, keeping emoticons intact.

    One leading or trailing match from `affixes` is stripped if the rest is a word with no punctuation.
    """
    affix_pattern = "|".join(map(re.escape, affixes))
    word = f"{_TOKEN_EDGE_CHARACTER}{{2,}}+"
    token_end = f"(?!{_NOT_SPACE})"
    prefix = rf"(?=\p{{Punct}})(?:{affix_pattern})(?={word}{token_end})"
    stripped_word = f"{word}(?={token_end}|(?:{affix_pattern}){token_end})"
    return _extract_matches(
        text, f"{_TOKEN_START}(?:{prefix})?({stripped_word}|{_NOT_SPACE}{{2,}})", 1
    )


def tokens(text: Column | str, single_characters: bool = False) -> Column:
    """Split on whitespace and strip leading and trailing ASCII punctuation from each token."""
    token_tail = f"{_NOT_SPACE}*{_TOKEN_EDGE_CHARACTER}"
    return _extract_matches(
        text,
        _TOKEN_EDGE_CHARACTER
        + (f"(?:{token_tail})?" if single_characters else token_tail),
    )


def is_all_caps(token: Column | str) -> Column:
    """Return whether the token has at least one uppercase letter and no lowercase letters."""
    return rlike(
        token, lit(r"\A(?=\P{IsLowercase}*+\z)\P{IsUppercase}*+\p{IsUppercase}")
    )


def has_mixed_case(line: Column | str) -> Column:
    """Return whether any token in the line is not all caps. Tokens are separated by single spaces."""
    return rlike(line, lit(r"\p{IsLowercase}|(?<![^ ])[^ \p{IsUppercase}]++(?![^ ])"))


def links(text: Column | str, strip_query: bool = False) -> Column:
    """Extract distinct tokens that start with `https://`, optionally stripping the query string and fragment."""
    url_char = r"[^\p{IsWhite_Space}?#]" if strip_query else _NOT_SPACE
    return array_distinct(_extract_matches(text, f"{_TOKEN_START}https://{url_char}*"))


def canonical_url(url: Column | str) -> Column:
    """Lowercase the URL and remove its fragment, tracking parameters and trailing path slashes."""
    parts = split(substring_index(lower(trim(url)), "#", 1), r"\?", 2)
    exclude_pattern = rf"\A(({_TRACKING_PARAMETERS})(=|\z)|\z)"
    query_params = F.filter(
        split(get(parts, 1), "&"), lambda param: ~param.rlike(exclude_pattern)
    )
    return concat_ws(
        "?", rtrim(parts[0], lit("/")), nullif(array_join(query_params, "&"), lit(""))
    )


def extract_mentioned_accounts(text: Column | str) -> Column:
    """Extract the account names mentioned as `u/name`."""
    return _extract_matches(text, f"{_TOKEN_START}u/([A-Za-z0-9_-]+)", 1)


def author_or_null(author_col: str = "author") -> Column:
    """Return the author, or null if the account was deleted."""
    return nullif(col(author_col), lit(DELETED_AUTHOR))


def search_url(base_url: Column | str, term: Column | str) -> Column:
    """Append the form-encoded search term to `base_url` as query parameter `q`."""
    # Java's encoder keeps '*' and escapes '~'. RFC 3986 specifies the opposite.
    encoded = replace(url_encode(term), lit("*"), lit("%2A"))
    return concat_strict(base_url, lit("&q="), replace(encoded, lit("%7E"), lit("~")))
