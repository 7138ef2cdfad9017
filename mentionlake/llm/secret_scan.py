"""Detect and redact credentials in text, using only DataFrame functions and no shuffle.

Regex patterns detect secrets with a known format. Other secrets are detected by entropy: every long run of a
character class is a candidate, and is flagged if the Shannon entropy of any sliding window reaches the
class's threshold and no allow-list pattern matches the candidate.
"""

import codecs
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from mentionlake.llm.columns import sanitize_text


@dataclass(frozen=True)
class Pattern:
    """A known secret format. The secret is the full match or its trailing `group`, at least `min_length` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a `window` is considered random."""

    kind: str
    alphabet: str
    threshold: float
    window: int = 20

    @property
    def regex(self) -> str:
        """Regex for a run of at least `window` characters. Uses character ranges, which match faster."""
        codes = set(map(ord, self.alphabet))
        starts = sorted(code for code in codes if code - 1 not in codes)
        ends = sorted(code for code in codes if code + 1 not in codes)
        ranges = "".join(
            rf"\x{{{start:x}}}-\x{{{end:x}}}"
            for start, end in zip(starts[::-1], ends[::-1])
        )
        return f"(?<![{ranges}])[{ranges}]{{{self.window},}}"


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)

# A random 20-character window has about 3.35 bits of entropy per character in hex, 3.8 in Base32, 3.85 in
# single-case alphanumerics and 4.05 in Base64. The two single-case classes include Base32 and are tuned for it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 3.3),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.3),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

ALLOW_LIST = (
    # Words, paths and numbers: no digits between letters, and no two uppercase letters after a lowercase one.
    r"^(?!.*(?:[A-Za-z][0-9]++[A-Za-z]|[a-z][A-Z]{2}))",
    # UUIDs and Subresource Integrity (SRI) hashes.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|xxxxxx|abcdefgh|01234567)",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reference it repeatedly."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log n passes instead of n array copies."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return _let(values.cast("array<int>"), scan)


def _find_match_spans(text: Column, regex: str, group: int = 0) -> Column:
    """Return `start` and `end` for the leftmost non-overlapping matches, with capture `group` as `value`.

    Text with no matches is scanned only once.
    """

    def to_span(match: Column, end: Column) -> Column:
        return struct((end - length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(regex), group) if group else matches
        ends = _prefix_scan(offset_deltas, lambda a, b: a + b)
        spans = zip_with(
            zip_with(matches, ends, to_span),
            values,
            lambda s, value: s.withField("value", value),
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return _let(regexp_extract_all(text, lit(regex), 0), locate_matches)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a candidate, which must be at least one window long.

    The entropy is log2(w) - sum(c * log2(c)) / w for the character counts c in a window of size w. Each step
    updates two counts and their terms, which are stored in fixed point to avoid accumulating rounding error.
    """
    window, scale = char_class.window, 1 << 32
    terms = [round(scale * n * math.log2(n or 1)) for n in range(window + 2)]
    deltas = F.array(
        *(lit(curr - prev).cast("bigint") for prev, curr in zip(terms, terms[1:]))
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        counts = acc["counts"]
        remaining_count = get(counts, leaving) - (entering != leaving).cast("int")
        total = (
            acc["total"]
            + get(deltas, get(counts, entering))
            - zeroifnull(get(deltas, remaining_count))
        )
        counts = transform(
            counts,
            lambda c, i: c + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        return build_state(
            counts, total, least(acc["least"], when(step["full"], total))
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("entering"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaving"),
                (i >= window - 1).alias("full"),
            ),
        )

    codes = transform(
        split(candidate, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    initial_state = build_state(
        array_repeat(lit(0), len(char_class.alphabet)), lit(0), lit(None)
    )
    initial_state = initial_state.cast(
        "struct<counts: array<int>, total: bigint, least: bigint>"
    )
    final_state = aggregate(_let(codes, build_steps), initial_state, slide_window)
    return math.log2(window) - final_state["least"] / (scale * window)


def secret_spans(
    text: Column | str,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in a text as `array<struct<kind, start, end>>`, sorted by start and then rule order.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans of different kinds may overlap.
    The allow-list suppresses only entropy candidates, never pattern matches. A candidate that matches several
    `classes` is evaluated against the first, so order them from smallest alphabet to largest.

    By default a span covers only the secret. With `whole_matches` it covers the full pattern match, so an
    assignment's span starts at the keyword. Either way, `min_length` applies to the secret.
    """
    kinds = [rule.kind for rule in (*patterns, *classes)]

    def by_regex(col: Column, rule: Pattern) -> Column:
        matches = _find_match_spans(col, rule.regex, rule.group)
        return F.filter(
            matches, lambda match: length(match["value"]) >= rule.min_length
        )

    def by_entropy(col: Column, rule: CharacterClass) -> Column:
        prior_regexes = [
            f"^{prior_class.regex}$" for prior_class in classes[: classes.index(rule)]
        ]
        skip_regex = (
            "|".join(f"(?:{regex})" for regex in (*prior_regexes, *allow)) or "(?!)"
        )
        candidates = F.filter(
            _find_match_spans(col, rule.regex),
            lambda match: ~match["value"].rlike(skip_regex),
        )
        return F.filter(
            candidates,
            lambda match: max_window_entropy(match["value"], rule) >= rule.threshold,
        )

    def get_start(match: Column) -> Column:
        return (
            match["start"] if whole_matches else match["end"] - length(match["value"])
        )

    def to_sort_keys(matches: Column, rule_index: int) -> Column:
        return transform(
            matches,
            lambda match: F.array(get_start(match), lit(rule_index), match["end"]),
        )

    def scan(col: Column) -> Column:
        rule_matches = [
            *(by_regex(col, rule) for rule in patterns),
            *(by_entropy(col, rule) for rule in classes),
        ]
        return sort_array(
            concat(
                *(to_sort_keys(matches, i) for i, matches in enumerate(rule_matches))
            )
        )

    def to_struct(span: Column) -> Column:
        return struct(
            lit(kinds)[span[1]].alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        )

    return transform(_let(sanitize_text(text), scan), to_struct)


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each region of the text covered by the sorted `spans` with `mask`. Nulls are preserved."""

    def get_unmasked_segments(matches: Column, utf32: Column) -> Column:
        # UTF-32 has four bytes per code point, so a segment can be sliced without scanning the preceding text.
        def slice_segment(start: Column, end: Column) -> Column:
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return when(start <= end, decode(with_bom, "UTF-32"))

        starts = array_prepend(
            _prefix_scan(matches["end"], lambda a, b: greatest(a, b)), 0
        )
        return zip_with(
            starts,
            array_append(matches["start"], length(sanitized_text)),
            slice_segment,
        )

    def apply_mask(matches: Column) -> Column:
        segments = _let(
            encode(sanitized_text, "UTF-32"),
            lambda utf32: get_unmasked_segments(matches, utf32),
        )
        return when(size(matches) > 0, array_join(segments, mask)).otherwise(text)

    sanitized_text = sanitize_text(text)
    return _let(spans, apply_mask)


def scan_secrets(
    docs: DataFrame, text: str = "text", output: str = "secrets", **rules
) -> DataFrame:
    """Add a column of `secret_spans` detected with the given `rules`. Null or empty text has no spans."""
    return docs.withColumn(output, secret_spans(text, **rules))


def redact_secrets(
    docs: DataFrame, text: str = "text", mask: str = "[SECRET]", **rules
) -> DataFrame:
    """Mask the secrets in each row's text. Nulls and texts without secrets are left unchanged."""
    return docs.withColumn(
        text, mask_spans(F.col(text), secret_spans(text, **rules), mask)
    )
