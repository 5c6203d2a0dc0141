"""Detect and redact credentials, using regexes for known formats and entropy for unknown ones.

All logic is expressed as row-level built-in Spark functions, so a scan requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.documents import text_or_empty
from riskmill.llm.expressions import let, array_cumulative_sum

_SPANS_SCHEMA = "array<struct<start: int, precedence: int, end: int, kind: string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. ``group`` captures the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet whose runs are flagged if any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of at least ``window`` characters from the alphabet."""
        escaped_chars = "".join(
            f"\\x{ord(character):02x}" for character in self.alphabet
        )
        return f"(?<![{escaped_chars}])[{escaped_chars}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of one window of random characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, window=20, min_bits=3.5
    ),
    CharacterClass(
        "entropy_mixed",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.75,
    ),
)

# High-entropy false positives. A candidate is ignored if it contains a match for any of these patterns.
ALLOW_LIST = (
    # Words, numbers and identifiers built from them, in any naming style: long_name_2, LongName, path/to/page-17
    r"^(?:[A-Z]?[a-z]{3,}+|(?:[A-Z][a-z]{1,2}+|[A-Z]{2,5}|[0-9]{1,4}+)(?=[A-Z][a-z]{3})|^[a-z]{2}(?=[A-Z][a-z]{3})"
    r"|(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[+/_-]|$))++$",
    # UUIDs
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Subresource Integrity hashes
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow list suppresses entropy findings only, never known-pattern findings.

    With ``whole_matches``, a known-pattern span also covers the prefix before the secret, such as ``token = ``.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False


def scan_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) spans with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by rule order. Each kind is matched left to right without overlaps, but
    different kinds may overlap. An entropy finding is dropped if it is contained in the preceding span.
    Null or empty text has no spans. Each row is scanned in full and independently, regardless of ids or duplicates.
    """
    # Wrapping the scan in a generator stops Spark from re-evaluating it for every downstream reference.
    return documents.withColumn(
        "secrets", F.explode(F.array(secret_spans(text_or_empty(), rules)))
    )


def redact_secrets(
    documents: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask each secret in ``text``, merging adjacent or overlapping spans. Other text and nulls are unchanged."""
    masked = let(
        secret_spans(text_or_empty(), rules),
        lambda spans: _mask_spans(F.col("text"), spans, mask),
    )
    return documents.withColumn("text", masked)


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the spans described in ``scan_secrets`` for a non-null text column."""
    findings = [
        _pattern_spans(text, rule, rules.whole_matches, precedence)
        for precedence, rule in enumerate(rules.shapes)
    ]
    for char_class in rules.classes:
        findings.append(
            _entropy_spans(text, char_class, rules.allow_list, len(findings))
        )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["precedence"] < len(rules.shapes))
                | (i == 0)
                | (span["end"] > F.get(spans, i - 1)["end"])
            )

        return F.filter(spans, should_keep)

    spans = let(F.sort_array(F.concat(*findings)), drop_redundant_spans)
    return F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over ``alphabet``.

    The entropy of a window is log2(window) - sum(c * log2(c)) / window over its character counts c.
    Each step changes two counts, so only the two corresponding terms of the sum are updated.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        outgoing_delta = F.coalesce(
            F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
        )
        total = acc["total"] + term_deltas[counts[incoming]] - outgoing_delta
        new_counts = F.transform(
            counts,
            lambda n, c: F.when(c == incoming, n + 1)
            .when(c == outgoing, n - 1)
            .otherwise(n),
        )
        new_state = make_state(
            new_counts, total, F.least(acc["lowest"], F.when(step["full"], total))
        )
        return F.when(incoming == outgoing, acc).otherwise(new_state)

    def make_steps(codes: Column) -> Column:
        def make_step(code: Column, i: Column) -> Column:
            outgoing = F.get(codes, i - window)
            return F.struct(
                code.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("full"),
            )

        return F.transform(codes, make_step)

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    return (
        math.log2(window)
        - F.aggregate(let(codes, make_steps), initial_state, slide_window)["lowest"]
        / window
    )


def _pattern_spans(
    text: Column, rule: SecretPattern, whole_matches: bool, precedence: int
) -> Column:
    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    lengths = F.transform(
        values,
        lambda value: F.when(F.length(value) >= rule.min_length, F.length(value)),
    )
    return _locate_spans(
        text, rule.pattern, lengths, rule.kind, precedence, whole_matches
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], precedence: int
) -> Column:
    def secret_length(candidate: Column) -> Column:
        not_allowlisted = F.lit(True)
        for allow_pattern in allow_list:
            not_allowlisted &= ~candidate.rlike(allow_pattern)
        is_high_entropy = (
            max_window_entropy(candidate, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )
        return F.when(not_allowlisted & is_high_entropy, F.length(candidate))

    lengths = F.transform(
        F.regexp_extract_all(text, F.lit(char_class.pattern), 0), secret_length
    )
    return _locate_spans(text, char_class.pattern, lengths, char_class.kind, precedence)


def _locate_spans(
    text: Column,
    pattern: str,
    secret_lengths: Column,
    kind: str,
    precedence: int,
    whole_matches: bool = False,
) -> Column:
    """Build secret or whole-match spans from the length of the secret that ends each match (null if it has none).

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def make_span(end: Column, length: Column) -> Column:
        return F.when(
            length.isNotNull(),
            F.struct(end - length, F.lit(precedence), end, F.lit(kind)),
        )

    def match_length(match: Column, length: Column) -> Column:
        return F.when(length.isNotNull(), F.length(match))

    def make_spans(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(lengths))
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        ends = array_cumulative_sum(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        span_lengths = (
            F.zip_with(matches, lengths, match_length) if whole_matches else lengths
        )
        spans = F.filter(F.zip_with(ends, span_lengths, make_span), F.isnotnull).cast(
            _SPANS_SCHEMA
        )
        return F.when(F.exists(lengths, F.isnotnull), spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(secret_lengths, make_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask the spans. With starts and ends sorted separately, text is kept where a start exceeds the previous end."""
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))
    all_gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("at"), (end - start).alias("length")),
    )
    gaps = F.filter(
        all_gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_segments(utf32_text: Column) -> Column:
        # Fixed-width UTF-32 allows slicing directly by byte offset. The decoder strips the prepended byte order mark.
        def extract_segment(gap: Column) -> Column:
            segment_bytes = F.substring(
                utf32_text, gap["at"] * 4 + 1, gap["length"] * 4
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment_bytes), "UTF-32")

        return F.transform(gaps, extract_segment)

    masked = F.array_join(
        let(F.encode(F.make_valid_utf8(text), "UTF-32"), extract_segments), mask
    )
    return F.when(F.size(spans) == 0, text).otherwise(masked)
