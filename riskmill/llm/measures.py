"""Text metrics used by the quality heuristics. All are Spark expressions and require no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_characters,
    let,
    words,
)

REPEAT_WINDOW = 5

# Very common function words in English, German, French and Spanish, one language per line.
FUNCTION_WORDS = """
    the be to of and that have with a in is it for was on
    der die das und den von zu mit ist nicht ein eine
    le la les de des du et un une est que pour
    el los las y en por con del se una para
""".split()

_NON_ALPHANUMERIC_WORD_PATTERN = rf"[{WHITESPACE_CHARS}][^\p{{L}}\p{{N}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"


def compute_text_metrics(text: Column, repeats: bool = True) -> Column:
    """Return a struct of counts for a non-null text. Characters are code points, and matching is case-sensitive.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``, the number of characters in words
    - ``n_bare_words``: words with no letters or digits
    - ``n_function_words``: distinct ``FUNCTION_WORDS`` present in the text
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_digits``, ``n_sentence_marks``, and
      ``n_punctuation``, which counts all non-alphanumeric characters in words
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier one and ``n_ended_lines`` end a sentence
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once. This is the most expensive
      metric; pass ``repeats=False`` to omit it.
    """

    def build_metrics(parts: Column) -> Column:
        tokens = parts["words"]
        lines = parts["lines"]
        remaining_chars = parts["marks"]
        counts = {
            "n_words": F.size(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_bare_words": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(_NON_ALPHANUMERIC_WORD_PATTERN)
            ),
            "n_function_words": F.size(
                F.array_intersect(tokens, F.lit(FUNCTION_WORDS))
            ),
            "n_symbols": count_characters(remaining_chars, "#*$%&|<>"),
            "n_capitals": count_characters(remaining_chars, r"\p{Lu}"),
            "n_digits": count_characters(remaining_chars, r"\p{N}"),
            "n_sentence_marks": count_characters(remaining_chars, ".!?"),
            "n_punctuation": F.length(
                F.regexp_replace(
                    remaining_chars, rf"[\p{{L}}\p{{M}}\p{{N}}{WHITESPACE_CHARS}]+", ""
                )
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_ended_lines": F.size(F.filter(lines, _ends_sentence)),
        }
        if repeats:
            counts["n_repeat_words"] = let(
                _word_ngrams(tokens), _count_words_in_repeated_ngrams
            )
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    parts = F.struct(
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Prose is mostly lowercase letters and spaces. Stripping them first speeds up the character class counts.
        F.regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )
    return let(parts, build_metrics)


def _ends_sentence(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r\"')»”’"))
    return trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")


def _word_ngrams(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        start_tokens,
        lambda word, i: F.concat_ws(
            " ", word, *[tokens[i + k] for k in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words in repeated n-grams by sorting. Most texts have none, so a cheaper hash-based check runs first."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, i - 1)
            next_entry = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    indexed_ngrams = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
