"""Column expressions for text processing, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_TOTALS_PER_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A separate column does not guarantee this: the optimizer may inline it into a filter or into the lambda
    of an array function, which then splits the same text again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Split the text into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class, given without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def array_cumulative_sum(numbers: Column) -> Column:
    """Compute the cumulative sums of a non-empty integer array.

    Each append copies the accumulated array, so the sums are built in blocks to keep long arrays cheap.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_TOTALS_PER_BLOCK))
        return F.transform(
            starts, lambda start: F.slice(values, start, _TOTALS_PER_BLOCK)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        def accumulate_from_offsets(offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, _TOTALS_PER_BLOCK
                ),
            )

        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return F.flatten(
            let(prefix_sums(F.lit(0), block_sums), accumulate_from_offsets)
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)
