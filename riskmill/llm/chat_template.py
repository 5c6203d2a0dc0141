"""Injection-safe ChatML formatting and parsing.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Within the text,
``<|`` is escaped as ``<\\|``, and already escaped sequences gain another backslash. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def turn_header(role: Column) -> Column:
    """Build the header for a turn. The role is percent-encoded, which leaves typical role names unchanged."""
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def escape(text: Column) -> Column:
    """Escape ChatML control tokens in the text."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = F.instr(turn, "\n")
        role = F.substring(turn, len(TURN_START) + 1, newline_pos - len(TURN_START) - 1)
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(turn, newline_pos + 1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text at each (start, end) span of a formatted conversation."""
    return F.transform(
        spans,
        lambda s: unescape(
            F.substring(formatted, s["start"] + 1, s["end"] - s["start"])
        ),
    )
