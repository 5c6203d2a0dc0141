"""Byte-level BPE encoding and decoding, implemented in DuckDB SQL inside each Spark task.

A regex pre-tokenizes each text into words. Each distinct word is exploded to one row per byte. A recursive
query joins those rows to the merge table and merges each word's leftmost lowest-ranked pair until no
mergeable pairs remain. Token IDs match tiktoken's output without special tokens. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.llm.batches import sizes_to_offsets, slices_by_size, slices_by_text_bytes

# Pre-tokenization pattern used by the public 50k-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. The regex package recognises them, but tiktoken does not.
_NEWER_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_RANGES)
    + "]"
)
_NEVER_ASSIGNED = "\uffff"

# Each row holds a token, its byte range (start to stop) and the next token. Merging a pair drops the left
# row, replaces the right row with the merged token, and updates ``following`` on the preceding row.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM symbols
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_stop THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_stop THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE following END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min(rank) AS merged,
            (min(rank * 4294967296 + start) & 4294967295)::INTEGER AS pair_start,
            (min(rank * 4294967296 + stop) & 4294967295)::INTEGER AS pair_stop
        FROM tokens JOIN merges USING (token, following)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM tokens WHERE settled ORDER BY start
"""

JOIN_TOKENS_SQL = """
SELECT document, unhex(string_agg(spelling, '' ORDER BY position)) AS decoded, count(*) AS known
FROM encoded JOIN vocabulary USING (token)
GROUP BY document
"""

# Cap the word length in SQL: the query runs one iteration per merge, and each iteration rescans the whole word.
_LONGEST_WORD_IN_SQL = 256
# Words are deduplicated and encoded once per slice of this size.
_TEXT_BYTES = 8 << 20
_ROWS_PER_QUERY = 400_000


def encode_texts(
    documents: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full text of each row, adding ``token_ids`` and the token count ``n_tokens``.

    ``ranks_file`` is a tiktoken rank file on the driver and defaults to ``DEFAULT_RANKS`` in the
    ``TOKENIZER_DIR`` directory. Special token strings are encoded as ordinary text. Null or empty text
    produces no tokens. Rows are encoded independently, so document IDs and duplicates have no effect.
    """
    ranks = _broadcast_ranks(documents, ranks_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(ranks.value)) as codec:
            for texts in batches:
                yield from codec.encode(texts, pattern)

    return documents.withColumn("token_ids", encode("text")).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_tokens(encoded_df: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A partial sequence may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    ranks = _broadcast_ranks(encoded_df, ranks_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(ranks.value)) as codec:
            yield from map(codec.decode, batches)

    return encoded_df.withColumn(
        "decoded", decode(F.col("token_ids").cast("array<int>"))
    )


def round_trip(
    documents: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode each row to validate an export, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    Token IDs are packed as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
    """
    ranks = _broadcast_ranks(documents, ranks_file)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(Codec(ranks.value)) as codec:
            for batch in batches:
                offset = 0
                for ids in codec.encode(batch["text"], pattern):
                    packed = pa.array(
                        [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
                        pa.binary(),
                    )
                    doc_ids = batch["doc_id"].slice(offset, len(ids))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "packed_ids": packed,
                            "decoded": codec.decode(ids),
                        }
                    )
                    offset += len(ids)

    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id long, packed_ids binary, decoded binary"
    )


def read_ranks(ranks_file: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a rank file. A token's rank is also its ID."""
    with open(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def _broadcast_ranks(rows: DataFrame, ranks_file: str | None) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))


class Codec:
    """Per-task BPE codec backed by an in-process DuckDB database holding the vocabulary and merge table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        merges = dict(
            zip(
                ("token", "following", "rank"),
                np.array(pairs, np.int32).reshape(-1, 3).T,
            )
        )
        vocabulary = {
            "token": pa.array(ranks.values(), pa.int32()),
            "spelling": [token.hex() for token in ranks],
        }
        # Keep the small table on the right (build) side. Cardinality estimates in recursive CTEs would swap the sides.
        settings = {
            "threads": 1,
            "temp_directory": "",
            "disabled_optimizers": "join_order,build_side_probe_side",
        }
        self._database = duckdb.connect(config=settings)
        self._database.from_arrow(pa.table(merges)).create("merges")
        self._database.from_arrow(pa.table(vocabulary)).create("vocabulary")

    def close(self) -> None:
        """Close the database connection."""
        self._database.close()

    def encode(self, texts: pa.Array, pattern: str) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text in input order, processing a few megabytes of text at a time."""
        for row_slice in slices_by_text_bytes(texts, _TEXT_BYTES):
            words = [
                pa.array(doc_words, pa.binary())
                for doc_words in _pretokenize(texts[row_slice], pattern)
            ]
            dict_encoded = pa.concat_arrays(words).dictionary_encode()
            tokens = self._encode_words(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            yield pa.ListArray.from_arrays(
                tokens.offsets.take(
                    sizes_to_offsets([len(doc_words) for doc_words in words])
                ),
                tokens.values,
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an out-of-vocabulary ID."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = [None if count else b"" for count in counts]
        for row_slice in slices_by_size(counts, _ROWS_PER_QUERY):
            doc_indices = np.repeat(
                np.arange(row_slice.start, row_slice.stop, dtype=np.int32),
                counts[row_slice],
            )
            positions = np.arange(len(doc_indices), dtype=np.int32)
            token_ids = ids[row_slice].flatten()
            joined = self._run(
                JOIN_TOKENS_SQL,
                "encoded",
                document=doc_indices,
                position=positions,
                token=token_ids,
            )
            for row in joined.to_pylist():
                if row["known"] == counts[row["document"]]:
                    decoded[row["document"]] = row["decoded"]
        return pa.array(decoded, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        short_indices = np.flatnonzero(lengths <= _LONGEST_WORD_IN_SQL)
        long_indices = np.flatnonzero(lengths > _LONGEST_WORD_IN_SQL)
        chunks = [
            self._contract(words.take(short_indices[row_slice]))
            for row_slice in slices_by_size(lengths[short_indices], _ROWS_PER_QUERY)
        ]
        long_word_tokens = [
            _merge_pairs_with_heap(word, self._ranks)
            for word in words.take(long_indices).to_pylist()
        ]
        chunks.append(pa.array(long_word_tokens, pa.list_(pa.int32())))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([short_indices, long_indices]), kind="stable")
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.binary_length(words).to_numpy()
        )
        token_ids = self._byte_tokens[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_ids = np.where(
            np.diff(word_indices, append=-1) == 0, np.roll(token_ids, -1), np.int32(-1)
        )
        starts = np.arange(len(word_indices), dtype=np.int32)
        tokens = self._run(
            CONTRACT_PAIRS_SQL,
            "symbols",
            word=word_indices,
            start=starts,
            token=token_ids,
            following=next_ids,
        )
        counts = np.bincount(tokens["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), tokens["token"].combine_chunks()
        )

    def _run(self, sql: str, table_name: str, **columns) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return pa.table(self._database.sql(sql))


def _pretokenize(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield each text's regex matches. Characters added after Unicode 16 count as unassigned, as in tiktoken."""
    word_regex = regex.compile(pattern)
    for text, has_newer_chars in zip(
        texts.to_pylist(), pc.match_substring_regex(texts, _NEWER_CHARACTER).to_pylist()
    ):
        if has_newer_chars:
            masked_text = regex.sub(_NEWER_CHARACTER, _NEVER_ASSIGNED, text)
            yield [
                text[match.start() : match.end()]
                for match in word_regex.finditer(masked_text)
            ]
        else:
            yield word_regex.findall(text or "")


def _merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to a word of any length in O(n log n) time, in the same order as the SQL query."""
    stop_by_start = list(range(1, len(word) + 1))
    start_by_stop = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (pair := word[start_by_stop[boundary] : stop_by_start[boundary]])
            in ranks
        ):
            heapq.heappush(
                heap,
                (
                    ranks[pair],
                    start_by_stop[boundary],
                    boundary,
                    stop_by_start[boundary],
                ),
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start[start] == boundary and stop_by_start[boundary] == stop:
            stop_by_start[start], stop_by_start[boundary], start_by_stop[stop] = (
                stop,
                0,
                start,
            )
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stop_by_start) if stop]
