"""Test that token ids match tiktoken and that decoding restores the original bytes."""

import random
import string
import struct
import sys
import unicodedata
from collections import Counter
from contextlib import closing
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import byte_pairs, queries
from riskmill.llm.byte_pairs import (
    SPLIT_PATTERN,
    Codec,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_prose,
    table,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan, rows


@pytest.fixture(scope="module")
def expected_ids():
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec():
    with closing(Codec(read_ranks())) as bpe_codec:
        yield bpe_codec


def assert_codec_round_trip(codec, expected_ids, texts):
    ids = pa.concat_arrays(list(codec.encode(pa.array(texts), SPLIT_PATTERN)))
    assert [
        text
        for text, token_ids in zip(texts, ids.to_pylist())
        if token_ids != expected_ids(text)
    ] == []
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=25)
@given(st.lists(st.text() | st.text("ab '\n\tst1.\x1c\x85\xa0"), min_size=1))
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, expected_ids, texts):
    assert_codec_round_trip(codec, expected_ids, texts)


def test_ties_merge_leftmost_pair_for_any_word_length(codec, expected_ids):
    letters = "".join(random.Random(0).choices(string.ascii_letters, k=20_000))
    runs = [
        unit * length
        for unit in ("a", "ab", " ", "=", "0", "語")
        for length in (3, 5, 7, 85, 256, 257, 3001)
    ]
    assert_codec_round_trip(
        codec, expected_ids, [*runs, letters, "<|endoftext|>", "I'll  we've\r\n\r\n x"]
    )


def test_splitting_matches_tiktoken_for_recent_unicode_characters(codec, expected_ids):
    letters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_letters = [
        letter for letter in letters if unicodedata.category(letter) == "Cn"
    ]
    assert_codec_round_trip(
        codec,
        expected_ids,
        ["a\u0558b 1\uffff\u0558's", *(f"{letter}'s" for letter in recent_letters)],
    )


def test_preserves_text_order_across_multiple_queries(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_TEXT_BYTES", 2000)
    monkeypatch.setattr(byte_pairs, "_ROWS_PER_QUERY", 500)
    assert_codec_round_trip(
        codec, expected_ids, [make_prose(n % 7, n) for n in range(30)]
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, expected_ids):
    records = [*EDGE_CASE_DOCUMENTS, (1, make_prose(8000, 0))]
    decoded = decode_tokens(
        encode_texts(with_conflicting_columns(table(spark, records)))
    )
    ids = [expected_ids(text or "") for _, text in records]
    expected = [
        (doc_id, token_ids, len(token_ids), (text or "").encode(), "key")
        for (doc_id, text), token_ids in zip(records, ids)
    ]
    assert (
        rows(decoded, "doc_id", "token_ids", "n_tokens", "decoded", "key") == expected
    )
    assert "Exchange" not in get_physical_plan(decoded)
    assert rows(decode_tokens(encode_texts(table(spark, [])))) == []


def test_out_of_vocabulary_ids_decode_to_null(spark):
    encoded = table(
        spark,
        [(None,), ([],), ([64, 10**6],), ([64, None],), ([64, 127],)],
        "token_ids array<long>",
    )
    assert rows(decode_tokens(encoded), "decoded") == [
        (b"",),
        (b"",),
        (None,),
        (None,),
        (b"a\xc3",),
    ]


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256"):
        read_ranks(str(tmp_path / "ranks"))


def test_digests_match_tiktoken_on_provided_dataset(spark, small_dir, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = rows(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert bag(queries.token_round_trip(spark, small_dir)) == Counter(
        (n, *compute_digests(text)) for n, text in texts
    )
