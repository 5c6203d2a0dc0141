"""Test seed-based overlap detection against a brute-force comparison of every alignment."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from riskmill.llm import decontamination, queries
from riskmill.llm.decontamination import (
    MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_random_words,
    table,
    with_conflicting_columns,
)
from tests.support import bag, rows

ITEM_SCHEMA = "item_id long, text string"


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + n < len(doc_words) and doc_words[shift + n] == word
            for n, word in enumerate(item_words)
        ]
        max_matches = max(
            (sum(matches[start : start + 13]) for start in range(len(matches))),
            default=0,
        )
        if len(item_words) >= 6 and max_matches >= min(10, len(item_words)):
            return True
    return False


def test_masks_tolerate_any_three_substitutions():
    for substitutions in combinations(range(13), 3):
        shifted_masks = (
            "0" * shift + mask.ljust(13, "0")
            for mask in MASKS
            for shift in range(14 - len(mask))
        )
        assert any(
            all(mask[index] == "0" for index in substitutions) for mask in shifted_masks
        )


@pytest.mark.parametrize(
    "filter_bits", [2**28, 64], ids=["sparse filter", "full filter"]
)
def test_flags_match_brute_force_alignment(spark, monkeypatch, busy_from, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    busy_from(filter_bits // 4)
    rng = random.Random(0)
    items = [make_random_words(length, length) for length in (5, 6, 9, 11, 13, 25, 40)]

    def make_contaminated_text(seed):
        item = rng.choice(items)[rng.choice([0, 0, 3]) :]
        perturbed = [
            word if rng.random() > seed % 4 * 0.12 else "other" for word in item
        ]
        return " ".join(
            make_random_words(seed % 3 * 9, -seed - 100)
            + perturbed
            + make_random_words(seed % 2 * 9, seed + 500)
        )

    documents = (
        [(n, make_contaminated_text(n)) for n in range(120)]
        + [(None, " ".join(items[5] + items[6]))] * 20
        + EDGE_CASE_DOCUMENTS
    )
    benchmark = list(enumerate(map(" ".join, items)))
    benchmark += [benchmark[6], (None, benchmark[6][1]), (8, None), (9, "")]
    flags = flag_contamination(
        with_conflicting_columns(table(spark, documents)),
        table(spark, benchmark, ITEM_SCHEMA),
    )
    counts = [
        (n, len({i for i, item in benchmark if overlaps(text, item)}))
        for n, text in documents
    ]
    assert bag(flags, "doc_id", "n_items", "contaminated") == Counter(
        (n, count, count > 0) for n, count in counts
    )


def test_spans_use_code_point_offsets_regardless_of_case_and_punctuation(spark):
    item = [*make_random_words(19, 1), "été"]
    quoted = (
        "\u00a0—".join(item[:9]).upper() + ", swapped\n" + " ".join(item[10:]).upper()
    )
    prefix = "😀 " + " ".join(make_random_words(150_000, 2)) + " «"
    spans = find_overlaps(
        table(spark, [(1, f"{prefix}{quoted}» end")] * 2),
        table(spark, [(7, " ".join(item))], ITEM_SCHEMA),
    )
    assert rows(spans) == [(1, 7, len(prefix), len(prefix + quoted), 19)]


def test_matches_do_not_cross_document_boundaries(spark):
    item = make_random_words(16, 3)
    documents = with_conflicting_columns(
        table(spark, list(enumerate(map(" ".join, [item[:8], item[8:], item] * 3))))
    )
    decontaminated = drop_contaminated(
        documents, table(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert bag(decontaminated) == bag(documents.filter("doc_id % 3 < 2"))


def test_handles_empty_corpus_or_benchmark(spark):
    texts = [(1, " ".join(make_random_words(20, 4)))]
    assert rows(
        flag_contamination(table(spark, texts), table(spark, [], ITEM_SCHEMA))
    ) == [(1, False, 0, 0)]
    assert (
        rows(flag_contamination(table(spark, []), table(spark, texts, ITEM_SCHEMA)))
        == []
    )


def test_detects_contamination_in_provided_dataset_without_false_positives(
    spark, medium_dir
):
    items = [
        text
        for (text,) in rows(queries.read_table(spark, medium_dir, "benchmark"), "text")
    ]
    texts = dict(
        rows(queries.read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
        if row.contaminated
    }
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert flagged >= verbatim > set()
    assert all(
        any(overlaps(texts[doc_id], item) for item in items)
        for doc_id in flagged - verbatim
    )
