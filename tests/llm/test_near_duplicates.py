"""Test SuperMinHash signatures against their definition, and duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import near_duplicates, queries, union_find
from riskmill.llm.batches import GOLDEN_RATIO_64, mix64
from riskmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskmill.llm.superminhash import (
    NOISE_BITS,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from riskmill.sinks.scratch import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    lowercase_ascii,
    run_sql,
    make_random_words,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import bag, rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def get_shingles(text, length):
    words = split_on_whitespace(lowercase_ascii(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def replace_random_words(words, count, seed):
    indices = random.Random(seed).sample(range(len(words)), count)
    return " ".join(
        f"new{seed}x{index}" if index in indices else word
        for index, word in enumerate(words)
    )


def assert_exact_groups(documents):
    expected = Counter(run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, documents=documents))
    assert (
        bag(
            group_near_duplicates(
                with_conflicting_columns(documents), STRICT_SIMILARITY
            )
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x00\x1c", max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, length):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), length)
    ]
    expected = [get_shingles(text, length) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_early_stopping_matches_full_permutation_signatures():
    def compute_slot_values(element, slots=16):
        permutation = list(range(slots))
        slot_values = [0] * slots
        for rank in range(slots):
            (random_bits,) = mix64(
                np.array([(element + (rank + 1) * GOLDEN_RATIO_64) % 2**64], np.uint64)
            ).tolist()
            swap_index = rank + (
                (random_bits >> NOISE_BITS) * (slots - rank) >> (64 - NOISE_BITS)
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            slot_values[permutation[rank]] = (
                rank << NOISE_BITS
            ) + random_bits % 2**NOISE_BITS
        return slot_values

    sets = [
        mix64(np.arange(size, 2 * size, dtype=np.uint64)) for size in (1, 2, 7, 30, 200)
    ]
    assert compute_signatures(sets, 16).tolist() == [
        list(map(min, zip(*map(compute_slot_values, hashes.tolist()))))
        for hashes in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(1000 * 60, dtype=np.uint64)).reshape(1000, 60)
    estimates = (
        compute_signatures(list(elements[:, :45]), 128)
        == compute_signatures(list(elements[:, 15:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_groups_match_reference_sql_on_provided_dataset(spark, medium_dir):
    documents = queries.read_table(spark, medium_dir, "documents")
    expected = Counter(run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, documents=documents))
    assert bag(queries.near_duplicate_groups(spark, medium_dir)) == expected


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    words = make_random_words(300, 0)
    texts = [
        words[:22],
        words[:19],
        words[:18],
        [word.upper() for word in words[:22]],
        words[100:122],
        words[100:118],
    ]
    chain = [words[start : start + 60] for start in range(150, 240, 3)]
    extra_records = [(None, " ".join(words[100:122])), (7, "ONE")]
    assert_exact_groups(
        table(
            spark,
            [
                *enumerate(map(" ".join, texts + chain), 10),
                *extra_records,
                *EDGE_CASE_DOCUMENTS,
            ],
        )
    )


def test_groups_are_exact_with_many_borderline_duplicates_and_shared_passages(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 6)
    busy_from(30)
    original = make_random_words(70, 1)
    passage = make_random_words(60, 2)
    variants = [replace_random_words(original, 2 + n % 2, n) for n in range(50)]
    edited_variants = [
        replace_random_words(split_on_whitespace(text), 1, 100 + n)
        for n, text in enumerate(variants[:25])
    ]
    shared_passage_texts = [
        " ".join(passage + make_random_words(4 + n % 20, 200 + n)) for n in range(60)
    ]
    texts = variants + edited_variants + shared_passage_texts + [variants[0]] * 40
    assert_exact_groups(table(spark, [*enumerate(texts), *[(0, variants[0])] * 40]))


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 10)
    original = make_random_words(100, 3)
    candidate_counts = []
    verify = near_duplicates._verify

    def verify_spy(candidates, *args, **kwargs):
        candidate_counts.append(candidates.count)
        return verify(candidates, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    records = [
        *((n, replace_random_words(original, 2, n)) for n in range(1, 400)),
        (400, " ".join(original)),
    ]
    assert bag(
        group_near_duplicates(table(spark, records), STRICT_SIMILARITY), "component_id"
    ) == {(1,): 400}
    assert (
        len(candidate_counts) == 1
        and candidate_counts[0]
        < len(records) * (STRICT_SIMILARITY.slots // STRICT_SIMILARITY.band_length) / 4
    )


def test_keeps_exactly_one_row_per_group(spark):
    words = make_random_words(100, 4)
    texts = [
        (5, replace_random_words(words, 1, 0)),
        (3, " ".join(words)),
        (3, " ".join(words)),
        (8, replace_random_words(words, 9, 1)),
    ]
    documents = with_conflicting_columns(
        table(
            spark,
            [*texts, (3, replace_random_words(words, 1, 2)), *EDGE_CASE_DOCUMENTS],
        )
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert bag(deduplicated, "doc_id") == Counter(
        [(3,), (8,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_DOCUMENTS))]
    )


def test_empty_table_returns_no_rows(spark):
    assert rows(drop_near_duplicates(table(spark, []))) == []


def test_union_find_labels_chain_and_star_components_across_tasks(spark):
    edges = [*pairwise(range(300)), *((1000, leaf) for leaf in range(1001, 1200))]
    random.Random(0).shuffle(edges)
    labels = rows(
        union_find.label_components(
            table(spark, edges, "a long, b long"), ScratchSpace(spark, "links")
        ).rows
    )
    assert sorted(node for node, _ in labels) == [*range(300), *range(1000, 1200)]
    assert sorted(Counter((node < 300, label) for node, label in labels).values()) == [
        200,
        300,
    ]
    assert len({label for _, label in labels}) == 2
