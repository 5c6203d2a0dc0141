"""Test the quality classifier against held-out labels and on unseen documents."""

import pyarrow as pa
import pytest

from riskmill.llm import queries
from riskmill.llm.quality_classifier import SparseFeatures, QualityClassifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_low_quality_text,
    make_prose,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import rows


def test_scores_agree_with_held_out_labels(spark, medium_dir):
    predictions = dict(
        rows(queries.quality_scores(spark, medium_dir), "doc_id", "kept")
    )
    labels = rows(queries.read_table(spark, medium_dir, "labels"), "doc_id", "quality")
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        correct = [
            predictions[doc_id] == label
            for doc_id, quality in labels
            if quality == label
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_training_on_bounded_sample_generalizes_to_unseen_edge_case_and_long_texts(
    spark,
):
    corpus = [
        (n, make_prose(8, n) if n % 4 else make_low_quality_text(n)) for n in range(600)
    ] + EDGE_CASE_DOCUMENTS
    classifier = QualityClassifier.train(
        with_conflicting_columns(table(spark, corpus)), training_documents=300
    )
    text_with_bad_suffix = make_prose(500, 0) + " ".join(
        make_low_quality_text(5 * n) for n in range(900)
    )
    test_records = [
        (n, make_prose(8, n) if n % 4 else make_low_quality_text(n))
        for n in range(1000, 1100)
    ] + [(2000, text_with_bad_suffix)]
    unseen = with_conflicting_columns(table(spark, test_records + EDGE_CASE_DOCUMENTS))
    scored = rows(classifier.score(unseen), "doc_id", "text", "quality")

    assert [row[:2] for row in scored] == test_records + EDGE_CASE_DOCUMENTS
    assert (
        sum((quality >= 0.5) == bool(doc_id % 4) for doc_id, _, quality in scored[:100])
        >= 97
    )
    assert scored[100][2] < 0.5
    assert all(
        0 <= quality <= 1 if split_on_whitespace(text) else quality == 0
        for _, text, quality in scored
    )


def test_empty_training_set_gives_neutral_scores(spark):
    classifier = QualityClassifier.train(table(spark, []))
    assert rows(classifier.score(table(spark, []))) == []
    assert rows(classifier.score(table(spark, [(1, "word")])), "quality") == [(0.5,)]


def test_features_do_not_cross_document_boundaries():
    features = SparseFeatures.of(pa.array(["a b a b", "b a", None, "a"]))
    repeated_words, repeated_bigrams = features.value[-8:].reshape(2, 4)
    assert repeated_words == pytest.approx([0.5, 0, 0, 0])
    assert repeated_bigrams == pytest.approx([0.25, 0, 0, 0])
