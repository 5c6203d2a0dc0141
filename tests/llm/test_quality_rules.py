"""Test quality metrics against SQL, the label model against known accuracies, and verdicts against labels."""

import random
from collections import Counter

import pytest

from riskmill.llm import queries
from riskmill.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    Heuristic,
    LabelModel,
    vote_vector,
)
from riskmill.llm.quality_rules import RULES, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_low_quality_text,
    make_prose,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan, rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_counts_match_reference_sql(spark):
    rng = random.Random(0)
    texts = [
        *("a " * count for count in (4, 5, 6)),
        "a b c d e x a b c d e",
        "a b c d e x A b c d e",
        "x\n \nx\nx \n\n \nx\r\nx <&>",
        " ".join(["a b c d e", *map(str, range(40)), "a b c d e"]),
        " ".join(["a b c d e", *map(str, range(39)), "a b c d e"]),
        *(" ".join(rng.choices("abc", k=40)) for _ in range(20)),
        make_prose(5000, 1) + " " + make_prose(500, 1),
    ]
    documents = table(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    expected = Counter(run_sql(queries.BASE_COUNTS_SQL, documents=documents))
    assert (
        bag(evaluate_quality(with_conflicting_columns(documents)), *BASE_COLUMNS)
        == expected
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    documents = queries.read_table(spark, medium_dir, "documents")
    assert bag(verdicts, *BASE_COLUMNS) == Counter(
        run_sql(queries.BASE_COUNTS_SQL, documents=documents)
    )
    labels = dict(
        rows(queries.read_table(spark, medium_dir, "labels"), "doc_id", "quality")
    )
    labelled = [row for row in verdicts.collect() if row.doc_id in labels]
    assert sum(
        row.kept == (labels[row.doc_id] and not row.base_failed) for row in labelled
    ) >= 0.99 * len(labelled)


def test_drops_only_low_quality_documents_despite_noisy_rule(spark):
    good = [(n, make_prose(8, n)) for n in range(80)]
    bad = [(n, make_low_quality_text(n)) for n in range(20)]
    documents = with_conflicting_columns(
        table(spark, [*good, good[0], *bad, *EDGE_CASE_DOCUMENTS])
    )
    noisy_rule = Heuristic("whim", good="word_chars % 2 = 0", bad="word_chars % 2 = 1")
    filtered = drop_low_quality(documents, [*RULES[:4], noisy_rule, *RULES[5:]])
    assert filtered.columns == documents.columns
    assert bag(filtered, "doc_id", "text") == Counter([*good, good[0]])
    assert "Python" not in get_physical_plan(filtered)


@pytest.mark.parametrize("count", [0, 1, 30])
def test_keeps_all_documents_in_clean_corpus_of_any_size(spark, count):
    assert (
        drop_low_quality(
            table(spark, [(n, make_prose(2 + n, n)) for n in range(count)])
        ).count()
        == count
    )


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)

    def sample_votes(label):
        return tuple(
            ABSTAIN if rng.random() < 0.3 else label if rng.random() < a else -label
            for a in accuracies
        )

    model = LabelModel.from_counts(
        Counter(sample_votes(GOOD if n % 4 else BAD) for n in range(40_000)),
        len(accuracies),
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.probability_of((GOOD, ABSTAIN, BAD, BAD, ABSTAIN)) > 0.5


@pytest.mark.parametrize("scale", [1, 10**9])
def test_single_rule_cannot_override_others_at_any_corpus_size(scale):
    counts = {
        (GOOD,) * 6: 900,
        (BAD,) * 3 + (GOOD,) * 3: 50,
        (GOOD,) * 3 + (BAD,) * 3: 50,
    }
    model = LabelModel.from_counts(
        {votes: count * scale for votes, count in counts.items()}, 6
    )
    assert (
        model.probability_of((BAD,) + (GOOD,) * 5)
        > 0.5
        > model.probability_of((BAD,) * 2 + (GOOD,) * 4)
    )


def test_rejects_too_many_rules():
    with pytest.raises(ValueError, match="heuristics"):
        vote_vector(RULES * 2)
