"""A quality filter that combines rule votes with a label model and thresholds its posterior.

Treating every rule as a hard filter lets the least reliable rule discard good text. Instead, each rule is weighted
by its estimated accuracy on the corpus. Text metrics are computed in one scan, using only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.llm.documents import document_key, text_or_empty, exclude_documents
from riskmill.llm.label_model import Heuristic, LabelModel, vote_vector
from riskmill.llm.measures import compute_text_metrics
from riskmill.sinks.scratch import ScratchSpace


def _threshold_rule(
    name: str, metric: str, good: str, bad: str, needs: str = "n_words >= 3"
) -> Heuristic:
    return Heuristic(name, f"{metric} {good}", f"{metric} {bad}", needs)


# Rules over the columns from ``compute_text_metrics``. Each abstains between its good and bad ranges.
SURFACE_RULES = (
    _threshold_rule("symbols", "n_symbols / n_words", good="<= 0.02", bad=">= 0.1"),
    _threshold_rule(
        "punctuation", "n_punctuation / word_chars", good="<= 0.07", bad=">= 0.2"
    ),
    _threshold_rule(
        "bare_words", "n_bare_words / n_words", good="<= 0.05", bad=">= 0.2"
    ),
    _threshold_rule("capitals", "n_capitals / word_chars", good="<= 0.1", bad=">= 0.4"),
    _threshold_rule("digits", "n_digits / word_chars", good="<= 0.05", bad=">= 0.5"),
    _threshold_rule(
        "word_length",
        "word_chars / n_words",
        good="BETWEEN 3.5 AND 6.5",
        bad="NOT BETWEEN 2.5 AND 12",
    ),
    _threshold_rule(
        "ended_lines", "n_ended_lines / n_lines", good=">= 0.9", bad="<= 0.3"
    ),
    _threshold_rule(
        "duplicate_lines",
        "n_dup_lines / n_lines",
        good="<= 0.1",
        bad=">= 0.4",
        needs="n_lines >= 2",
    ),
    _threshold_rule(
        "variety",
        "ln(n_distinct_words) / ln(n_words)",
        good=">= 0.85",
        bad="< 0.72",
        needs="n_words >= 10",
    ),
    _threshold_rule(
        "function_words",
        "n_function_words",
        good=">= 3",
        bad="= 0",
        needs="n_words >= 40",
    ),
    _threshold_rule(
        "sentences",
        "n_sentence_marks / n_words",
        good="BETWEEN 0.02 AND 0.25",
        bad="NOT BETWEEN 0.005 AND 0.8",
        needs="n_words >= 20",
    ),
)
RULES = (
    *SURFACE_RULES,
    _threshold_rule(
        "repeats", "n_repeat_words / n_words", good="<= 0.05", bad=">= 0.5"
    ),
)

# Hard filter for text that is too short or too repetitive to train on, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Heuristic] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return one row per document with ``doc_id``, text metrics, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the probability that the document is good, under a label model fitted to the votes on all
    documents. A document is kept if it meets the threshold and ``BASE_FAILURE_CONDITION`` is false.

    A null or empty text has all-zero counts and fails the base check. Duplicate rows each contribute votes and get
    the same result, null ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(documents, rules, threshold).drop("key")


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Heuristic] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    return exclude_documents(
        documents, _apply_quality_rules(documents, rules, threshold).filter("NOT kept")
    )


def _apply_quality_rules(
    documents: DataFrame, rules: Sequence[Heuristic], threshold: float
) -> DataFrame:
    # A generator (inline) is the only way to unpack a struct that never re-evaluates it for each field.
    metrics = documents.select(
        "doc_id",
        document_key(),
        F.inline(F.array(compute_text_metrics(text_or_empty()))),
    )
    with_votes = (
        ScratchSpace(documents.sparkSession, "quality-rules")
        .save(metrics.withColumn("votes", vote_vector(rules)))
        .rows
    )
    quality = LabelModel.fit(with_votes, len(rules)).probability(F.col("votes"))
    scored = with_votes.withColumns(
        {"quality": quality, "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
