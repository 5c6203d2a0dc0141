"""End-to-end pipeline tests on a corpus with one case for each stage."""

import corpus_pipeline
from riskmill.llm.byte_pairs import decode_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_low_quality_text,
    make_prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, benchmark_items):
    documents = table(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts],
        DOCUMENT_SCHEMA,
    )
    with_conflicting_columns(documents).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [(n, make_prose(20, n)) for n in range(30)] + [(30, make_prose(5000, 30))]
    benchmark_item = make_prose(3, 99)
    # The password is a dummy value for this test.
    secret_template = (
        make_prose(10, 50) + " The password: {} is old. " + make_prose(10, 51)
    )
    dropped = [
        (40, make_low_quality_text(0)),
        (41, make_low_quality_text(1)),
        (42, clean[0][1]),
        (43, clean[1][1] + " More."),
        clean[2],
    ]
    texts = [
        *clean,
        *dropped,
        (44, f"{make_prose(20, 44)} {benchmark_item}"),
        (45, secret_template.format("hunter22")),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, [(1, benchmark_item)])
    )

    actual = rows(decode_tokens(result), "doc_id", "text", "n_chars", "decoded", "key")
    expected = [*clean, (45, secret_template.format("[REDACTED]"))]
    assert sorted(actual) == [
        (doc_id, text, len(text), text.encode(), "key") for doc_id, text in expected
    ]
    assert result.columns == [
        *spark.read.parquet(f"{tmp_path}/documents.parquet").columns,
        "n_tokens",
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
