"""Predefined text-processing queries over a data directory, each a function of ``(spark, data_dir)``.

Each query applies one operator to a full table and returns one row per document, page or conversation. Large
outputs are reduced to counts and digests so that runs can be compared. A constant ending in ``_SQL`` is the
DuckDB reference for the exactly reproducible part of the query above it, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.llm.byte_pairs import round_trip
from riskmill.llm.chat_template import parse_turns, extract_span_texts
from riskmill.llm.decontamination import flag_contamination
from riskmill.llm.documents import text_or_empty
from riskmill.llm.language_model import score_documents
from riskmill.llm.near_duplicates import group_near_duplicates
from riskmill.llm.quality_classifier import QualityClassifier
from riskmill.llm.quality_rules import evaluate_quality
from riskmill.llm.reply_trees import format_turns
from riskmill.llm.secret_scan import SECRET_PATTERNS, SecretRules, scan_secrets
from riskmill.llm.sharding import write_shards
from riskmill.llm.site_templates import extract_main_text
from riskmill.llm.superminhash import SimilarityConfig
from riskmill.sinks.scratch import make_scratch_path

NUM_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark passage."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), sets AS MATERIALIZED (
    SELECT n, doc_id, list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]
    ) AS shingles FROM texts
), held AS (
    SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.n != b.n
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(n, doc_id) AS (
    SELECT n, doc_id FROM sets UNION SELECT other, doc_id FROM reached JOIN links USING (n)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT n, min(doc_id) AS component_id FROM reached GROUP BY n) USING (n)
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rule vote, along with the main underlying counts."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "quality")


BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT n, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts
), repeated AS (
    SELECT n, start FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1
), covered AS (
    SELECT n, count(DISTINCT start + step) AS repeats FROM repeated, range(5) AS steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turns as conversations, then parse the turns and loss span text back out and hash them."""
    formatted = format_turns(turns).select(
        "conv_id",
        "text",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_span_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards balanced by row count, and return a manifest with one row per slot."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        make_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    text_bytes = text_or_empty().cast("binary")
    return shards.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on weak labels, and score every document with it."""
    documents = read_table(spark, data_dir, "documents")
    return (
        QualityClassifier.train(documents)
        .score(documents)
        .select("doc_id", "quality", "kept")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    return round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans. Known-pattern findings span the whole match and are counted and hashed."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), SecretRules(whole_matches=True)
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on an 80% split. Documents with a null id go to the training set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)
