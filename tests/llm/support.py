"""Helpers for building small synthetic test corpora."""

import random
import re
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

VOCABULARY = [
    "".join(parts)
    for parts in product("ba ke li mo nu ra se ti vo zu do fa gi".split(), repeat=3)
]

# Null and duplicate ids, duplicate rows, texts without words, and characters that are easy to miscount.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "One"),
    (904, "twice over"),
    (904, "twice over"),
    (904, "same id, other text"),
    (None, "no id at all"),
    (None, None),
    (905, "É\u00a0é 😀 \x00 \x1c \u2028 \ufeff İ END"),
]

# Intermediate and output column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    key row copy bucket label node votes kept quality shard slot host secrets token_ids _lane a.b a`b
""".split()


def table(spark, records, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(2)


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_random_words(count, seed):
    return random.Random(seed).choices(VOCABULARY, k=count)


def make_prose(num_sentences, seed):
    """Generate random text that resembles natural prose."""
    rng = random.Random(seed)

    def make_sentence():
        word_pools = [VOCABULARY, VOCABULARY, ["the", "of", "and", "to", "in", "is"]]
        return " ".join(
            rng.choice(rng.choice(word_pools)) for _ in range(rng.randint(6, 16))
        ).capitalize()

    return "".join(
        make_sentence() + rng.choice([". ", ". ", ".\n"]) for _ in range(num_sentences)
    ).strip()


def make_low_quality_text(seed):
    """Generate one of five kinds of low-quality text, selected by the seed."""
    words = split_on_whitespace(make_prose(8, seed))
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:6] for _ in range(20)),
        "\n".join([" ".join(words[:9]) + "."] * 12),
    ][seed % 5]


def run_sql(sql, **tables):
    """Run a DuckDB query over the given DataFrames and return its rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()
