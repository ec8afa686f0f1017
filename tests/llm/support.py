"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from rosterlake.crosscheck import build_duckdb_sql
from rosterlake.operators.summaries import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Simulate a large-scale run, where no table is small enough to broadcast.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two  WORDS\n",
    "École ÉCOLE école\u00a0school İ ǅ 😀 end\x00of\x1fit",
    "a,b;c_d-e 12.5% #tag <b>|&*$",
    "line\r\nline\r\n\n\nline\nline\n \n ",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a single line of random words such as ``bcd``."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def documents(spark, texts, source="web"):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return create_local_dataframe(
        spark, [(n, text, source) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df, *names):
    """Add placeholder string columns with the given names to test for name collisions."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(build_duckdb_sql(query_name)))


def uses_python(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
