"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score predicted fingerprint component_id group document row copy node parent ids n_tokens
    label window values lang_pred contaminated n_links kept content cell size block start part page
    piece length offset sequence_id serial rank query terms runs family""".split()
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "a",
    "İß ǅ \u00a0\u2028\u0085\x1c",
    "\x00😀\u200d😀 中文 ٣٤",
    "'s'll ''t 1,5",
    "x" * 3_000,
]


def generate_prose(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng, words = Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choice([""] * 10 + [",", "."]))
    return " ".join(words)


def create_test_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema, with extra columns to expose name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows using ``create_test_df``."""
    return create_test_df(spark, "doc_id bigint, text string", rows)


def build_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, duplicates, special characters and very long text."""
    texts = [None, *EDGE_CASE_TEXTS, generate_prose(0, 60_000)]
    return [
        *enumerate(texts),
        (None, generate_prose(1, 30)),
        (99, generate_prose(2, 30)),
        (99, generate_prose(2, 30)),
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the corpus Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))
