"""Helpers for building small synthetic corpora with edge-case rows and columns."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows
from townsift.llm import queries
from townsift.sources.tables import create_local_table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "digest",
    "content",
    "first",
    "starts",
    "node",
    "key",
    "number",
    "names",
    "_salt",
    "_block",
)


def generate_words(seed, num_words: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ke mi lo su né tö ra di vu".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text("long", 30_000)),
        (9005, "x" * 20_000),
        (9006, "\x00 😀 中文 <|endoftext|>"),
        (9007, generate_text("twice", 40)),
        (9007, generate_text("twice", 40)),
        (9008, generate_text("one", 30)),
        (9008, generate_text("other", 30)),
        (-5, "below zero"),
        (None, generate_text("nameless", 30)),
        (None, None),
    ]


def create_corpus_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that operators must preserve."""
    docs = create_local_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"tags": F.create_map(F.lit("a.b"), F.lit(1))}
    )


def check_and_drop_extra_columns(result_df: DataFrame) -> pa.Table:
    """Assert that the conflicting columns are unchanged, then drop all columns added by :func:`create_corpus_df`."""
    table = result_df.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return table.drop_columns([*CONFLICTING_COLUMNS, "tags"])


def assert_query_matches_sql(
    spark: SparkSession, data_dir: Path, query_name: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(
            queries.get_reference_sql(query_name)
        ).to_arrow_table()
    actual = getattr(queries, query_name)(spark, str(data_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)
