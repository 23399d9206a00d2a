"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from cartlake.sources.local_rows import create_local_df

LONG_TEXT = " ".join(f"long{i}" for i in range(150_000))
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "Ünï çödé 漢字 🙂 x", "x" * 100_000, LONG_TEXT)


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], count: int
) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), count))
    return [
        f"x{rng.randrange(10**9)}" if n in positions else word
        for n, word in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows covering each edge-case text, a duplicate, an ID with two texts and a null ID."""
    duplicate_id = first_id + len(EDGE_CASE_TEXTS)
    id_edge_cases = [
        (duplicate_id, "said twice"),
        (duplicate_id, "said twice"),
        (duplicate_id, "said once"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal ones, including a non-comparable map column."""
    common_names = (
        "annotation",
        "edited",
        "row",
        "key",
        "hash",
        "count",
        "dotted.name",
    )
    extra_columns = dict.fromkeys((*common_names, *names), F.lit("mine"))
    return df.withColumns(extra_columns | {"Label": F.create_map(F.lit(1), F.lit(2))})


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: Iterable[dict], key: str = "doc_id") -> dict:
    return {row[key]: row for row in rows}


def write_corpus(target_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all four corpus tables and return the directory path. Omitted tables are empty."""
    for table in (DOCUMENTS, PAGES, BENCHMARK, LABELS):
        rows = pa.Table.from_pylist(
            list(tables.get(table.name, ())), to_arrow_schema(table.schema)
        )
        pq.write_table(rows, target_dir / f"{table.name}.parquet")
    return str(target_dir)
