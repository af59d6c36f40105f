"""Builders for small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_arrow_table, create_dataframe
from tests.compare import collect_sorted_rows
from tritally.specs import load_sql_spec

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CLASHING_NAMES = """
    row digest id members size shard slot path position entry copy words whole spans passages n_removed n_tokens
    n_words score label known count group part tokens _salt _word _bits
    found runs scores ids a_ids node above leaf branch header body a.b `c`""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate `n_words` words of deterministic filler text that is distinct for each seed."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        random_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ne", "pu", "ré", "si", "tan"], k=rng.randint(2, 4)
            )
        )
        parts.append(
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else random_word
        )
        parts.append(".\n" if position % 25 == 0 or position == n_words else " ")
    return "".join(parts).strip()


def make_edge_case_documents(long_words: int = 200_000) -> list[tuple]:
    """Build rows covering nulls, blanks, a duplicate row, a duplicate ID, unusual characters and a multi-chunk text."""
    texts = [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "one"),
        (None, generate_text("no id", 60)),
        (None, None),
        *[(-5, generate_text("repeated row", 60))] * 2,
        (-6, generate_text("first under one id", 50)),
        (-6, generate_text("second under one id", 50)),
        (-7, "É é \x00 😀😀 中文 \x1c <|endoftext|>'s\r\n"),
        (-8, generate_text("long", long_words)),
    ]
    return [
        (doc_id, text, None, "odd" if i % 2 else None, None)
        for i, (doc_id, text) in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a `documents` DataFrame with extra columns to test name collisions. Rows may omit trailing columns."""
    return create_dataframe(spark, SCHEMAS["documents"], rows).withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES}
    )


def write_corpus(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write each corpus table to `data_dir` as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(Path(data_dir, f"{table}.parquet")), *columns
    )


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB against the documents in `data_dir` and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(Path(data_dir, "documents.parquet")))
        return collect_sorted_rows(conn.sql(load_sql_spec(query_name)).to_arrow_table())
