"""Small synthetic test corpora, including the edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "node",
    "component",
    "score",
    "spans",
    "line",
    "line_nos",
    "training",
    "toxic",
    "key",
    "count",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "x",
    "x",
    "ÉTÉ été Été",
    "a\x00b c d",
    "😀 " * 7,
    "-" * 70_000,
    "\n" * 50,
]


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 11)))
            for _ in range(size)
        }
    )


WORDS = vocabulary(3000)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def make_document_table(
    texts: Sequence[str | None], ids: Iterable[int | None] | None = None
) -> pa.Table:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [("en", "fr", None)[i % 3] for i in range(len(texts))], pa.string()
        ),
        "source": pa.array(
            [("web", None)[i % 2] for i in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["theirs"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a two-partition DataFrame with ``CONFLICTING_COLUMNS``. Document ids start at 0 unless ``ids`` is given."""
    return spark.createDataFrame(make_document_table(texts, ids)).coalesce(2)


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    rows = df.toArrow().to_pylist()
    row_values = ([row[name] for name in columns] for row in rows)
    return {
        row["doc_id"]: tuple(values) if len(values) > 1 else values[0]
        for row, values in zip(rows, row_values)
    }


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
