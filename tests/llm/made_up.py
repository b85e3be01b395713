"""Test data. All words, texts and conversations here are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_TYPES = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "line",
    "node",
    "size",
    "bucket",
    "lot",
    "ordinal",
    "peers",
    "a.b",
    "ids",
]

_SYLLABLES = "ba de ki lo mu na pé ri so tu va wö xi yo zu an el ir om uß".split()


def words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(seed, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_words(text: str, seed, n_edits: int = 1) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    rng, tokens = random.Random(seed), text.split(" ")
    for replacement in words(f"edit {seed}", n_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, duplicate rows and ids."""
    duplicate_row = (9005, make_text("repeated", 70), "en", "a")
    return [
        (9000, None, "en", "a"),
        (9001, "", None, "a"),
        (9002, " \n\t\r\n", "en", None),
        (9003, "\n".join(make_text(f"long {i}", 500) for i in range(60)), "en", "b"),
        (
            9004,
            "Émoji 🙂🙃 中文没有空格 x  y \n \nz\r\nZ's\x0b\x1c<|endoftext|> \\",
            "zh",
            "é",
        ),
        duplicate_row,
        duplicate_row,
        (9006, make_text("same id", 60), "en", "b"),
        (9006, make_text("same id, other text", 60), "en", "b"),
        (-7, "One", "en", "a"),
        (None, make_text("no id", 80), "en", "a"),
        (None, make_text("no id either", 80), None, None),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame([(*row, "en", "a")[:4] for row in rows], DOCUMENT_TYPES)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def null_last(value) -> tuple:
    return value is None, value or type(value)()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(nodes, edges) -> dict:
    """Map each node to its connected component as a frozenset, using naive set merging."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node
