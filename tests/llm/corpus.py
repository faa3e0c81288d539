"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ke li mo nu ra se ti vo wu da fe gi ho ju lä ño pé".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, where short words are common and long words rare."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null, empty, blank, very long and whitespace-free texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, generate_prose(9004, 120_000)),
    (9005, "x" * 20_000),
    (9006, "Twice the very same row, with ünïcödé and 🙂 in it."),
    (9006, "Twice the very same row, with ünïcödé and 🙂 in it."),
    (9007, generate_prose(1, 30)),
    (9007, generate_prose(2, 30)),
    (None, generate_prose(3, 30)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build ``doc_id`` and ``text`` in three partitions, with ``extra_columns`` to test name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array(["own"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and an integer ``label_column``."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, {label_column} int"
    ).coalesce(1)
