"""Small test corpora. All texts, names and addresses in these tests are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names the operators use for their intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_no",
        "id",
        "digest",
        "node",
        "site",
        "lines",
        "input",
        "_input",
        "position",
    ),
    *(
        "range",
        "bytes",
        "draw",
        "count",
        "col",
        "pool",
        "scores",
        "_salt",
        "a.b",
        "with space",
    ),
)

# Made-up placeholders for toxic words.
TOXIC_WORDS = ["blorgface", "snarfwit", "grüblix"]


def add_toxic_words(text: str, seed: int) -> str:
    return " ".join([text, *random.Random(seed).choices(TOXIC_WORDS, k=3)])


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


# Nulls in every column, empty and blank texts, duplicate rows and ids, and one very long text.
EDGE_CASE_ROWS = [
    (901, None, "odd"),
    (902, "", None),
    (903, " \t\r\n", "odd"),
    (None, "a row without an id", "odd"),
    (None, None, None),
    (904, "The same row twice", "odd"),
    (904, "The same row twice", "odd"),
    (905, "one id", "odd"),
    (905, "two texts", None),
    (906, "Ünï\u00a0cödé\u2003İ 漢字 🌊\x00\x0b\x0c\x1f end", "ödd"),
    (907, make_random_text(907, 150_000), "odd"),
]


def make_partitioned_df(
    schema: str, records: Iterable[dict | tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with its rows spread across multiple partitions."""
    return table(schema, records).repartition(num_partitions)


def documents(records: Iterable[tuple]) -> DataFrame:
    return make_partitioned_df(DOCUMENTS_SCHEMA, records)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns and the given output columns."""
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)],
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def assert_contiguous_sequences(segments: list[dict], capacity: int) -> int:
    """Assert each sequence is contiguous from 0 and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def make_string_array(*values: str | None) -> pa.Array:
    return pa.array(values, pa.string())
