from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riverstage.llm.words import hash_words, word_count
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    records,
    make_string_array,
    split_words,
)


@given(st.lists(st.none() | st.text("aAbZ@[ÉéK\x00\x1f \t\n\x0b\r\u00a0"), min_size=1))
def test_hashes_match_iff_words_are_equal_ignoring_ascii_case(values):
    hashes, counts = hash_words(make_string_array("skipped", *values)[1:])
    assert counts.tolist() == [len(split_words(text)) for text in values]
    words = [word.encode().lower() for text in values for word in split_words(text)]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["x" * position + "y" + "x" * (40 - position) for position in range(41)]
    words += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    assert len(set(hash_words(make_string_array(" ".join(words)))[0])) == len(words)


def test_word_count_handles_edge_case_rows():
    rows = records(
        documents(EDGE_CASE_ROWS).select("text", word_count(col("text")).alias("words"))
    )
    assert [row["words"] for row in rows] == [
        len(split_words(row["text"])) for row in rows
    ]
