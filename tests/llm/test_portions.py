import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riverstage.llm.checksums import Checksums
from riverstage.llm.portions import WordSplitter
from tests.llm.corpus import make_string_array


@given(
    st.lists(st.text("aB é-.\n", max_size=60)), st.integers(1, 40), st.integers(1, 4)
)
def test_emits_each_ngram_once_regardless_of_chunk_boundaries(
    texts, chunk_size, max_ngram_length
):
    actual, expected = [], []
    for chunk in WordSplitter(b"-", b".").portions(
        make_string_array(*texts), max_ngram_length, chunk_size
    ):
        words = chunk.vocabulary.take(chunk.words).cast(pa.string()).to_pylist()
        for length in range(1, max_ngram_length + 1):
            ends = chunk.ends(length)
            actual += [
                (chunk.owners[end], words[end + 1 - length : end + 1]) for end in ends
            ]
    for text_index, text in enumerate(texts):
        for words in (
            re.findall(r"[^-\s]+", segment) for segment in text.lower().split(".")
        ):
            spans = [
                (n, n + k + 1)
                for k in range(max_ngram_length)
                for n in range(len(words) - k)
            ]
            expected += [(text_index, words[start:end]) for start, end in spans]
    assert sorted(actual) == sorted(expected)


def test_splits_long_text_into_bounded_chunks():
    chunks = list(
        WordSplitter().portions(make_string_array("word " * 100_000), 2, size=1000)
    )
    assert max(len(chunk.words) for chunk in chunks) <= 402
    assert sum(len(chunk.ends(2)) for chunk in chunks) == 99_999


@given(st.binary(), st.lists(st.binary(max_size=300), min_size=1))
def test_incremental_checksum_matches_crc32_of_concatenated_bytes(prefix, suffixes):
    suffixes.append(b"x" * 70_000)
    prefix_crcs = np.full(len(suffixes), zlib.crc32(prefix), np.uint32)
    combined_crcs = Checksums(pa.array(suffixes)).appended(
        prefix_crcs, np.arange(len(suffixes))
    )
    assert combined_crcs.tolist() == [
        zlib.crc32(prefix + suffix) for suffix in suffixes
    ]
