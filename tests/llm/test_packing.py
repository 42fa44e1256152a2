import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riverstage.llm import tokenizing
from riverstage.llm.bin_packing import best_fit_decreasing, improve_by_swaps, pack_bins
from riverstage.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from riverstage.llm.tokenizing import ByteBpeEncoder, load_encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_contiguous_sequences,
    documents,
    make_random_text,
    records,
    make_partitioned_df,
    make_string_array,
    add_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "a",
    "Word",
    "é",
]
FRAGMENTS += ["12", "!", "漢", "🌊", "<|endoftext|>", "x" * 300, "。", "\r\n", "."]


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return load_encoder(tokenizer_file)


def decode_token_ids(packed: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed, "<u4").tolist())


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encoder.encode(make_string_array("skipped", *texts)[1:]).to_pylist() == list(
        map(plain_ids, texts)
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    encoder, plain_ids, texts
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "PART_CHARACTERS", 0)
        assert encoder.encode(make_string_array(*texts)).to_pylist() == list(
            map(plain_ids, texts)
        )


@pytest.mark.parametrize("separator", ["\n", "。"])
def test_long_text_without_spaces_is_tokenized_in_chunks(
    encoder, plain_ids, monkeypatch, separator
):
    rng = random.Random(0)
    batch_sizes = []
    original_encode = tokenizing.Encoder.encode

    def record_size_and_encode(self, chunks):
        batch_sizes.append(chunks.nbytes)
        return original_encode(self, chunks)

    monkeypatch.setattr(tokenizing.Encoder, "encode", record_size_and_encode)
    text = separator.join(
        "".join(rng.choices("川の水位が高い", k=20)) for _ in range(20_000)
    )
    assert encoder.encode(make_string_array(text)).to_pylist() == [plain_ids(text)]
    assert max(batch_sizes) < 400_000 < len(text.encode()) / 3


def test_fast_encoder_matches_reference_tokenizer_on_sample_corpus(
    encoder, plain_ids, small_data
):
    corpus = pq.read_table(small_data / "documents.parquet")["text"].combine_chunks()
    assert isinstance(encoder, ByteBpeEncoder)
    assert encoder.encode(corpus).to_pylist() == list(
        map(plain_ids, corpus.to_pylist())
    )


def test_load_encoder_falls_back_for_other_tokenizer_types(tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    text = "Two  Words"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert load_encoder(path).encode(make_string_array(text, "")).to_pylist() == [
        expected,
        [],
    ]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_swaps_respect_capacity_and_never_reduce_sum_of_squared_loads(lengths):
    lengths = np.array(lengths)
    before = np.bincount(best_fit_decreasing(lengths, 50), lengths)
    after = np.bincount(pack_bins(lengths, 50), lengths)
    assert 0 < after.min() and after.max() <= 50
    assert len(after) <= len(before) and after @ after >= before @ before


def test_bin_count_matches_brute_force_optimum():
    def count_next_fit_bins(lengths) -> int:
        num_bins, remaining = 0, 0
        for length in lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, 20 - length)
            )
        return num_bins

    rng = random.Random(0)
    for lengths in [[10] * 7, *[rng.choices(range(3, 13), k=7) for _ in range(100)]]:
        min_bins = min(map(count_next_fit_bins, permutations(lengths)))
        assert pack_bins(np.array(lengths), 20).max() + 1 == min_bins


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ([[6], [4]], [10]),
        ([[6, 3], [5, 4], [2]], [10, 10]),
        ([[6, 2, 1], [4, 5], [2]], [10, 10]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_swaps_eliminate_a_bin(start, end):
    lengths = np.concatenate(start)
    bins = improve_by_swaps(
        lengths, np.repeat(range(len(start)), [*map(len, start)]), 10
    )
    assert [load for load in np.bincount(bins, lengths) if load] == end


def test_swaps_reduce_bin_count_when_best_fit_is_suboptimal():
    lengths = np.random.default_rng(0).integers(400, 900, 1000)
    assert (
        pack_bins(lengths, 2048).max() < 0.97 * best_fit_decreasing(lengths, 2048).max()
    )


def test_packed_sequences_round_trip_every_document(tokenizer_file, plain_ids):
    at_capacity = (1, "a" + " a" * 254)
    over_capacity = (2, "a" + " a" * 255)
    corpus = [
        *EDGE_CASE_ROWS,
        at_capacity,
        over_capacity,
        *[(n, make_random_text(n, n)) for n in range(10, 300)],
    ]
    pieces_df = tokenize_and_chunk(
        add_conflicting_columns(documents(corpus), "ids"), tokenizer_file, capacity=256
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "offset"), pools=3, capacity=256, at_once=500
    )

    expected = Counter()
    for doc_id, text, *_ in corpus:
        ids = (*plain_ids(text), 0)
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected.update(
            (doc_id, n, boundaries[n], ids[boundaries[n] : end])
            for n, end in enumerate(boundaries[1:])
        )
    sequences = records(assemble_sequences(packed_df))
    assert expected == Counter(
        (
            doc_id,
            piece,
            start,
            decode_token_ids(sequence["ids"])[offset : offset + length],
        )
        for sequence in sequences
        for offset, doc_id, piece, start, length in map(dict.values, sequence["pieces"])
    )

    packed_rows = records(packed_df)
    assert_conflicting_columns_preserved(packed_rows)
    assert assert_contiguous_sequences(packed_rows, 256) == len(sequences)
    assert len(sequences) <= 1.01 * sum(piece["length"] for piece in packed_rows) / 256


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(
            make_partitioned_df("length long", [(3,), (9,)]), pools=1, capacity=8
        ).collect()
