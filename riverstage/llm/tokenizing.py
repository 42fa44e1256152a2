"""Encode batches of text to token ids that exactly match the ``tokenizers`` library's output."""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riverstage.llm.arrays import lengths_to_offsets, to_bytes_and_offsets

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# All other bytes map to characters starting at U+0100.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Characters of three or more bytes may be newer than one of the libraries' Unicode tables.
FIRST_THREE_BYTE_LEAD = 0xE0
MAX_FAST_CHUNK_BYTES = 256

# The split pattern always separates whitespace from the preceding text, and a letter or digit from
# punctuation. These Latin, Cyrillic, Thai, kana, Han and Hangul ranges are in every Unicode table.
OLD_LETTERS = "0-9A-Za-zА-яก-ฮぁ-んァ-ヶ一-龥가-힣"
BEFORE_SAFE_CUT = re.compile(
    rf'\S(?=[ \t\n\r])|[{OLD_LETTERS}](?=[,.;:!?"/+，。、；：！？])'
)
PART_CHARACTERS = 1 << 17


def load_encoder(tokenizer_path: str) -> "Encoder":
    """Load the fastest encoder that supports a tokenizer JSON file, with padding and truncation off."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    if _is_plain_byte_bpe(json.loads(tokenizer.to_str())):
        return ByteBpeEncoder(tokenizer)
    return Encoder(tokenizer)


class Encoder:
    """Encodes with any tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. ``texts`` must not contain nulls."""
        encode = self.tokenizer.encode
        token_ids = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        values = np.fromiter(chain.from_iterable(token_ids), np.uint32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets([len(ids) for ids in token_ids]), values
        )


class ByteBpeEncoder(Encoder):
    """Encodes each distinct word in a batch only once, which is over ten times faster.

    A byte-level tokenizer never merges across a space that is followed by a visible character, so
    texts can be split into chunks there. Typical chunks take a fast path through ``tiktoken`` with
    the same vocabulary. All other chunks fall back to the original tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in tokenizer.get_vocab().items()
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return token ids for each text, encoding very long texts in parts to bound memory use."""
        if (pc.max(pc.binary_length(texts)).as_py() or 0) <= PART_CHARACTERS:
            return self._encode_together(texts)
        token_ids = [
            np.concatenate(
                [
                    self._encode_together(pa.array([part])).values
                    for part in _split_at_token_boundaries(text)
                ]
            )
            for text in texts.to_pylist()
        ]
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets([*map(len, token_ids)]), np.concatenate(token_ids)
        )

    def _encode_together(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.append(_chunk_start_mask(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        chunks = chunks.dictionary_encode()
        ids_by_chunk = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        text_offsets = ids_by_chunk.offsets.take(boundaries.searchsorted(offsets))
        return pa.LargeListArray.from_arrays(text_offsets, ids_by_chunk.values)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(chunks)
        is_fast_path = (
            _chunk_start_mask(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (np.diff(offsets) <= MAX_FAST_CHUNK_BYTES)
            & (np.maximum.reduceat(data, offsets[:-1]) < FIRST_THREE_BYTE_LEAD)
        )
        for token in self._added:
            is_fast_path &= ~pc.match_substring(chunks, token).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._merge(chunks.filter(is_fast_path)),
            super().encode(chunks.filter(~is_fast_path)),
        ]
        positions = np.where(
            is_fast_path,
            np.cumsum(is_fast_path),
            is_fast_path.sum() + np.cumsum(~is_fast_path),
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def _merge(self, chunks: pa.Array) -> pa.Array:
        """Encode the chunks as one string, then recover chunk boundaries from token byte lengths."""
        data, offsets = to_bytes_and_offsets(chunks)
        token_ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        token_offsets = lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)


def _split_at_token_boundaries(text: str) -> Iterator[str]:
    """Split a text at positions that no token can span. An unbroken run of letters is never split."""
    start = 0
    while match := BEFORE_SAFE_CUT.search(text, start + PART_CHARACTERS):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def _chunk_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that are guaranteed not to be followed by whitespace."""
    is_visible = np.arange(256) > ord(" ")
    is_visible[SPACE_LEAD_BYTES] = False
    mask = np.zeros(len(data), bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = is_visible[data[space_indices + 1]]
    return mask


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on ``SPLIT_PATTERN`` and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer["use_regex"],
        *(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ),
        *(BEFORE_SAFE_CUT.search(token["content"]) for token in config["added_tokens"]),
    ]
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return not any(unsupported_features) and merged_ids == sorted(set(merged_ids))
