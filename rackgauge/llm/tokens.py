"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore split into pieces at boundaries where the
tokenizer is guaranteed to split too, and each worker caches the encoding of each piece.
"""

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from rackgauge.llm.arrays import Ragged, prefix_sums
from rackgauge.llm.runtime import make_arrow_udf
from rackgauge.llm.words import is_white_space

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 512

# Split pattern of end-of-word tokenizers: no match spans whitespace, or a letter then punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result whether applied to a whole text or piece by piece.
_PIECEWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Excludes punctuation that commonly appears in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), [ord(char) for char in string.punctuation if char not in "|>]_"]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Caching encoder that matches ``tokenizers`` without special tokens, truncation or padding.

    The tokenizer file is read at construction, so executors don't need it. Broadcast the encoder
    so that each worker reuses one instance, and its cache, across tasks.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        self.dtype = "<u2" if self.n_ids <= 2**16 else "<u4"
        self._is_piecewise = _supports_piecewise_encoding(json.loads(self.definition))
        self._cache: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        """Encode each piece independently and return its token ids."""
        encoding = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return Ragged(np.array(encoding.ids, self.dtype), prefix_sums(lengths))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Invalid UTF-8 bytes are decoded as U+FFFD."""
        batch = Ragged.from_binary(texts)
        split_mask = _safe_split_mask(batch.values) & self._is_piecewise
        split_mask[batch.offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = Ragged(batch.values, split_offsets).to_binary().dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed(unique_pieces), pa.large_binary())
        ids = Ragged.from_binary(packed.take(pieces.indices), self.dtype)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(split_offsets, batch.offsets)]
        )

    def encode_documents(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text with ``end_id`` appended."""
        ids = self.encode(texts)
        values = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(values, ids.offsets + np.arange(len(ids) + 1))

    def _packed(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        packed = list(map(self._cache.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _PIECES_PER_CALL]
            ids = self.encode_pieces(
                [pieces[i].decode(errors="replace") for i in indices]
            )
            data = ids.values.tobytes()
            byte_offsets = (ids.offsets * ids.values.itemsize).tolist()
            for i, (start, end) in zip(indices, pairwise(byte_offsets)):
                packed[i] = data[start:end]
                if len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH:
                    self._cache[pieces[i]] = packed[i]
        return packed


def unpack_ids(spark: SparkSession, packed: str | Column, dtype: str = "<u4") -> Column:
    """Unpack a binary column of token ids into an integer array. Values must not be null."""

    def unpack(rows: pa.Array) -> pa.Array:
        return Ragged.from_binary(rows, dtype).astype(np.int32).to_lists()

    return make_arrow_udf(spark, unpack, "array<int>")(packed)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag which of the ``len(data) + 1`` byte boundaries can be split without changing any token.

    A split is safe between a visible character and whitespace, between a letter and punctuation,
    and after a single newline. Splits are never adjacent to possible non-ASCII whitespace.
    """
    letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    two_byte_lead = data - np.uint8(0xC3) <= 0xDF - 0xC3
    visible = data - np.uint8(0x21) <= 0x7E - 0x21
    visible[1:] |= two_byte_lead[:-1]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = visible[:-1] & is_white_space(data[1:])
    word_ends = np.flatnonzero(letter[:-1] & ~letter[1:] & visible[1:]) + 1
    split_mask[word_ends] = _IS_PUNCTUATION[data[word_ends]]
    split_mask[2:-1] |= (
        visible[:-2] & (data[1:-1] == ord("\n")) & (letter | two_byte_lead)[2:]
    )
    return split_mask


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is known to be compatible with ``_safe_split_mask``.

    Other tokenizers fall back to encoding whole texts.
    """

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return (
            definition[stage].get(list_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        needs_context = any(
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not (
            needs_context
            or is_white_space(content).any()
            or _safe_split_mask(content).any()
        )

    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            is_supported = not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            normalizes_piecewise = all(
                step in _PIECEWISE_NORMALIZERS for step in normalizers
            )
            is_supported = normalizes_piecewise and pattern == _WORD_PATTERN
        case _:
            is_supported = False
    return is_supported and all(map(is_split_safe, definition["added_tokens"]))
