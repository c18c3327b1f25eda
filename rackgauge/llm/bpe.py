"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

This module implements merging and decoding. Only normalization and pre-tokenization are delegated
to the library, so that the Unicode tables match those the tokenizer file was built with.
"""

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from rackgauge.llm.arrays import Ragged, prefix_sums
from rackgauge.llm.runtime import make_arrow_udf, utf8
from rackgauge.llm.tokens import TextEncoder

# Maps a pair of token IDs to (merge rank, merged token ID).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_DELETED = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
# Bytes that map to themselves in byte-level vocabularies. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def merge_symbols(word: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in ascending rank order, leftmost first, in O(n log n).

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. An entry
    becomes stale when another merge consumes one of its symbols, and is skipped when popped.
    """
    symbols = [_DELETED, *word, _DELETED]
    prev_links = list(range(-1, len(symbols) - 1))
    next_links = list(range(1, len(symbols) + 1))
    queue = [
        (merges[pair], left)
        for left, pair in enumerate(pairwise(word), 1)
        if pair in merges
    ]
    heapify(queue)
    while queue:
        merge, left = heappop(queue)
        right = next_links[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        merged_id = merge[1]
        prev_index = prev_links[left]
        next_index = next_links[right]
        symbols[left], symbols[right] = merged_id, _DELETED
        next_links[left], prev_links[next_index] = next_index, left
        if candidate := merges.get((symbols[prev_index], merged_id)):
            heappush(queue, (candidate, prev_index))
        if candidate := merges.get((merged_id, symbols[next_index])):
            heappush(queue, (candidate, left))
    return [symbol for symbol in symbols if symbol != _DELETED]


class BpeCodec(TextEncoder):
    """A byte-level or end-of-word-suffix BPE tokenizer. Other options raise ``ValueError``."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        definition = json.loads(self.definition)
        model = definition["model"]
        decoder = (definition["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"{path} must hold a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The {decoder} decoder of {path} is not supported")
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option] for token in definition["added_tokens"] for option in options
        ):
            raise ValueError(f"The added tokens of {path} must match literally")
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = model["vocab"].get(model.get("unk_token"))
        self._decodes_bytes = decoder == "ByteLevel"

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        encodings = list(map(self.encode_piece, pieces))
        ids = np.fromiter(chain.from_iterable(encodings), self.dtype)
        return Ragged(ids, prefix_sums(np.fromiter(map(len, encodings), np.int64)))

    def encode_piece(self, piece: str) -> list[int]:
        """Encode a piece of text, mapping added tokens directly to their IDs.

        Out-of-vocabulary symbols map to the unknown token, or are dropped if there is none.
        """
        normalizer, splitter = self._preparation
        vocabulary, merges = self._model
        ids = []
        for part in self._added_pattern.split(piece):
            if part in self._added:
                ids.append(self._added[part])
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            words = (
                [word for word, _ in splitter.pre_tokenize_str(part)]
                if splitter
                else [part]
            )
            for word in filter(None, words):
                chars = [*word[:-1], word[-1] + self._word_end]
                symbols = [vocabulary.get(char, self._unknown) for char in chars]
                ids += merge_symbols(
                    [symbol for symbol in symbols if symbol is not None], merges
                )
        return ids

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token IDs to text, joining tokens with spaces if no decoder is configured."""
        token_bytes, in_vocab = self._strings
        is_valid = in_vocab[np.clip(ids.values, -1, self.n_ids)]
        offsets = prefix_sums(is_valid)[ids.offsets]
        tokens = pa.LargeListArray.from_arrays(
            offsets, token_bytes.take(ids.values[is_valid])
        )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(tokens, separator).to_numpy(zero_copy_only=False)
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _preparation(self) -> tuple:
        return self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _model(self) -> tuple[dict[str, int], Merges]:
        model = json.loads(self.definition)["model"]
        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return ids, {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }

    @cached_property
    def _strings(self) -> tuple[pa.Array, np.ndarray]:
        """Token bytes and a validity mask, indexed by ID. Both end with an invalid-ID sentinel."""
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        byte_decoder |= {
            chr(code): byte for code, byte in enumerate(non_printable, 0x100)
        }
        tokens: list[bytes | None] = [None] * (self.n_ids + 1)
        for token, token_id in (self._model[0] | self._added).items():
            byte_level = self._decodes_bytes and all(
                char in byte_decoder for char in token
            )
            tokens[token_id] = (
                bytes(map(byte_decoder.get, token)) if byte_level else token.encode()
            )
        return pa.array(tokens, pa.large_binary()), np.array(
            [t is not None for t in tokens]
        )


class BpeTokenizer:
    """Column functions that encode and decode with the tokenizer file at ``path``.

    Rows are processed independently, so duplicates are preserved and no shuffle is needed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._codec = spark.sparkContext.broadcast(BpeCodec(path))

    def encode(self, text: str | Column) -> Column:
        """Encode the full text as an array of token IDs, which is empty for null or empty text."""
        codec = self._codec

        def encode(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts).astype(np.int32).to_lists()

        return make_arrow_udf(self._spark, encode, "array<int>")(utf8(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of token IDs to text, skipping nulls and out-of-vocabulary IDs."""
        codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(Ragged.from_lists(id_lists, missing=-1))

        return make_arrow_udf(self._spark, decode, "string")(ids)

    def encode_and_decode(self, text: str | Column) -> Column:
        """Encode and decode text in a single UDF to inspect the tokenizer's round-trip output.

        Returns a struct of ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
        """
        codec = self._codec
        fields = ["packed_ids", "decoded"]

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts).astype("<i4")
            return pa.StructArray.from_arrays(
                [ids.to_binary(), codec.value.decode(ids)], fields
            )

        return make_arrow_udf(
            self._spark, round_trip, "packed_ids binary, decoded string"
        )(utf8(text))
