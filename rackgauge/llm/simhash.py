"""SimHash fingerprints (Charikar, 2002): similar texts have a small Hamming distance."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from rackgauge.llm.runtime import make_arrow_udf, utf8
from rackgauge.llm.words import find_words

N_BITS = 128

_LENGTH_BITS = 4
_MAX_WEIGHTED_LENGTH = 10
# Lookup table by byte value: +1 for each set bit and -1 for each unset bit.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def with_fingerprint(docs: DataFrame, n_bits: int = N_BITS) -> DataFrame:
    """Add ``fingerprint``: a SimHash of ``n_bits`` (a multiple of 64) as a lowercase hex string.

    Each distinct word in the text, after ASCII lowercasing, casts a weighted vote for the bits of
    its hash. The weight is its capped length, since longer words are more informative, times
    ``1 + floor(log2(count))``. Ties resolve to 0, so a text with no words hashes to all zeros. The
    fingerprint depends only on the text, so it can be compared across corpora.
    """
    return _with_fingerprints(docs, {"fingerprint": "text"}, n_bits)


def hamming_similarity(
    left: str | Column, right: str | Column, n_bits: int = N_BITS
) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""

    def parse_chunk(fingerprint: str | Column, position: int) -> Column:
        return F.conv(F.substring(fingerprint, position, 8), 16, 10).cast("long")

    positions = range(1, n_bits // 4, 8)
    return (
        1
        - sum(
            F.bit_count(parse_chunk(left, p).bitwiseXOR(parse_chunk(right, p)))
            for p in positions
        )
        / n_bits
    )


def compare_texts(
    docs: DataFrame, others: Mapping[str, str], n_bits: int = N_BITS
) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as later revisions.

    ``others`` maps a NAME to a column. Adds ``fingerprint`` and, for each entry,
    ``NAME_fingerprint`` and the Hamming similarity ``near_NAME``.
    """
    text_columns = {"fingerprint": "text"} | {
        f"{n}_fingerprint": col for n, col in others.items()
    }
    similarities = {
        f"near_{n}": hamming_similarity("fingerprint", f"{n}_fingerprint", n_bits)
        for n in others
    }
    return _with_fingerprints(docs, text_columns, n_bits).withColumns(similarities)


def _with_fingerprints(
    docs: DataFrame, text_columns: Mapping[str, str], n_bits: int
) -> DataFrame:
    if n_bits <= 0 or n_bits % 64:
        raise ValueError("n_bits must be a positive multiple of 64")
    simhash_udf = make_arrow_udf(
        docs.sparkSession, lambda batch: _compute_simhashes(batch, n_bits), "string"
    )
    return docs.withColumns(
        {name: simhash_udf(utf8(col)) for name, col in text_columns.items()}
    )


def _compute_simhashes(texts: pa.Array, n_bits: int) -> pa.Array:
    words = find_words(texts)
    word_hashes = words.hashes(fold_case=True)
    lengths = np.minimum(words.ends - words.starts, _MAX_WEIGHTED_LENGTH).view(
        np.uint64
    )
    terms, counts = Ragged(
        word_hashes.values << _LENGTH_BITS | lengths, word_hashes.offsets
    ).tally()
    # Integer-valued weights sum exactly, regardless of order or batching.
    weights = (terms.values % 2**_LENGTH_BITS).astype(np.float64) * np.frexp(counts)[1]
    bin_offsets = terms.owners * 256
    hashes = terms.values
    votes = []
    for _ in range(n_bits // 64):
        hashes = mix64(hashes + GOLDEN_GAMMA)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            histogram = np.bincount(bin_offsets + byte, weights, 256 * len(terms))
            votes.append(histogram.reshape(-1, 256) @ _SIGNS)
    packed = np.packbits(np.hstack(votes) > 0, axis=1)
    return pa.array([row.tobytes().hex() for row in packed], pa.string())
