"""Partition a corpus into small shards so that identical byte windows are co-located.

Each window's *anchor* is a substring selected by content alone (a minimizer), so identical windows
have the same anchor and adjacent windows usually share one. Anchors are counted across the corpus.
Windows whose anchor occurs in only one place can't be duplicates and are filtered out. The rest are
sharded by their anchor's *home*: the minimum ID hash of the segments that contain it. All anchors
of a duplicated passage have the same home, so the passage is shuffled as one contiguous piece.

To limit skew, occurrences of frequent anchors are salted across shards and flagged ``is_salted``.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
)
from rackgauge.llm.runtime import prepare_workers, shard_count, hash_shard

_CACHED_POSITIONS = 2**15
_SHARDS_PER_BLOCK = 4

# Anchors are shuffled as packed binary arrays, one row per (text block, anchor bucket) pair.
_ANCHOR_SCHEMA = "block long, bucket long, checks binary, homes binary, counts binary"
_PIECE_SCHEMA = "shard long, is_salted boolean, doc_id long, variant long, offset long, bytes binary"


class ShardSizes(NamedTuple):
    """Partition size settings. They bound memory usage and never affect results.

    Texts are split into segments of ``segment_bytes`` and read in blocks of ``block_bytes``.
    ``max_occurrences`` is the approximate limit on occurrences of one anchor per shard.
    """

    segment_bytes: int = 4096
    block_bytes: int = 4 * 2**20
    max_occurrences: int = 512

    @property
    def shard_bytes(self) -> int:
        """Target number of text bytes per shard."""
        return -(-self.block_bytes // _SHARDS_PER_BLOCK)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive window positions in a block that share the same anchor key."""

    starts: np.ndarray
    ends: np.ndarray
    segments: np.ndarray
    keys: np.ndarray


def shard_windows(texts: DataFrame, length: int, sizes: ShardSizes) -> DataFrame:
    """Return pieces of ``texts`` covering every potentially duplicated window of ``length`` bytes.

    Each piece has its source ``doc_id``, ``variant`` and ``offset``, its ``bytes`` and a ``shard``.
    Unless ``is_salted`` is true, all duplicates of its windows are in the same shard.
    """
    prepare_workers(texts.sparkSession)
    n_bytes = F.length("text").cast("long")
    n_blocks = shard_count(texts, n_bytes, sizes.block_bytes)
    offsets = F.sequence(F.lit(0), n_bytes - length, F.lit(sizes.segment_bytes))
    start = (F.col("offset") + 1).cast("int")
    segments = (
        texts.withColumn("offset", F.explode(F.when(n_bytes >= length, offsets)))
        .withColumn(
            "bytes", F.substring("text", start, F.lit(sizes.segment_bytes + length - 1))
        )
        .withColumn("block", hash_shard(n_blocks, "doc_id", "variant", "offset"))
        .drop("text")
    )
    repeated_anchors = (
        segments.groupBy("block")
        .applyInArrow(
            lambda block: _list_anchors(block, length, n_blocks), _ANCHOR_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_filter_repeated_anchors, _ANCHOR_SCHEMA)
    )
    split = partial(
        _split_into_pieces, length=length, n_blocks=n_blocks, most=sizes.max_occurrences
    )
    cogrouped = segments.groupBy("block").cogroup(repeated_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, anchors: split(block, anchors), _PIECE_SCHEMA
    )


def split_by_anchor(
    text: Ragged, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans of ``text`` at anchor changes and return the new starts, ends and anchor keys."""
    spans = text.cut(starts, ends - starts)
    runs = _find_runs(spans, length, n_buckets=2**31)
    shift = (starts - spans.offsets[:-1])[runs.segments]
    return runs.starts + shift, runs.ends + shift + length - 1, runs.keys


def _list_anchors(block: pa.Table, length: int, n_buckets: int) -> pa.Table:
    """Return a block's distinct anchors with their block-local home (minimum hash) and count."""
    runs = _find_runs(Ragged.from_binary(block["bytes"]), length, n_buckets)
    order = np.argsort(runs.keys)
    keys = runs.keys[order]
    segments = runs.segments[order]
    starts = np.flatnonzero(run_start_mask(keys))
    homes = np.minimum.reduceat(_hash_segment_ids(block)[segments], starts)
    in_one_segment = np.minimum.reduceat(segments, starts) == np.maximum.reduceat(
        segments, starts
    )
    counts = np.where(in_one_segment, 1, np.diff(starts, append=len(keys)))
    return _pack(
        np.full(len(starts), block["block"][0].as_py()), keys[starts], homes, counts
    )


def _filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's repeated anchors with their corpus-wide home and count."""
    blocks, keys, homes, counts = _unpack(bucket)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    group_sizes = np.diff(group_starts, append=len(keys))
    totals = np.minimum(np.add.reduceat(counts[order], group_starts), 2**32 - 1)
    homes[order] = np.repeat(
        np.minimum.reduceat(homes[order], group_starts), group_sizes
    )
    counts[order] = np.repeat(totals, group_sizes)
    is_repeated = counts > 1
    return _pack(
        blocks[is_repeated], keys[is_repeated], homes[is_repeated], counts[is_repeated]
    )


def _split_into_pieces(
    block: pa.Table, anchors: pa.Table, length: int, n_blocks: int, most: int
) -> pa.Table:
    text = Ragged.from_binary(block["bytes"])
    runs = _find_runs(text, length, n_blocks)
    _, keys, homes, counts = _unpack(anchors.sort_by("bucket"))
    key_indices = np.searchsorted(keys, runs.keys)
    is_repeated = np.append(keys, -1)[key_indices] == runs.keys
    starts, ends, segments, _ = (column[is_repeated] for column in runs)
    homes = homes[key_indices[is_repeated]]
    counts = counts[key_indices[is_repeated]]

    # Round up to a power of two so small count differences within a passage don't change the salt.
    n_salts = np.exp2(np.ceil(np.log2(np.maximum(counts / most, 1)))).astype(np.int64)
    salts = _hash_segment_ids(block)[segments] % n_salts
    shards = mix64((salts << 32 | homes).view(np.uint64)) % (
        n_blocks * _SHARDS_PER_BLOCK
    )
    is_salted = n_salts > 1

    is_start = run_start_mask(shards, is_salted) | (starts != np.roll(ends, 1))
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    segments = segments[is_start]
    return pa.table(
        {
            "shard": shards[is_start].view(np.int64),
            "is_salted": is_salted[is_start],
            "doc_id": block["doc_id"].take(segments),
            "variant": block["variant"].take(segments),
            "offset": block["offset"].to_numpy()[segments]
            + starts
            - text.offsets[segments],
            "bytes": text.cut(starts, ends - starts + length - 1).to_binary(),
        }
    )


def _find_runs(text: Ragged, length: int, n_buckets: int) -> _AnchorRuns:
    """Find anchor runs, keyed by bucket plus 32 hash bits. Collisions only affect performance."""
    anchor_length = max(min(length, 8), length * 3 // 5)
    words = sliding_uint64(text.values)
    anchors = _minimizers(words, min(anchor_length, 8), length - anchor_length + 1)
    window_ends = text.offsets[1:] - length + 1
    is_boundary = run_start_mask(anchors)
    is_boundary[text.offsets[:-1]] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = boundaries[:-1], boundaries[1:]
    segments = Ragged(starts, np.searchsorted(starts, text.offsets)).owners
    in_bounds = starts < window_ends[segments]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    segments = segments[in_bounds]

    hashes = np.zeros(len(starts), np.uint64)
    positions = anchors[starts].astype(np.int64)
    for i in range(0, anchor_length, 8):
        hashes = mix64(
            hashes + (words[positions + i] << 8 * max(i + 8 - anchor_length, 0))
        )
    keys = (
        ((hashes >> 32) * np.uint64(n_buckets) >> 32) << 32 | hashes & 2**32 - 1
    ).view(np.int64)
    is_start = run_start_mask(keys, segments)
    return _AnchorRuns(
        starts[is_start],
        ends[np.roll(is_start, -1)],
        segments[is_start],
        keys[is_start],
    )


def _minimizers(words: np.ndarray, n_bytes: int, width: int) -> np.ndarray:
    """Return the leftmost position with the minimum ``n_bytes`` hash in each ``width`` window."""
    positions = np.zeros(len(words), np.uint32)
    for start in range(0, len(words) - width + 1, _CACHED_POSITIONS):
        keys = words[start : start + _CACHED_POSITIONS + width - 1] << 8 * (8 - n_bytes)
        keys *= GOLDEN_GAMMA
        keys &= 2**64 - 2**32
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            keys = np.minimum(keys[:-step], keys[step:])
            current_width += step
        positions[start : start + len(keys)] = keys
    return positions


def _hash_segment_ids(block: pa.Table) -> np.ndarray:
    """Return a 32-bit hash of each segment's ``doc_id`` and ``offset``."""
    doc_ids, offsets = (
        block[name].to_numpy().view(np.uint64) for name in ("doc_id", "offset")
    )
    return (mix64(doc_ids * GOLDEN_GAMMA + offsets) >> 32).view(np.int64)


def _pack(
    blocks: np.ndarray, keys: np.ndarray, homes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    buckets = keys >> 32
    group_starts = np.flatnonzero(run_start_mask(blocks, buckets))
    offsets = np.append(group_starts, len(keys))
    columns = {"checks": keys, "homes": homes, "counts": counts}
    packed = {
        name: Ragged(c, offsets).astype("<u4").to_binary()
        for name, c in columns.items()
    }
    return pa.table(
        {"block": blocks[group_starts], "bucket": buckets[group_starts], **packed}
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    names = ("checks", "homes", "counts")
    hashes, homes, counts = (
        Ragged.from_binary(table[n], "<u4").astype(np.int64) for n in names
    )
    blocks, buckets = (
        np.repeat(table[n].to_numpy(), hashes.lengths) for n in ("block", "bucket")
    )
    return blocks, buckets << 32 | hashes.values, homes.values, counts.values
