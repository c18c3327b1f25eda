"""Exact substring deduplication: remove text that already occurs in an earlier document.

A corpus is too large to index on one machine, so it is sharded to colocate identical windows
(``anchors``). Each shard builds a suffix array and a Burrows-Wheeler transform, and computes common
prefixes up to the minimum length (``bwt``). Suffixes that share a prefix of that length start with
the same window, and all occurrences outside the earliest document are duplicates.

Frequent anchors are salted to spread their windows over many shards. The first occurrences left
after deduplicating each shard are reshuffled and searched the same way in a second pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackgauge.llm.anchors import ShardSizes, split_by_anchor, shard_windows
from rackgauge.llm.arrays import Ragged, concat_ranges
from rackgauge.llm.bwt import min_label_by_prefix
from rackgauge.llm.runtime import (
    make_arrow_udf,
    shard_count,
    hash_shard,
    store,
    summary,
    utf8,
)

_MATCH_SCHEMA = (
    "doc_id long, variant long, start long, end long, anchor long, bytes binary"
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def mark_repeats(
    docs: DataFrame, min_length: int = 50, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges duplicated from an earlier document.

    A byte is repeated if it is in a substring of ``min_length`` bytes that also occurs in a text
    with a smaller ``doc_id``. Spans are sorted and half-open, with a ``start`` and an ``end``.
    Rows with the same id are not matched against each other, and rows with a null id are excluded
    from matching. Null, empty and short texts have no spans.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    # The text hash distinguishes different texts that share an id.
    text_hash = F.xxhash64(utf8("text")).alias("variant")
    keyed = docs.select(
        F.col("doc_id").cast("long"), text_hash, F.struct("*").alias("row")
    )
    texts = keyed.select("doc_id", "variant", utf8("row.text").alias("text")).dropna()
    matches = store(
        _search_shards(shard_windows(texts, min_length, sizes), min_length), "repeats"
    )
    spans = summary(
        _merge_spans(_resolve_salted_matches(matches, min_length, sizes)), "spans"
    )
    marked = F.col("row").withField(
        "repeated_spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
    joined = keyed.join(spans, ["doc_id", "variant"], "left")
    return joined.select(marked.alias("row")).select("row.*")


def with_kept_bytes(marked: DataFrame) -> DataFrame:
    """Add ``kept_bytes``: the exact bytes outside ``repeated_spans``, possibly invalid UTF-8."""
    return marked.withColumn(
        "kept_bytes", _strip_repeated_spans(marked, whole_characters=False)
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 50, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove the ``mark_repeats`` spans from ``text``, along with any characters they split.

    Documents whose text is removed entirely are dropped. Documents with no spans are unchanged.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    marked = mark_repeats(docs.select("doc_id", "text", passthrough), min_length, sizes)
    stripped = marked.withColumn(
        "rest", _strip_repeated_spans(marked, whole_characters=True).cast("string")
    )
    is_unchanged = F.size("repeated_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("rest"))
    remaining = stripped.filter(is_unchanged | (F.col("rest") != ""))
    return remaining.select(
        F.col("others").withField("text", text).alias("row")
    ).select("row.*")


def _search_shards(chunks: DataFrame, length: int) -> DataFrame:
    return chunks.groupBy("shard").applyInArrow(
        lambda rows: _search_shard(rows, length), _MATCH_SCHEMA
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find a shard's duplicate spans and its first occurrences of salted windows.

    The salted windows are returned as runs that share an ``anchor``, each with its ``bytes``.
    """
    chunks = Ragged.from_binary(shard["bytes"])
    windows = concat_ranges(chunks.offsets[:-1], chunks.lengths - length + 1)
    byte_to_chunk = chunks.owners
    doc_ids = np.full(len(byte_to_chunk), np.iinfo(np.int64).max)
    doc_ids[windows] = shard["doc_id"].to_numpy()[byte_to_chunk[windows]]
    is_duplicate = (
        min_label_by_prefix(chunks.values, length, doc_ids)[windows] < doc_ids[windows]
    )

    def merge_windows(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_run_start = np.diff(positions, prepend=-2) > 1
        return positions[is_run_start], positions[np.roll(is_run_start, -1)] + length

    def build_matches(
        starts: np.ndarray, ends: np.ndarray, **extra_columns: pa.Array
    ) -> pa.Table:
        chunk_ids = byte_to_chunk[starts]
        shift = shard["offset"].to_numpy()[chunk_ids] - chunks.offsets[chunk_ids]
        keys = {name: shard[name].take(chunk_ids) for name in ("doc_id", "variant")}
        return pa.table(
            {**keys, "start": starts + shift, "end": ends + shift, **extra_columns}
        )

    first_seen = windows[~is_duplicate]
    unresolved = merge_windows(
        first_seen[shard["is_salted"].to_numpy()[byte_to_chunk[first_seen]]]
    )
    starts, ends, anchors = split_by_anchor(chunks, *unresolved, length)
    run_bytes = chunks.cut(starts, ends - starts).to_binary()
    salted_runs = build_matches(starts, ends, anchor=pa.array(anchors), bytes=run_bytes)
    duplicates = build_matches(*merge_windows(windows[is_duplicate]))
    return pa.concat_tables([duplicates, salted_runs], promote_options="default")


def _resolve_salted_matches(
    matches: DataFrame, length: int, sizes: ShardSizes
) -> DataFrame:
    """Compare salted windows' first occurrences across shards, and return all duplicate spans.

    Runs with the same anchor go to one shard. If they would exceed the shard size, such as at the
    boundary of a common line whose context always differs, their windows are compared individually.
    """
    runs = matches.filter(F.col("anchor").isNotNull())
    n_bytes = F.col("end") - F.col("start")
    anchor_sizes = runs.groupBy("anchor").agg(F.sum(n_bytes).alias("load"))
    hot_anchors = anchor_sizes.filter(F.col("load") > sizes.shard_bytes).select(
        "anchor"
    )
    hot_anchors = F.broadcast(store(hot_anchors, "crowded-anchors"))

    chunks = runs.join(hot_anchors, "anchor", "anti").select(
        hash_shard(shard_count(runs, n_bytes, sizes.shard_bytes), "anchor").alias(
            "shard"
        ),
        F.lit(False).alias("is_salted"),
        "doc_id",
        "variant",
        F.col("start").alias("offset"),
        "bytes",
    )
    window_offset = F.explode(F.sequence(F.lit(0), (n_bytes - length).cast("int")))
    duplicate_windows = (
        runs.join(hot_anchors, "anchor", "semi")
        .withColumn("skipped", window_offset)
        .withColumn("bytes", F.substring("bytes", F.col("skipped") + 1, F.lit(length)))
        .withColumn("start", F.col("start") + F.col("skipped"))
        .withColumn("earliest", F.min("doc_id").over(Window.partitionBy("bytes")))
        .filter("doc_id > earliest")
        .withColumn("end", F.col("start") + length)
    )
    parts = (
        matches.filter(F.isnull("anchor")),
        _search_shards(chunks, length),
        duplicate_windows,
    )
    return reduce(
        DataFrame.union,
        (df.select("doc_id", "variant", "start", "end") for df in parts),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per text."""
    window_spec = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "variant", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "variant")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _strip_repeated_spans(marked: DataFrame, whole_characters: bool) -> Column:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        parts = (text[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    def strip_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    return make_arrow_udf(marked.sparkSession, strip_batch, "binary")(
        utf8("text"), "repeated_spans"
    )
