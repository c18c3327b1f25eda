"""Test substring deduplication against a brute-force index of all sliding windows."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rackgauge.llm import bwt, queries, repeats
from rackgauge.llm.anchors import ShardSizes, shard_windows
from rackgauge.llm.repeats import mark_repeats, remove_repeats
from tests.builders import values
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text

TINY_SHARD_SIZES = ShardSizes(segment_bytes=200, block_bytes=20_000, max_occurrences=4)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120), st.integers(1, 60)
)
def test_bounded_lcp_returns_common_prefix_lengths_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_array = bwt.suffix_array(text, limit)
    prefixes = [
        (bytes(symbols) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert bwt.bounded_lcp(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "sizes"),
    [(50, ShardSizes()), (50, TINY_SHARD_SIZES), (6, TINY_SHARD_SIZES)],
)
def test_spans_match_brute_force_regardless_of_sharding(spark, length, sizes):
    rng = Random(1)
    passage = generate_text(rng, 40)
    original = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(40)
    ]
    texts += [
        corpora.replace_random_words(rng, original, n_edits) for n_edits in range(30)
    ]
    docs = corpora.with_edge_case_rows(texts)
    marked_rows = mark_repeats(make_documents(spark, docs), length, sizes).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeated_spans)))
        for row in marked_rows
    ]
    expected = [
        (*doc, spans)
        for doc, spans in zip(docs, brute_force.repeated_spans(docs, length))
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_only_full_windows_seen_in_an_earlier_document(spark):
    window = generate_text(Random(2), 40).encode("ascii", "ignore").decode()[:50]
    texts = [
        window[:25],
        window[25:],
        f"{window}+{window}",
        f"<{window[:49]}>",
        f"({window})",
    ]
    actual = values(
        remove_repeats(make_documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert actual == list(enumerate([*texts[:-1], "()"]))


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "x" * 60
    docs = [(1, f"é{shared}é"), (2, f"a©{shared}èb"), (3, shared), (4, None), (5, "")]
    input_df = corpora.with_conflicting_columns(make_documents(spark, docs))
    deduplicated_df = remove_repeats(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        docs[0],
        (2, "ab"),
        (4, None),
        (5, ""),
    ]
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_sharding_avoids_skew_from_frequent_passage_and_prunes_unique_text(spark):
    rng = Random(3)
    passage = generate_text(rng, 20)
    docs_df = make_documents(
        spark, ((n, f"{generate_text(rng, 200)} {passage}") for n in range(400))
    )
    texts_df = docs_df.select(
        "doc_id", F.lit(0).cast("long").alias("variant"), docs_df.text.cast("binary")
    )
    sharded_df = shard_windows(
        texts_df, 50, ShardSizes(block_bytes=50_000, max_occurrences=32)
    )
    shard_bytes = values(
        sharded_df.groupBy("shard").agg(F.sum(F.length("bytes")).alias("n")), "n"
    )
    assert max(shard_bytes) < sum(shard_bytes) / 5
    assert sum(shard_bytes) < sum(values(docs_df, "n_chars")) / 3


@pytest.mark.parametrize("block_bytes", [8_000, 200_000])
def test_frequent_passage_boundaries_are_stored_as_runs(
    spark, monkeypatch, block_bytes
):
    rng = Random(4)
    stored_dfs = {}
    original_store = repeats.store
    passage = generate_text(rng, 12)
    # Use a random prefix and suffix so that each occurrence has a unique context.
    texts = (
        rng.randbytes(20).hex() + passage + rng.randbytes(20).hex() for _ in range(300)
    )
    docs = list(enumerate(texts))
    monkeypatch.setattr(
        repeats,
        "store",
        lambda df, name: stored_dfs.setdefault(name, original_store(df, name)),
    )
    sizes = ShardSizes(block_bytes=block_bytes, max_occurrences=64)
    marked_rows = sorted(mark_repeats(make_documents(spark, docs), 50, sizes).collect())
    actual = [list(map(tuple, row.repeated_spans)) for row in marked_rows]
    assert actual == list(brute_force.repeated_spans(docs, 50))
    assert stored_dfs["repeats"].count() < 10 * len(docs)
    assert stored_dfs["crowded-anchors"].isEmpty() == (block_bytes == 200_000)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_deduplication(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(docs, brute_force.repeated_spans(docs, 50)):
        removed = {offset for span in spans for offset in range(*span)}
        encoded = text.encode()
        kept_bytes = bytes(
            byte for offset, byte in enumerate(encoded) if offset not in removed
        )
        expected.append(
            (
                doc_id,
                len(encoded),
                len(removed),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = queries.find_repeated_substrings(spark, data_dir)
    assert (
        values(result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
