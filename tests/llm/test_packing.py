"""Test length buckets against exhaustive search, and batches against their source documents."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rackgauge.llm import queries
from rackgauge.llm.packing import (
    assign_batches,
    optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from rackgauge.llm.tokens import TextEncoder, get_tokenizer_path
from rackgauge.session import temporary_settings
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(queries.BYTE_TOKENIZER))


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def make_sequences(spark, n_tokens):
    df = spark.range(500).toDF("doc_id")
    return df.withColumns({"token_start": F.lit(0), "n_tokens": n_tokens})


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 99), st.integers(1, 50), min_size=1, max_size=9),
    st.data(),
)
def test_optimal_boundaries_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, len(histogram)))
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*inner, max_length] for inner in combinations(shorter_lengths, n_buckets - 1)
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) == n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, c) for c in candidates
    )
    assert optimal_boundaries(histogram, 20) == sorted(histogram)


def test_packs_each_token_once_and_fills_batches_to_token_budget(spark, encoder):
    rng = Random(1)
    docs = corpora.with_edge_case_rows(
        generate_text(rng, rng.randrange(80)) for _ in range(200)
    )
    input_df = corpora.with_conflicting_columns(make_documents(spark, docs))
    packed_df = pack_documents(
        input_df, encoder, 9, max_length=128, n_buckets=5, token_budget=500
    )

    tokenizer = TextEncoder(get_tokenizer_path(queries.BYTE_TOKENIZER)).tokenizer
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 9]) for doc_id, text in docs
    ]
    chunks = [
        (i, pos, ids[pos : pos + 128])
        for i, ids in encoded
        for pos in range(0, len(ids), 128)
    ]
    assert values(packed_df, "doc_id", "token_start", "token_ids") == sort_rows(chunks)

    boundaries = optimal_boundaries(Counter(len(ids) for *_, ids in chunks), 5)
    batches = sorted(build_padded_batches(packed_df, pad_id=-1).collect())
    batch_sizes = defaultdict(list)
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    for batch in batches:
        batch_sizes[batch.padded_length].append(len(batch.input_ids))
        for ids, length in zip(batch.input_ids, batch.lengths, strict=True):
            assert (
                len(ids)
                == batch.padded_length
                == min(b for b in boundaries if b >= length)
            )
            assert ids[length:] == [-1] * (len(ids) - length)
    for length, (*full_sizes, last_size) in batch_sizes.items():
        assert set(full_sizes) <= {500 // length}
        assert last_size <= 500 // length


def test_batch_assignment_of_tied_lengths_is_independent_of_partitioning(spark):
    tied_df = corpora.with_conflicting_columns(make_sequences(spark, F.lit(10)))
    assigned_df = assign_batches(tied_df, 4, 100)
    assignments = values(assigned_df, "batch_id", "slot", "doc_id")
    assert [assignment[:2] for assignment in assignments] == [
        divmod(n, 10) for n in range(500)
    ]
    corpora.assert_conflicting_columns_preserved(assigned_df, "bucket")
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "7"}, override=True
    ):
        reassigned_df = assign_batches(tied_df.repartition(5), 4, 100)
        assert values(reassigned_df, "batch_id", "slot", "doc_id") == assignments


def test_sequences_that_fit_no_batch_raise_value_error(spark):
    with pytest.raises(ValueError, match="400 sequences"):
        assign_batches(make_sequences(spark, F.col("doc_id")), 4, 100)


def test_empty_input_returns_no_batches(spark, encoder):
    assert pack_documents(make_documents(spark, []), encoder, 0).collect() == []


def test_query_packs_all_documents_with_low_padding_overhead(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    packed_pdf = queries.pack_sequences(spark, data_dir).toPandas()
    assert (
        packed_pdf.doc_id.nunique()
        == queries.read_table(spark, data_dir, "documents").count()
    )
    assert packed_pdf.padded_length.sum() < 1.08 * packed_pdf.n_tokens.sum()
