"""Test encoding, decoding and token files against the tokenizers library."""

import json
import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rackgauge.llm import queries
from rackgauge.llm.bpe import BpeCodec, BpeTokenizer, merge_symbols
from rackgauge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rackgauge.llm.token_files import read_token_files, write_token_files
from rackgauge.llm.tokens import TextEncoder, get_tokenizer_path, unpack_ids
from rackgauge.session import temporary_settings
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text

FRAGMENTS = [*"aZ9é×Σİ温😀.,'|>=_ \n\t\r\x0b\x1c\x85\xa0 ̸́", "the", "'s", "'ll"]
FRAGMENTS += ["  ", "<|endoftext|>", "<|startoftext|>"]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_modified_tokenizer(tmp_path, section, **overrides):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config[section] |= overrides
    (tmp_path / "changed.json").write_text(json.dumps(config))
    return str(tmp_path / "changed.json")


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return Tokenizer.from_file(path), TextEncoder(path), BpeCodec(path)


@pytest.fixture(scope="module")
def docs():
    rng = Random(1)
    return corpora.with_edge_case_rows(
        generate_text(rng, rng.randrange(200)) for _ in range(40)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_encoders_and_decoder_match_reference_tokenizer(encoders, texts):
    reference, encoder, codec = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts)).astype(np.int32)
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert merge_symbols([1, 2, 3], merges) == [123]
    assert merge_symbols([1, 1, 1], merges) == [11, 1]
    assert merge_symbols([1] * 200_000, merges) == [11] * 100_000
    assert merge_symbols([], merges) == []


def test_text_is_not_split_when_tokenizer_may_merge_across_words(tmp_path):
    path = write_modified_tokenizer(tmp_path, "pre_tokenizer", add_prefix_space=True)
    text = "one, two\nthree"
    expected = Tokenizer.from_file(path).encode(text).ids
    assert TextEncoder(path).encode(pa.array([text]))[0].tolist() == expected


def test_unsupported_options_raise_value_error(tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(write_modified_tokenizer(tmp_path, "model", dropout=0.5))


def test_byte_level_encoding_round_trips_and_decoding_skips_unknown_ids(spark, docs):
    tokenizer = BpeTokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER))
    with_unknown_ids = F.concat(tokenizer.encode("text"), F.lit([-5, None, 10**6]))
    decoded_df = make_documents(spark, docs).withColumn(
        "text", tokenizer.decode(with_unknown_ids)
    )
    assert values(decoded_df, "doc_id", "text") == sort_rows(
        (i, text or "") for i, text in docs
    )
    assert spark.range(1).select(
        tokenizer.decode(F.lit(None).cast("array<int>"))
    ).first() == ("",)
    assert make_documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_token_files_store_all_documents_in_order_and_support_memory_mapping(
    spark, docs, tmp_path
):
    output_dir = tmp_path / "a corpus"
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        input_df = corpora.with_conflicting_columns(make_documents(spark, docs))
        write_token_files(input_df, str(output_dir), encoder, end_id=7)
    stored_df = read_token_files(spark, str(output_dir)).withColumn(
        "ids", unpack_ids(spark, "packed_ids")
    )
    starts, doc_ids, ids = zip(*values(stored_df, "start", "doc_id", "ids"))

    expected = reference_token_ids(BYTE_TOKENIZER, (text for _, text in docs))
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (d[0], [*e, 7]) for d, e in zip(docs, expected)
    )
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(docs)]
    assert list(starts) == [0, *accumulate(map(len, ids[:-1]))]

    shards = pq.read_table(output_dir / "index").sort_by("shard").to_pylist()
    assert len(shards) > 1
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard['name']}.tokens", "<u2", "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        assert shard["token_base"] == starts[shard["doc_base"]]
        assert tokens[: offsets[1]].tolist() == ids[shard["doc_base"]]
        assert offsets[-1] == len(tokens)


def test_reader_ignores_files_from_failed_task_attempts(spark, tmp_path):
    class FlakyTokenId:
        def __array__(self, dtype=None, copy=None):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            return np.array(0, dtype)

    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    docs_df = make_documents(spark, [(1, "one"), (2, "two")])
    write_token_files(docs_df, str(tmp_path), encoder, end_id=FlakyTokenId())
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert values(read_token_files(spark, str(tmp_path)), "doc_id", "start") == [
        (1, 0),
        (2, 2),
    ]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    write_token_files(make_documents(spark, []), str(tmp_path), encoder, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_digests_match_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = queries.read_table(spark, data_dir, "documents")
    doc_ids, texts = zip(*values(docs_df, "doc_id", "text"))

    ids = [
        np.array([*row, 0], "<u4") for row in reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    expected = zip(
        doc_ids, [0, *accumulate(map(len, ids))], map(len, ids), map(zlib.crc32, ids)
    )
    summary_df = queries.write_and_summarize_token_files(spark, data_dir)
    assert values(summary_df, "doc_id", "start", "n_tokens", "ids_crc32") == list(
        expected
    )

    ids = reference_token_ids(WORD_TOKENIZER, texts)
    decoded = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).decode_batch(
        ids, False
    )
    id_digests = (sha256(np.array(row, "<u4")).hexdigest() for row in ids)
    text_digests = (sha256(text.encode()).hexdigest() for text in decoded)
    digests_df = queries.compute_bpe_digests(spark, data_dir)
    assert values(digests_df, *digests_df.columns) == list(
        zip(doc_ids, map(len, ids), id_digests, text_digests)
    )
