"""Test the pipeline on a synthetic corpus with defects targeting each stage."""

from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rackgauge.llm.queries import BYTE_TOKENIZER, read_table
from rackgauge.llm.tokens import get_tokenizer_path
from rackgauge.session import create_local_df
from rackgauge.sources.scratch import materialize
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import make_documents, replace_random_words, generate_text


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(docs, quality_labels):
        docs_df = corpora.with_conflicting_columns(make_documents(spark, docs))
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        rows = [
            {"doc_id": doc_id, "quality": quality}
            for doc_id, quality in quality_labels.items()
        ]
        labels_df = create_local_df(spark, rows, "doc_id long, quality int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_removes_only_its_target_defects(spark, write_tables):
    rng = Random(1)
    passage = generate_text(rng, 60)
    clean = {n: generate_text(rng, 150) for n in range(150)} | {
        None: generate_text(rng, 20_000)
    }
    clean[0] += f"~{passage}"
    overlapping = {150: f"{generate_text(rng, 150)}~{passage}"}
    spam = {
        n: " buy now ".join(generate_text(rng, 8) for _ in range(15))
        for n in range(200, 290)
    }
    duplicates = {300: clean[1], 301: replace_random_words(rng, clean[2], 1)}
    invalid = {400: None, 401: "", 402: "too short", 403: clean[3].replace(" ", "### ")}
    corpus = clean | overlapping | spam | duplicates | invalid
    quality_labels = dict.fromkeys(range(120), 1) | dict.fromkeys(range(200, 280), 0)
    data_dir = write_tables([*corpus.items(), (4, clean[4])], quality_labels)

    final = clean | {150: overlapping[150].partition("~")[0]}
    expected = [
        clean | overlapping | spam | duplicates,
        clean | overlapping | duplicates,
        clean | overlapping,
        final,
    ]
    docs_df = source_df = read_table(spark, data_dir, "documents")
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        assert dict(values(docs_df, "doc_id", "text")) == expected_texts, name
    assert values(docs_df, "n_chars") == sorted(map(len, final.values()))

    packed_df = corpus_pipeline.pack_into_batches(spark, docs_df, data_dir)
    ids_by_doc = {}
    for doc_id, _, sequence in values(packed_df, "doc_id", "token_start", "token_ids"):
        ids_by_doc.setdefault(doc_id, []).extend(sequence)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()
    } == final


def test_fully_filtered_corpus_returns_no_batches(spark, write_tables):
    assert (
        corpus_pipeline.run(spark, write_tables([(1, "too short")], {})).collect() == []
    )
