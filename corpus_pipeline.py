"""Prepare training batches from raw documents: filter, deduplicate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last returns the columns of
``documents`` and passes through any extra input columns.

The first stage drops null and empty texts, and the third deduplicates rows with the same id and
text. Rows with a null id skip deduplication, and a null language or source is treated as a regular
value. Texts are never truncated. If every document is filtered out, the result is empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.llm.near_duplicates import NearDuplicates
from rackgauge.llm.packing import pack_documents
from rackgauge.llm.quality_rules import QualityRules
from rackgauge.llm.queries import (
    BYTE_TOKENIZER,
    END_OF_TEXT,
    train_quality_classifier,
    read_table,
)
from rackgauge.llm.repeats import remove_repeats
from rackgauge.llm.runtime import store
from rackgauge.llm.tokens import TextEncoder, get_tokenizer_path
from rackgauge.session import build_session
from rackgauge.sources.scratch import release_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers in their language and source."""
    return QualityRules().keep_accepted(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality.

    The classifier is trained on unfiltered documents because the rules leave few negative examples.
    """
    return train_quality_classifier(spark, sf_dir).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return NearDuplicates(shingle_words=5, min_similarity=0.8).keep_one_of_each(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id."""
    deduped_df = remove_repeats(docs, min_length=50)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack the sequences into batches to reduce padding."""
    return pack_documents(
        docs, TextEncoder(get_tokenizer_path(BYTE_TOKENIZER)), END_OF_TEXT
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the packed sequences, as Parquet"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        try:
            run(spark, args.tables).write.parquet(args.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
