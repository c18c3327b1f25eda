"""Predefined corpus queries that take ``(spark, data_dir)`` and each process a full table.

``data_dir`` contains ``documents``, ``labels`` and ``pages``, each as ``NAME.parquet``. Tokenizer
files are loaded from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.llm.bpe import BpeTokenizer
from rackgauge.llm.classifier import TextClassifier, fit_classifier
from rackgauge.llm.near_duplicates import NearDuplicates
from rackgauge.llm.packing import pack_documents
from rackgauge.llm.pseudo_likelihood import fit_masked_model
from rackgauge.llm.quality_rules import QualityRules
from rackgauge.llm.repeats import mark_repeats, with_kept_bytes
from rackgauge.llm.style_tree import extract_main_text
from rackgauge.llm.token_files import read_token_files, write_token_files
from rackgauge.llm.tokens import TextEncoder, get_tokenizer_path
from rackgauge.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# The id of <|endoftext|> in the byte-level tokenizer.
END_OF_TEXT = 50256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier to predict ``labels.quality``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    training_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_classifier(read_table(spark, data_dir, "documents"), training_labels)


def find_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of 50+ bytes duplicated from earlier documents, and hash the remaining text."""
    marked = mark_repeats(_read_texts(spark, data_dir), min_length=50)
    zero = F.lit(0).cast("long")
    return with_kept_bytes(marked).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        F.aggregate("repeated_spans", zero, lambda acc, s: acc + s.end - s.start).alias(
            "n_removed"
        ),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "repeated_spans",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag the holdout set."""
    scored = train_quality_classifier(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def write_and_summarize_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and report each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    write_token_files(_read_texts(spark, data_dir), output_dir, encoder, end_id=0)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def compute_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of the ids and of the decoded text."""
    tokenizer = BpeTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))
    tokenized = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.encode_and_decode("text").alias("c")
    )
    return tokenized.select(
        "doc_id",
        (F.length("c.packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.packed_ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    return NearDuplicates(shingle_words=4, min_similarity=0.8).groups(
        _read_texts(spark, data_dir)
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    results = QualityRules().assess(read_table(spark, data_dir, "documents"))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return results.select("doc_id", *columns, "kept", "distance")


def score_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    texts = _read_texts(spark, data_dir)
    scored = fit_masked_model(texts).score(texts)
    return scored.select("doc_id", "n_words", "log_likelihood", "perplexity")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences, each assigned a position in a length-grouped batch."""
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    return pack_documents(_read_texts(spark, data_dir), encoder, END_OF_TEXT)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
