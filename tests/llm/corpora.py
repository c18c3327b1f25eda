"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackgauge.session import create_local_df
from tests.llm.brute_force import Document

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ne su ta ré vü po di an el".split()

# Edge cases for splitting, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "two\twords\n",
    "no break and wide 　 spaces\u0085here   too",
    "ÄRGER ärger İstanbul ΟΔΥΣΣΕΥΣ é ́x a≠b",
    "温度 は 😀 です \x00 nul",
    "it's IT'S we'll 'tis x'd''s 12345 3.14 a1b2",
    "line\nline\n\nline \n  \n  \nline",
    "a  <|endoftext|>b<|startoftext|> <|endoftext|<|ENDOFTEXT|>",
    "#*$%&|<> a|b !!! --- ...",
    "a" * 700,
    "ab " * 400,
]

# Names that collide with intermediate columns or are difficult to reference.
_CONFLICTING_COLUMNS = (
    "row others shard score variant spans rest tile identity page nodes draw".split()
)
_CONFLICTING_COLUMNS += ["bucket", "count", "Site", "a.b"]


def generate_text(random: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + random.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.sample(range(len(words)), n_edits):
        words[index] = f"new{random.randrange(10**6)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[Document]:
    """Assign random IDs, adding edge-case and very long texts and null, duplicate and extreme IDs."""
    random = Random(0)
    texts = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(random, 30_000)]
    docs = list(zip(random.sample(range(-50, 10**4), len(texts)), texts))
    (first_id, first_text), (_, second_text) = docs[:2]
    extreme_id_docs = [(2**63 - 1, first_text), (-(2**63), second_text)]
    return [
        *docs,
        docs[0],
        (first_id, second_text),
        (None, first_text),
        (None, None),
        *extreme_id_docs,
    ]


def make_documents(
    spark: SparkSession,
    docs: Iterable[Document],
    lang: str | None = "xx",
    source: str | None = None,
) -> DataFrame:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": source,
            "n_chars": len(text or ""),
        }
        for doc_id, text in docs
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame, *replaced: str) -> None:
    table = df.toArrow()
    assert table.num_rows > 0
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {name}
        for name in _CONFLICTING_COLUMNS
        if name not in replaced
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
