"""Counts that describe a text, computed in its own row by built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT row_id, position, list(word) OVER eight AS content FROM words
    WINDOW eight AS (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT row_id, position FROM windows WHERE len(content) = 8
    QUALIFY count(*) OVER (PARTITION BY row_id, content) > 1
), covered AS (
    SELECT row_id, count(DISTINCT position) AS n_covered
    FROM (SELECT row_id, position + unnest(range(8)) AS position FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (row_id)
"""


def compute_text_statistics(docs: DataFrame, *carried: str | Column) -> DataFrame:
    """The ``carried`` columns and these counts of each whole text, all 0 if it is null or empty.

    - ``n_words``: runs of anything but ASCII white space; ``word_chars``: their code points.
    - ``n_symbols``: characters of ``#*$%&|<>``; ``n_capitals``: upper-case letters.
    - ``n_lines``: lines with a word; ``n_dup_lines``: those of them that equal an earlier one.
    - ``n_repeat_words``: words in a window of eight that the text has twice or more.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _let(_window_hashes(words), _words_in_repeated_windows),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    parts = {
        "words": F.regexp_extract_all(text, F.lit(f"[^{_WHITE_SPACE}]+"), 0),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        ),
    }
    return (
        docs.select(
            F.struct(*carried).alias("carried"),
            F.coalesce(text, F.lit("")).alias("text"),
        )
        .withColumns(parts)
        .select(
            "carried.*",
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often and however deep in lambdas ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window, by joining the hashes of ever longer halves."""

    def doubled(hashes: Column, width: int) -> Column:
        n_pairs = F.greatest(F.size(hashes) - width, F.lit(0))
        halves = F.slice(hashes, 1, n_pairs), F.slice(hashes, 1 + width, n_pairs)
        return F.zip_with(*halves, lambda first, second: F.xxhash64(first, second))

    def of_width(width: int) -> Column:
        if width == 1:
            return F.transform(words, lambda word: F.xxhash64(word))
        return _let(of_width(width // 2), lambda halves: doubled(halves, width // 2))

    return of_width(_WINDOW_WORDS)


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Sorting puts equal windows side by side. Most texts have none, and are spared the sort."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            before, after = (F.get(ordered, rank + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def newly_covered(start: Column, rank: Column) -> Column:
            return F.least(start - F.get(starts, rank - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, newly_covered), F.lit(0), lambda a, b: a + b
        )

    windows = F.transform(
        hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
    )
    n_covered = _let(_let(F.sort_array(windows), repeated_starts), covered)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        n_covered
    )
