"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
import string
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

Document = tuple[int | None, str | None]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_spans(docs: list[Document], length: int) -> list[list[tuple[int, int]]]:
    """Return the maximal repeated byte spans of each document."""
    texts = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in docs
    ]
    min_doc_ids: dict[bytes, int] = {}
    for doc_id, text in texts:
        for start in range(len(text) - length + 1):
            window = text[start : start + length]
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))

    def find_spans(doc_id: int, text: bytes) -> list[tuple[int, int]]:
        covered = [False] * len(text)
        for start in range(len(text) - length + 1):
            if min_doc_ids[text[start : start + length]] < doc_id:
                covered[start : start + length] = [True] * length
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        )
        return [(run[0], run[-1] + 1) for run in runs]

    return [find_spans(*document) for document in texts]


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(docs: list[Document], shingle_size: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in docs]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    roots = connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * (n_shared := len(a & b)) >= 80 * (len(a) + len(b) - n_shared)
    )
    return [
        (i, len(ngrams), roots.get(i, i), roots.get(i, i) == i)
        for i, ngrams in shingle_sets
    ]


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )
