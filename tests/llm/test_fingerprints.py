"""Tests for SimHash and Hamming search against per-bit and all-pairs reference implementations."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rackgauge.llm.arrays import GOLDEN_GAMMA, mix64
from rackgauge.llm.hamming import HammingSearch
from rackgauge.llm.simhash import compare_texts, with_fingerprint
from rackgauge.llm.words import find_words
from rackgauge.session import create_local_df
from tests.builders import values
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
)


def reference_simhash(text):
    bit_sums = np.zeros(64, int)
    for word, n in Counter(
        word.encode().lower() for word in brute_force.split_words(text)
    ).items():
        length = min(len(word), 10)
        term = find_words(pa.array([word])).hashes().values << 4 | length
        bits = np.unpackbits(mix64(term + GOLDEN_GAMMA).view(np.uint8))
        bit_sums += np.where(bits, 1, -1) * length * n.bit_length()
    return np.packbits(bit_sums > 0).tobytes().hex()


def test_fingerprints_match_reference_simhash(spark):
    docs = corpora.with_edge_case_rows(generate_text(Random(n), 50) for n in range(5))
    result_df = with_fingerprint(
        corpora.with_conflicting_columns(make_documents(spark, docs)), n_bits=64
    )
    expected = sort_rows((doc_id, reference_simhash(text)) for doc_id, text in docs)
    assert values(result_df, "doc_id", "fingerprint") == expected
    corpora.assert_conflicting_columns_preserved(result_df)


def test_similarity_decreases_as_more_words_are_edited(spark):
    random = Random(1)
    original = generate_text(random, 1000)
    revisions_df = make_documents(
        spark,
        ((n, replace_random_words(random, original, n)) for n in (0, 20, 300, 900)),
    )
    compared_df = compare_texts(
        revisions_df.withColumn("first", F.lit(original)), {"old": "first"}
    )
    rows = values(compared_df, "doc_id", "near_old", "fingerprint", "old_fingerprint")
    similarities = [similarity for _, similarity, *_ in rows]
    assert similarities == [
        1 - (int(a, 16) ^ int(b, 16)).bit_count() / 128 for *_, a, b in rows
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.85
        > similarities[2]
        > similarities[3]
    )


@pytest.mark.parametrize(
    "search", [HammingSearch(), HammingSearch(3, 3, 64, part_size=8)]
)
def test_hamming_search_matches_brute_force(spark, search):
    random = Random(2)
    hashes = [random.getrandbits(search.n_bits) for _ in range(20)]
    for _ in range(250):
        flipped_bits = random.sample(
            range(search.n_bits), random.randrange(search.radius + 3)
        )
        hashes.append(
            random.choice(hashes[:1] * 99 + hashes)
            ^ sum(2**bit for bit in flipped_bits)
        )
    records = list(zip(random.sample(range(1000), len(hashes)), hashes))
    records += [records[5], (records[6][0], hashes[7])]

    pairs = permutations(enumerate(records), 2)
    matches = [
        (n, a, b)
        for (n, a), (_, b) in pairs
        if (a[1] ^ b[1]).bit_count() <= search.radius
    ]
    neighbour_counts = Counter(n for n, *_ in matches)
    roots = brute_force.connected_components(p[1:] for p in matches)
    expected = [
        (row[0], neighbour_counts[n], roots.get(row, row)[0])
        for n, row in enumerate(records)
    ]

    rows = [
        {"doc_id": i, "fingerprint": f"{x:0{search.n_bits // 4}x}"} for i, x in records
    ]
    rows += [rows[0] | {"doc_id": None}, {"doc_id": -1}]
    input_df = create_local_df(spark, rows, "doc_id long, fingerprint string")
    result_df = search.with_neighbours(corpora.with_conflicting_columns(input_df))
    actual = values(result_df, "doc_id", "n_near", "component_id")
    assert actual == sort_rows([*expected, (None, 0, None), (-1, 0, -1)])
    corpora.assert_conflicting_columns_preserved(result_df)


def test_matches_near_duplicates_but_not_unrelated_texts(spark):
    random = Random(3)
    originals = [generate_text(random, 300) for _ in range(40)]
    near_duplicates = [replace_random_words(random, text, 5) for text in originals]
    fingerprints_df = with_fingerprint(
        make_documents(spark, enumerate(originals + near_duplicates))
    )
    result_df = HammingSearch().with_neighbours(fingerprints_df)
    actual = values(result_df, "doc_id", "n_near", "component_id")
    assert actual == [(doc_id, 1, doc_id % 40) for doc_id in range(80)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        HammingSearch()
        .with_neighbours(with_fingerprint(make_documents(spark, [])))
        .collect()
        == []
    )
