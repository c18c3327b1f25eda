"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from rackgauge.llm import queries
from rackgauge.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, prefix_sums
from rackgauge.llm.near_duplicates import NearDuplicates
from rackgauge.llm.superminhash import EMPTY_SLOT, compute_signatures
from tests.builders import values
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def make_ragged(rows):
    return Ragged(
        np.concatenate(rows), prefix_sums(np.array([len(row) for row in rows]))
    )


def reference_signature(elements, size):
    signature = [int(EMPTY_SLOT)] * size
    for element in elements:
        slots = list(range(size))
        hashes = mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + (hash_value >> 40) * (size - rank) // 2**24
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank * 2**40 + hash_value % 2**40
            )
    return signature


def test_early_termination_does_not_change_signatures():
    random = np.random.default_rng(1)
    sets = [
        random.integers(2**64, size=n, dtype=np.uint64) for n in (0, 1, 2, 17, 0, 400)
    ]
    expected = [reference_signature(elements, 32) for elements in sets]
    assert compute_signatures(make_ragged(sets), 32).tolist() == expected


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(2**64, size=(600, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(make_ragged(subsets), 160)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


@pytest.mark.parametrize(
    "finder", [NearDuplicates(4), NearDuplicates(5, tile_bytes=6000)]
)
def test_groups_match_brute_force_regardless_of_tile_size(spark, finder):
    random = Random(3)
    original = generate_text(random, 120)
    edit_chain = [generate_text(random, 100)]
    variants = [
        replace_random_words(random, original, random.randrange(6)) for _ in range(90)
    ]
    variants += [replace_random_words(random, text, 2) for text in variants[:40]]
    for _ in range(25):
        edit_chain.append(replace_random_words(random, edit_chain[-1], 1))
    docs = corpora.with_edge_case_rows(
        [*variants, *edit_chain, original.upper(), generate_text(random, 120)]
    )
    expected = brute_force.near_duplicate_groups(docs, finder.shingle_words)
    assert values(finder.groups(make_documents(spark, docs)), *COLUMNS) == sort_rows(
        expected
    )


def test_deduplication_uses_inclusive_threshold_and_preserves_one_row_per_group(spark):
    def make_numbered_words(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_numbered_words("a", 104),
        make_numbered_words("A", 84),
        make_numbered_words("b", 104),
        make_numbered_words("b", 83),
        "",
        "",
    ]
    docs_df = corpora.with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0])])
    )
    deduplicated_df = NearDuplicates().keep_one_of_each(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [0, 2, 3, 4, 5]
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert NearDuplicates().groups(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_groups(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = values(queries.find_near_duplicate_groups(spark, data_dir), *COLUMNS)
    assert actual == brute_force.near_duplicate_groups(docs, 4)
