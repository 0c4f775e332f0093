"""Test SetSketch's statistical properties, and check near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskweave.llm import queries
from riskweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from riskweave.llm.setsketch import SetSketch
from tests.llm.corpora import (
    edge_case_rows,
    random_sentence,
    spell,
    read_corpus_rows,
    table,
    split_words,
)
from tests.support import assert_rows_equal

SKETCH = SetSketch()


def brute_force_near_duplicates(rows, shingle_size: int) -> list[dict]:
    tokenized = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(bool(words), len(words) - shingle_size + 1))
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        ):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    results = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_shingles": len(shingles),
                "component_id": min_id,
                "kept": doc_id == min_id,
            }
        )
    return results


def make_overlapping_sets(
    seed: int, num_shared: int, left_only: int, right_only: int
) -> list[np.ndarray]:
    elements = np.random.default_rng(seed).integers(
        2**64, size=left_only + num_shared + right_only, dtype=np.uint64
    )
    return [elements[: left_only + num_shared], elements[left_only:], elements]


def test_union_sketch_equals_elementwise_maximum():
    for sizes in [(0, 1, 1), (5, 0, 3000), (300, 200, 100)]:
        left, right, union = SKETCH.registers(make_overlapping_sets(1, *sizes))
        assert (np.maximum(left, right) == union).all()


@pytest.mark.parametrize(
    "sizes", [(4, 1, 0), (80, 10, 10), (800, 0, 200), (30, 60, 10)]
)
def test_register_collision_rate_and_likelihood_estimate_match_jaccard_similarity(
    sizes,
):
    similarity = sizes[0] / sum(sizes)
    left_size = sizes[0] + sizes[1]
    right_sizes = np.array([sizes[0] + sizes[2]])
    pairs = [
        SKETCH.registers(make_overlapping_sets(seed, *sizes)[:2]) for seed in range(100)
    ]
    assert np.mean([pair[0] == pair[1] for pair in pairs]) == pytest.approx(
        similarity, abs=0.01
    )
    estimates = [
        SKETCH.estimate(pair[0], left_size, pair[1:], right_sizes) for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert {
        SKETCH.may_reach(pair[0], left_size, pair[1:], right_sizes, 0.8)[0]
        for pair in pairs
    } == {similarity >= 0.8}


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        brute_force_near_duplicates(read_corpus_rows(sample_dir), 2),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(map(spell, range(start, end)))

    at_threshold = [
        (1, make_text(0, 104)),
        (2, make_text(0, 84)),
        (3, make_text(200, 304)),
        (4, make_text(200, 283)),
    ]
    chain = [
        (99 - step, make_text(1000 + 8 * step, 1104 + 8 * step)) for step in range(12)
    ]
    rows = edge_case_rows() + at_threshold + chain
    expected = brute_force_near_duplicates(rows, 5)
    assert [row["component_id"] for row in expected[-16:]] == [1, 1, 3, 4] + [88] * 12
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows, clashing=True)), expected
    )


def test_finds_all_matches_when_near_duplicates_span_many_blocks(
    spark, split_small_groups
):
    rng = random.Random(3)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            spell(rng.randrange(10**6)) if i in positions else word
            for i, word in enumerate(words)
        ]

    variants = [
        mutate(random_sentence(1, 100).split(), rng.randrange(9)) for _ in range(70)
    ]
    texts = [
        " ".join(words) for words in variants + [mutate(words, 5) for words in variants]
    ]
    rows = list(enumerate(texts + [texts[0]] * 100))
    expected = brute_force_near_duplicates(rows, 2)
    assert 10 < sum(row["kept"] for row in expected) < 60
    # With one register per band, nearly all texts share LSH buckets, so most matching pairs span blocks.
    config = SimilarityConfig(2, sketch=SetSketch(bands=12, rows=1), block_sets=12)
    assert_rows_equal(near_duplicate_groups(table(spark, rows), config), expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = edge_case_rows()
    docs = table(spark, rows, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(rows) - Counter(
        map(tuple, deduplicated.select("doc_id", "text").collect())
    ) == Counter([rows[4], rows[6], rows[9]])


def test_handles_empty_input_and_rejects_sketch_too_coarse_for_threshold(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(min_percent=50)
