"""Test sampled table counts against their exact distribution, and the model against unigram counts and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskweave.llm import queries
from riskweave.llm.language_model import PitmanYorConfig, score_documents
from riskweave.llm.seating import sample_table_counts, log_stirling
from tests.llm.corpora import (
    edge_case_rows,
    spell,
    read_corpus_rows,
    table,
    split_words,
)
from tests.support import assert_rows_equal, select_columns, collect_rows

FAST_PITMAN_YOR = PitmanYorConfig(strength=1.0, burn_in=1, samples=2)


def expected_unigram_scores(rows, is_held_out) -> list[dict]:
    tokenized = [[*split_words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]


def enumerate_seatings(num_customers: int):
    """Yield the table sizes of every Chinese restaurant process seating of ``num_customers`` customers."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


def test_sampled_table_counts_match_exact_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.5 * math.prod(customer - 0.7 for customer in range(1, size))
            for size in sizes
        )
    samples = sample_table_counts(
        np.full(200_000, 6),
        np.full(200_000, 1.5),
        0.7,
        np.arange(200_000, dtype=np.uint64),
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.004
    )


@pytest.mark.parametrize("pull", [1e-6, 2.0, 50.0, 1000.0, 1e5, 1e12])
def test_samples_approximate_exact_mean_and_std_for_large_counts(pull):
    table_counts = np.arange(1001)
    log_weights = log_stirling(0.8, 1000)[1000] + table_counts * math.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = sample_table_counts(
        np.full(20_000, 1000),
        np.full(20_000, pull),
        0.8,
        np.arange(20_000, dtype=np.uint64),
    )
    assert samples.mean() == pytest.approx(probs @ table_counts, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - probs @ table_counts) ** 2), rel=0.1, abs=0.01
    )


def test_model_beats_unigram_baseline_on_sample_corpus(spark, sample_dir):
    expected = expected_unigram_scores(
        read_corpus_rows(sample_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1,
    )
    result = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert_rows_equal(select_columns(result, *expected[0]), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )


def test_edge_case_scores_are_independent_of_block_size_and_partitioning(
    spark, split_small_groups
):
    rows = edge_case_rows() + [(i, "echo echo echo") for i in range(100)]
    docs = table(spark, rows, clashing=True)
    held_out = col("doc_id") % 2 == 0
    result = collect_rows(
        score_documents(docs, held_out, FAST_PITMAN_YOR, block_words=100)
    )
    expected = expected_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert_rows_equal(select_columns(result, *expected[0]), expected)
    assert all(-math.inf < row["score"] < 0 for row in result)
    assert_rows_equal(
        score_documents(docs.coalesce(1), held_out, FAST_PITMAN_YOR), result
    )


def test_learns_markov_chain_and_probabilities_sum_to_one(spark):
    rng, num_states = random.Random(1), 30

    def generate_random_walk() -> str:
        steps = np.cumsum([rng.randrange(num_states), *rng.choices([1, 2], k=99)])
        return " ".join(spell(step % num_states) for step in steps)

    vocabulary = [*map(spell, range(num_states)), "unseen"]
    probes = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first in vocabulary for second in vocabulary),
    ]
    texts = [generate_random_walk() for _ in range(110)] + probes
    result = collect_rows(
        score_documents(
            table(spark, list(enumerate(texts))), col("doc_id") >= 100, FAST_PITMAN_YOR
        )
    )
    assert all(
        2 < row["perplexity"] < 2.5 for row in result if 100 <= row["doc_id"] < 110
    )

    # One- and two-word texts determine the probability of every longer text, and the sum over all texts must be 1.
    text_probs = {texts[row["doc_id"]]: 10 ** row["score"] for row in result}
    word_probs = np.array([text_probs[word] for word in vocabulary])
    transitions = (
        np.array(
            [
                [text_probs[f"{first} {second}"] for second in vocabulary]
                for first in vocabulary
            ]
        )
        / word_probs[:, None]
    )
    assert text_probs[""] + (
        word_probs @ np.linalg.inv(np.eye(num_states + 1) - transitions)
    ).sum() == pytest.approx(1, abs=1e-9)


def test_handles_empty_training_set_and_empty_input(spark):
    one_sweep = PitmanYorConfig(burn_in=0, samples=1)
    (row,) = score_documents(table(spark, [(1, "a b")]), lit(True), one_sweep).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert score_documents(table(spark, []), lit(False), one_sweep).collect() == []
