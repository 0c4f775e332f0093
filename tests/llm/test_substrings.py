"""Test relative Lempel-Ziv deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from riskweave.llm import queries
from riskweave.llm.substrings import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpora import edge_case_rows, random_sentence, table, split_words
from tests.support import assert_rows_equal, collect_rows, run_duckdb_statement


def brute_force_substring_dedup(rows, window_size: int) -> Counter:
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[
            doc_id,
            len(words),
            len(removed_indices),
            remaining_words,
            tuple(sorted(removed_indices)),
        ] += 1
    return results


def summarize_result(result: list[dict]) -> Counter:
    def get_removed_indices(row: dict) -> tuple:
        return tuple(
            span["start"] + offset
            for span in row["spans"]
            for offset in range(span["length"])
        )

    return Counter(
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            tuple(split_words(r["text"])),
            get_removed_indices(r),
        )
        for r in result
    )


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_rows_equal(
        queries.repeated_passages(spark, sample_dir),
        run_duckdb_statement("repeated_passages", sample_dir),
    )


@pytest.mark.parametrize(
    "passages",
    [
        PassageDedupConfig(12, 3),
        PassageDedupConfig(12, 5, block_words=300, max_anchor_phrases=40),
    ],
)
def test_finds_matches_across_factor_boundaries(spark, passages):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(100)
    ]
    assert summarize_result(
        collect_rows(remove_repeated_passages(table(spark, rows), passages))
    ) == brute_force_substring_dedup(rows, 12)


def test_handles_edge_cases_many_duplicates_and_frequent_passage(
    spark, split_small_groups
):
    shared_passage_rows = [
        (
            doc_id,
            f"{random_sentence(doc_id, 30)} {random_sentence(1, 40)} {random_sentence(-doc_id, 7, 9)}",
        )
        for doc_id in range(2, 80)
    ]
    periodic_rows = [
        (
            200 + size,
            f"{random_sentence(size, 9)} {f'word{size} ' * size}{random_sentence(size + 9, 9)}",
        )
        for size in range(34, 40)
    ]
    rows = (
        edge_case_rows()
        + shared_passage_rows
        + periodic_rows
        + [(doc_id, random_sentence(0, 50)) for doc_id in range(100, 200)]
    )
    result = collect_rows(
        remove_repeated_passages(
            table(spark, rows, clashing=True), PassageDedupConfig(max_anchor_phrases=10)
        )
    )
    assert summarize_result(result) == brute_force_substring_dedup(rows, 35)
    unchanged = {(row["doc_id"], row["text"]) for row in result if not row["n_removed"]}
    assert (
        (1000, None) in unchanged
        and unchanged <= set(rows)
        and {row["key"] for row in result} == {"key", None}
    )


def test_requires_full_window_match_and_preserves_whitespace(spark):
    long_passage = random_sentence(1, 35)
    short_passage = random_sentence(2, 34)
    rows = [
        (1, f"A\tB {long_passage}\n\nC {short_passage}"),
        (2, f"{long_passage} D  {short_passage} E"),
        (3, long_passage.upper()),
    ]
    texts = dict(
        remove_repeated_passages(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {
        1: f"A\tB\n\nC {short_passage}",
        2: f"D  {short_passage} E",
        3: long_passage.upper(),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
