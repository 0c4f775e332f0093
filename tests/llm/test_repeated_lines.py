"""Test winnowing-based line deduplication against a brute-force scan of every run of lines."""

import random

import pytest

from riskweave.llm import queries
from riskweave.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpora import edge_case_rows, read_corpus_rows, table
from tests.support import assert_rows_equal, select_columns, collect_rows


def brute_force_repeated_lines(rows, min_run: int = 3) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for start in range(len(non_blank_lines) - min_run + 1):
            indices, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        counts = {
            "n_lines": len(lines) if text else 0,
            "n_removed_lines": len(removed_indices),
        }
        results[doc_id, text] = {"doc_id": doc_id, "text": deduped_text, **counts}
    return [results[row] for row in rows]


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_repeated_lines(read_corpus_rows(sample_dir))
    assert sum(row["n_removed_lines"] for row in expected) > 100
    assert_rows_equal(
        queries.documents_without_repeated_lines(spark, sample_dir), expected
    )


@pytest.mark.parametrize("min_run, gram", [(1, 1), (3, 1), (3, 2), (6, 2)])
def test_finds_all_duplicate_runs_in_low_cardinality_lines(spark, min_run, gram):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", "d", " a\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(80)
    ]
    assert_rows_equal(
        remove_repeated_lines(table(spark, rows), min_run, gram),
        brute_force_repeated_lines(rows, min_run),
    )


def test_handles_edge_cases_and_run_shared_by_most_documents(spark, split_small_groups):
    rows = edge_case_rows() + [
        (doc_id, f"own {doc_id}\nHome\nNews\n\nShop\nend {doc_id}")
        for doc_id in range(9000, 12_000)
    ]
    result = collect_rows(remove_repeated_lines(table(spark, rows, clashing=True)))
    assert_rows_equal(
        select_columns(result, "doc_id", "text", "n_lines", "n_removed_lines"),
        brute_force_repeated_lines(rows),
    )
    assert {row["doomed"] for row in result} == {"doomed", None}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="gram"):
        remove_repeated_lines(table(spark, []), min_run=1)
