"""Test line-level quality rules on synthetic documents, and their counts against reference SQL."""

import re

import pytest

from riskweave.llm import queries
from riskweave.llm.quality import QualityRules, clean_lines
from tests.llm.corpora import edge_case_rows, random_sentence, read_labels, table
from tests.support import (
    assert_rows_equal,
    select_columns,
    collect_rows,
    run_duckdb_statement,
)


def test_counts_match_sql_and_kept_flag_matches_labels(spark, sample_dir):
    result = collect_rows(queries.document_quality(spark, sample_dir))
    expected = run_duckdb_statement("quality_counts", sample_dir)
    assert_rows_equal(select_columns(result, *expected[0]), expected)
    labels = read_labels(sample_dir, "quality")
    eval_rows = [
        row for row in result if row["doc_id"] in labels and not row["base_failed"]
    ]
    for label in (0, 1):
        is_correct = [
            row["kept"] == label for row in eval_rows if labels[row["doc_id"]] == label
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 10
    assert not any(row["kept"] and row["base_failed"] for row in result)


def test_counts_for_edge_cases_and_boundary_values(spark, tmp_path):
    repeated_text = (
        f"{random_sentence(1, 15)} {random_sentence(2, 1)} {random_sentence(1, 15)} "
    )
    boundary_texts = [
        random_sentence(3, 19),
        random_sentence(3, 20),
        repeated_text + random_sentence(4, 69),
        repeated_text + random_sentence(4, 68),
    ]
    boundary_texts += ["a " * 8, "a " * 9, "a\n\n\na\na "]
    docs_df = table(
        spark, edge_case_rows() + list(enumerate(boundary_texts)), clashing=True
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_rows(clean_lines(docs_df))
    expected = run_duckdb_statement("quality_counts", str(tmp_path))
    assert_rows_equal(select_columns(result, *expected[0]), expected)
    by_id = {row["doc_id"]: row for row in result}
    assert [by_id[doc_id]["kept"] for doc_id in range(4)] == [False, True, True, False]
    assert [
        (by_id[doc_id]["text"], by_id[doc_id]["kept"]) for doc_id in (1000, 1001)
    ] == [(None, False), ("", False)]
    assert (by_id[0]["a.b"], by_id[0]["clean_text"], by_id[0]["n_words"]) == (
        "a.b",
        "clean_text",
        19,
    )


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    good_lines = [
        random_sentence(1, 60),
        "",
        "He said: “It works.”",
        random_sentence(2, 20) + " 10.0.0.1",
        "これは文です。",
    ]
    good_lines.append(random_sentence(3, 40) + " They read the terms of use twice.")
    bad_lines = [
        "All Rights Reserved.",
        "Home | News | Shop | Contact.",
        "Read more.",
        "buy cheap now",
        "WIN!! BIG!! NOW!!",
    ]
    text = "\n".join(
        line for pair in zip(good_lines, [*bad_lines, " "]) for line in pair
    )
    (row,) = collect_rows(clean_lines(table(spark, [(1, text)])))
    assert (
        row["text"] == "\n".join([*good_lines, " "])
        and row["kept"]
        and row["lost_chars"] == len("".join(bad_lines))
    )
    assert [
        row[f"n_{rule}_lines"] for rule in ("boilerplate", "navigation", "punctuation")
    ] == [1, 2, 2]


@pytest.mark.parametrize("junk, kept", [(400, True), (401, False)])
def test_rejects_document_when_removed_fraction_exceeds_threshold(spark, junk, kept):
    text = random_sentence(1, 100)[: 998 - junk] + ".\n" + "z" * junk
    assert (
        clean_lines(table(spark, [(1, text)]), QualityRules(notices=())).first().kept
        is kept
    )


def test_handles_empty_input_and_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    assert clean_lines(table(spark, [])).collect() == []
    plan = (
        queries.document_quality(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python|Arrow", plan)
