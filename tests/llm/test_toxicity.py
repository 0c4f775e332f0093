"""Test text normalization, term matching and held-out accuracy. The insults and obfuscations are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from riskweave.llm import queries
from riskweave.llm.lexicon import TermMatcher, fold
from riskweave.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpora import edge_case_rows, random_sentence, read_labels, table
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "i​di­ot", "ídïôt", "id!o7", "𝐢𝐝𝐢𝐨𝐭"],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert fold(f"An\t{disguise}, 455 $5") == "an idiot"


def test_terms_match_whole_words_or_stems_outside_exception_phrases():
    matcher = TermMatcher(
        {"scum": 0.9, "moron*": 0.5, "moronic": 1.0, "shut up": 0.4, "*笨蛋*": 1.0},
        ["soap scum"],
    )
    text = "Scum, scum! Scumble the soap  SCUM; an oxymoron. Morons are moronic. Shut\nup. 你是笨蛋吗"
    matched_terms = [term for _, term in matcher.hits(fold(text))]
    assert sorted(matched_terms) == [
        "*笨蛋*",
        "moron*",
        "moronic",
        "scum",
        "scum",
        "shut up",
    ]
    assert TermMatcher({}).hits("anything") == []


def test_held_out_precision_and_recall_in_four_languages(spark, sample_dir):
    large_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read_labels(large_dir, "toxic")
    scores = collect_rows(queries.toxicity_scores(spark, large_dir))
    eval_rows = [row for row in scores if row["held_out"] and row["doc_id"] in labels]
    true_positives = sum(row["predicted"] * labels[row["doc_id"]] for row in eval_rows)
    assert true_positives >= 0.95 * sum(labels[row["doc_id"]] for row in eval_rows) > 50
    assert true_positives >= 0.95 * sum(row["predicted"] for row in eval_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )


def test_handles_edge_cases_and_score_decreases_with_length(spark):
    rows = edge_case_rows() + [
        (size, f"{random_sentence(1, size)} You m0r0n.") for size in (5, 50, 50_000)
    ]
    result = collect_rows(score_toxicity(table(spark, rows, clashing=True)))
    scores = {row["doc_id"]: row["score"] for row in result}
    assert (
        len(result) == len(rows)
        and 1 > scores[5] > scores[50] > 0.3 > scores[50_000] > scores[1000] > 0
    )
    assert len({row["score"] for row in result if not row["terms"]}) == 1


def test_fit_lexicon_handles_invalid_labels_and_empty_input(spark):
    rows = [
        (doc_id, random_sentence(doc_id, 30, 200) + " zorblat" * (doc_id % 4 == 0))
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)] * 2
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (1000, 1),
        (1001, 0),
        (1005, 0),
        (555, 1),
    ]
    docs_df = table(spark, rows + edge_case_rows(), clashing=True)
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    learned_terms = (
        fit_lexicon(docs_df, labels_df).weights.keys() - Lexicon().weights.keys()
    )
    assert learned_terms and all(term.startswith("zorb") for term in learned_terms)
    assert (
        fit_lexicon(docs_df, labels_df.filter("toxic = 0"))
        == fit_lexicon(docs_df.limit(0), labels_df)
        == Lexicon()
    )
    assert score_toxicity(table(spark, [])).collect() == []
