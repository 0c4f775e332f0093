"""Test the pipeline stages in order on a synthetic corpus with one test case per stage."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, random_sentence, table
from tests.support import collect_rows


def make_paragraphs(*seeds: int) -> str:
    return "\n".join(random_sentence(seed, 10) for seed in seeds)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    test_docs = {
        1: make_paragraphs(1, 2, 3, 4),
        2: " | ".join(random_sentence(5, 40).split()),
        3: make_paragraphs(6, 7, 8) + "\nAll rights reserved.",
        4: make_paragraphs(9, 2, 3, 4, 10),
        5: make_paragraphs(1, 2, 3, 4),
        6: random_sentence(11, 200),
        7: "New " + random_sentence(11, 200),
        8: f"{random_sentence(12, 30)} {random_sentence(13, 60)}",
        9: f"{random_sentence(13, 60)} {random_sentence(14, 30)}",
    }
    docs_df = table(spark, [*test_docs.items(), *edge_case_rows()], clashing=True)
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    input_dtypes, expected = docs_df.dtypes, dict(test_docs)
    changes = {
        "quality_rules": {2: None, 3: make_paragraphs(6, 7, 8)},
        "line_dedup": {4: make_paragraphs(9, 10), 5: None},
        "near_dedup": {7: None},
        "substring_dedup": {8: random_sentence(12, 30), 9: random_sentence(14, 30)},
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [*changes, "packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows, expected = collect_rows(docs_df), {
            doc_id: text for doc_id, text in (expected | changes[name]).items() if text
        }
        assert docs_df.dtypes == input_dtypes and all(
            row["n_chars"] == len(row["text"]) for row in rows
        )
        assert {
            row["doc_id"]: row["text"] for row in rows if row["doc_id"] in test_docs
        } == expected
        assert {row[column] for row in rows for column in ("kept", "n_removed")} == {
            "kept",
            "n_removed",
            None,
        }
    pieces = collect_rows(corpus_pipeline.packing(spark, docs_df, str(tmp_path)))
    assert sum(piece["start"] == 0 for piece in pieces) == len(rows)


def test_downstream_stages_keep_null_and_blank_documents(spark):
    docs_df = table(spark, [(1, None), (2, ""), (3, ""), (None, " ")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs_df, "").count() == 4


def test_end_to_end_on_small_and_empty_corpora(spark, small_dir, tmp_path):
    pieces = collect_rows(corpus_pipeline.run(spark, small_dir))
    assert 120 < len({piece["doc_id"] for piece in pieces}) < 180
    assert sum(piece["length"] for piece in pieces) > 0.97 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
