"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

Rows = list[tuple[int | None, str | None]]

# Column names that collide with the operators' own columns or need quoting.
CONFLICTING_COLUMNS = (
    "key node block count start length kept n_words score ids held_out doomed found cut spans tie piece toxic "
    "doc_order clean_text n_removed _other3 _place _salt a.b"
).split()


def random_sentence(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a sentence of random nonsense words."""
    rng = random.Random(seed)
    return " ".join(spell(rng.randrange(vocab_size)) for _ in range(num_words)) + "."


def spell(number: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(number)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def edge_case_rows() -> Rows:
    """Return documents with nulls, blanks, duplicate rows and IDs, extreme IDs, special characters, and very long texts and words."""
    paragraphs = "\n".join(random_sentence(seed, 15) for seed in range(900, 905))
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\v\f\r "),
        (1003, "One"),
        (1004, " oNE\n"),
        (None, None),
        (None, paragraphs),
        (None, random_sentence(906, 50)),
        (1005, paragraphs),
        (1005, paragraphs),
        (1005, random_sentence(907, 40)),
        (-(2**63), "Ünï code  İß 門 🙂 é \x00 \x1c a b    <|endoftext|> ▁x it's"),
        (2**63 - 1, "echo " * 300),
        (1006, random_sentence(908, 60_000, 10**6)),
        (1007, "x" * 20_000 + " end."),
        (
            1008,
            "\n".join(random_sentence(seed, 3, 10**6) for seed in range(2000, 12_000)),
        ),
    ]


def table(spark: SparkSession, rows: Rows, clashing: bool = False) -> DataFrame:
    """Build a multi-partition DataFrame of documents. If ``clashing`` is set, also add the ``CONFLICTING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    extra_columns = [
        when(col("doc_id") % 2 == 0, name).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return docs.select("*", *extra_columns) if clashing else docs


def read_corpus_rows(input_dir: str) -> Rows:
    docs = pq.read_table(f"{input_dir}/documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def read_labels(input_dir: str, column: str) -> dict[int, int]:
    labels = pq.read_table(f"{input_dir}/labels.parquet")
    return dict(zip(labels["doc_id"].to_pylist(), labels[column].to_pylist()))
