"""Jobs that run each corpus operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from riskweave.llm.documents import SPACE
from riskweave.llm.language_model import score_documents
from riskweave.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from riskweave.llm.neighbours import nearest_neighbours
from riskweave.llm.packing import pack_pieces
from riskweave.llm.piece_model import PieceModel
from riskweave.llm.quality import clean_lines
from riskweave.llm.repeated_lines import remove_repeated_lines
from riskweave.llm.sentence_pieces import decode, encode_documents
from riskweave.llm.substrings import remove_repeated_passages
from riskweave.llm.token_matrices import write_token_matrices
from riskweave.llm.tokenizing import Encoding, token_pieces, tokenizer_path
from riskweave.llm.toxicity import fit_lexicon, score_toxicity
from riskweave.sources.storage import new_shared_path

WINDOW = 2048
TOXICITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ids and texts of ``documents.parquet``."""
    return spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")


def packing_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the word-level BPE encoding for sequence packing, with id 1 as the end-of-document token."""
    return Encoding(tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and ``kept`` flag."""
    return clean_lines(read_documents(spark, input_dir)).drop("text")


def documents_without_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(read_documents(spark, input_dir))


def packing_layout(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = token_pieces(
        read_documents(spark, input_dir), packing_encoding(tokenizer_dir), WINDOW
    )
    checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, WINDOW)


def token_matrices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to ``token_matrices`` as packed 16-bit byte-level BPE ids, and return the written sequences."""
    encoding = Encoding(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        50256,
        "<u2",
        literal_specials=True,
    )
    output_path = f"{output_dir or new_shared_path(spark, 'output')}/token_matrices"
    return write_token_matrices(
        read_documents(spark, input_dir), output_path, encoding, WINDOW
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign near-duplicate groups: connected components of documents that share at least 80% of their word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, input_dir), SimilarityConfig(shingle=2)
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, input_dir))
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{SPACE}{{2,}}|[\\x09-\\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def sentence_piece_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and their decoded text."""
    model = PieceModel.load(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_documents(read_documents(spark, input_dir), model)
    return encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "decoded": decode(col("ids"), model)}
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on 80% of the corpus."""
    return score_documents(read_documents(spark, input_dir), held_out=_in_fold(1, of=5))


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    return nearest_neighbours(
        spark.read.parquet(f"{input_dir}/embeddings.parquet"), col("vec_id") % 20 == 0
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 25% of the labels held out."""
    docs = read_documents(spark, input_dir)
    held_out = _in_fold(2, of=4)
    lexicon = fit_lexicon(
        docs, spark.read.parquet(f"{input_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
