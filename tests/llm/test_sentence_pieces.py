"""Test the relational lattice tokenizer against the SentencePiece library for BPE and unigram models."""

import random
import struct
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskweave.llm import queries
from riskweave.llm.piece_model import PieceModel
from riskweave.llm.sentence_pieces import decode, encode_documents
from riskweave.llm.tokenizing import tokenizer_path
from tests.llm.corpora import edge_case_rows, read_corpus_rows, table
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


def make_model_file(
    scores: dict[str, float], byte_fallback: bool = True, is_bpe: bool = False
) -> bytes:
    """Serialize a synthetic unigram or BPE model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    byte_pieces = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *byte_pieces,
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(
        2, bytes([0x18, 1 + is_bpe, 0x98, 0x02, byte_fallback])
    )


def assert_same_ids(spark, rows, model: PieceModel) -> None:
    reference = SentencePieceProcessor(model_proto=model.definition)
    encoded_df = encode_documents(
        table(spark, rows, clashing=True), model, block_words=5000
    )
    actual = Counter((row["doc_id"], *row["ids"]) for row in collect_rows(encoded_df))
    assert actual == Counter(
        (doc_id, *reference.encode(text or "")) for doc_id, text in rows
    )


def test_sample_corpus_matches_sentencepiece_ids_and_round_trips(
    spark, sample_dir, model
):
    reference = SentencePieceProcessor(model_proto=model.definition)
    result = collect_rows(queries.sentence_piece_round_trip(spark, sample_dir))
    expected = [
        (doc_id, reference.encode(text), text)
        for doc_id, text in read_corpus_rows(sample_dir)
    ]
    assert sorted(
        (row["doc_id"], row["ids"], row["decoded"]) for row in result
    ) == sorted(expected)


def test_handles_edge_cases_merge_ties_and_repeated_spaces(spark, model):
    # Deliberately garbled text: random concatenations of vocabulary pieces, and runs of a single character.
    rng = random.Random(1)
    pieces = [piece.decode(errors="ignore") for piece in model.surfaces]
    fuzz_texts = [
        "".join(rng.choices(pieces[: rng.choice([600, 32_000])], k=12))
        for _ in range(1000)
    ]
    char_runs = [
        f"x{char * size}{suffix}"
        for char in " a-=.0"
        for size in range(1, 70)
        for suffix in ("", "the")
    ]
    boundary_texts = ["a" * size for size in range(510, 514)] + ["\n" + "ab" * 400]
    assert_same_ids(
        spark,
        edge_case_rows() + list(enumerate(fuzz_texts + char_runs + boundary_texts)),
        model,
    )


def test_very_long_texts_and_words_round_trip(spark, model):
    rows = [
        (1, "thé" * 3000),
        (2, "да" * 2000 + " " * 3000 + "x"),
        (3, "many words here. " * 100_000),
    ]
    decoded_df = encode_documents(table(spark, rows), model).select(
        "doc_id", decode(col("ids"), model)
    )
    assert sorted(map(tuple, decoded_df.collect())) == rows


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(2)
    # No piece repeats a letter, which rules out ties between paths with the same pieces in a different order.
    pieces = sorted(
        {"".join(sorted(rng.sample("abcdeé", rng.randint(1, 4)))) for _ in range(60)}
        | {"▁", "▁a", "▁bc"}
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(make_model_file({piece: -rng.uniform(1, 9) for piece in pieces}))
    unigram = PieceModel.load(path)
    assert not unigram.is_bpe
    assert_same_ids(
        spark,
        [(doc_id, "".join(rng.choices("abcdeé 門", k=40))) for doc_id in range(200)],
        unigram,
    )
    path.write_bytes(make_model_file({"a": -1}, byte_fallback=False))
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(path)


def test_overlapping_bpe_merges_match_sentencepiece_for_all_short_words(
    spark, tmp_path
):
    merges = [
        "aa",
        "ba",
        "ab",
        "bb",
        "baa",
        "aab",
        "aaa",
        "bab",
        "abab",
        "baba",
        "aaaa",
        "bbb",
        "▁a",
        "▁baa",
        "aabb",
    ]
    path = tmp_path / "bpe.model"
    path.write_bytes(
        make_model_file(
            {piece: -rank for rank, piece in enumerate([*merges, *"ab▁"])}, is_bpe=True
        )
    )
    words = [
        "".join(letters)
        for size in range(1, 12)
        for letters in product("ab", repeat=size)
    ]
    assert_same_ids(spark, list(enumerate(words)), PieceModel.load(path))
    path.write_bytes(
        make_model_file({"aab": 0, "aa": -1, "a": -2, "b": -3}, is_bpe=True)
    )
    with pytest.raises(ValueError, match="ranks before one of its parts"):
        PieceModel.load(path)


def test_decodes_edge_case_ids_and_encodes_empty_input(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model.definition).encode("Hello")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, *hello_ids, None, 2, -5, 10**6],), ([3 + 0xC3],)],
        "ids array<int>",
    )
    assert [text for text, in ids_df.select(decode(col("ids"), model)).collect()] == [
        None,
        "",
        "Hello",
        "�",
    ]
    assert encode_documents(table(spark, []), model).collect() == []
