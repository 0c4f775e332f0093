"""Test token chunks against the tokenizer, and packing against a naive best-fit decreasing implementation."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import queries
from riskweave.llm.best_fit import plan_best_fit
from riskweave.llm.packing import pack_documents, pack_pieces
from riskweave.llm.token_matrices import packed_sequences, read_token_matrices
from riskweave.llm.tokenizing import Encoding, token_pieces, tokenizer_path
from tests.llm.corpora import edge_case_rows, read_corpus_rows, table
from tests.support import collect_rows


def byte_encoding() -> Encoding:
    return Encoding(
        tokenizer_path("byte_bpe_50k.json"), 50256, "<u2", literal_specials=True
    )


def expected_pieces(rows, encoding: Encoding, seq_len: int) -> Counter:
    tokenizer = Tokenizer.from_file(encoding.path)
    pieces = Counter()
    tokenizer.encode_special_tokens = encoding.literal_specials
    for doc_id, text in rows:
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                encoding.end_id,
            ],
            encoding.dtype,
        )
        pieces.update(
            (doc_id, start, ids[start : start + seq_len].tobytes())
            for start in range(0, len(ids), seq_len)
        )
    return pieces


def best_fit_bin_sizes(lengths, capacity: int) -> list[int]:
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_sequence_lengths(placements) -> list[int]:
    """Return the sorted sequence lengths, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def assert_best_fit(pieces: list[dict], seq_len: int) -> None:
    placements = [
        (piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces
    ]
    assert get_sequence_lengths(placements) == best_fit_bin_sizes(
        [piece["length"] for piece in pieces], seq_len
    )


def word_boundary_fuzz_rows() -> list[tuple]:
    """Generate deliberately garbled text with many word-boundary edge cases."""
    rng, fragments = random.Random(1), [
        *" \t\n.,'sAb1é門!",
        "  ",
        " ",
        "　",
        "́",
        "\x85",
        "\x1f",
        "'ll",
    ]
    fragments += ["\x01", "\x01 !", " !"]
    return [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(400)]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda seq_len: st.tuples(st.just(seq_len), st.lists(st.integers(1, seq_len)))
    )
)
def test_histogram_plan_matches_best_fit_decreasing(case):
    seq_len, lengths = case[0], case[1] * 7
    placements = [
        (
            step.sequence + i // step.each,
            step.offset + i % step.each * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), seq_len)
        for i in range(step.count)
    ]
    assert get_sequence_lengths(placements) == best_fit_bin_sizes(lengths, seq_len)


def test_packing_layout_matches_reference_on_sample_corpus(spark, sample_dir):
    pieces = collect_rows(queries.packing_layout(spark, sample_dir))
    expected = expected_pieces(
        read_corpus_rows(sample_dir), queries.packing_encoding(), 2048
    )
    doc_lengths = Counter()
    for doc_id, _, ids in expected:
        doc_lengths[doc_id] += len(ids) // 4
    digests = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_lengths[doc_id])
        for doc_id, start, ids in expected
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(digests)
    assert_best_fit(pieces, 2048)


def test_packing_handles_edge_cases_and_skewed_lengths(spark):
    rows = (
        edge_case_rows()
        + word_boundary_fuzz_rows()
        + [(7, "the same few words")] * 2000
    )
    encoding = queries.packing_encoding()
    pieces = collect_rows(
        pack_documents(table(spark, rows, clashing=True), encoding, 512)
    )
    assert Counter(
        (row["doc_id"], row["start"], row["ids"]) for row in pieces
    ) == expected_pieces(rows, encoding, 512)
    assert_best_fit(pieces, 512)


def test_matrices_contain_each_token_once_and_reset_position_ids(spark):
    rows = edge_case_rows() + word_boundary_fuzz_rows()
    actual = Counter()
    shards = defaultdict(list)
    for row in collect_rows(
        packed_sequences(
            table(spark, rows, clashing=True), byte_encoding(), 256, shard_bytes=300_000
        )
    ):
        ids, positions = (
            np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids")
        )
        bounds = row["cu_seqlens"]
        assert (
            len(ids) == len(positions) == 256
            and bounds[0] == 0
            and bounds[-1] == row["n_tokens"]
        )
        assert set(ids[bounds[-1] :]) <= {50256} and not positions[bounds[-1] :].any()
        for doc_id, start, offset, end in zip(
            row["doc_ids"], row["starts"], bounds[:-1], bounds[1:], strict=True
        ):
            actual[doc_id, start, ids[offset:end].tobytes()] += 1
            assert positions[offset:end].tolist() == list(range(end - offset))
            shards[row["shard"]].append(
                {
                    "sequence_id": row["sequence_no"],
                    "offset": offset,
                    "length": end - offset,
                }
            )
    assert actual == expected_pieces(rows, byte_encoding(), 256) and len(shards) > 2
    for pieces in shards.values():
        assert_best_fit(pieces, 256)


def test_written_matrices_decode_to_original_corpus(spark, small_dir, tmp_path):
    written = collect_rows(queries.token_matrices(spark, small_dir, str(tmp_path)))
    pieces_by_doc = defaultdict(dict)
    for row in written:
        segments = np.split(
            np.frombuffer(row["input_ids"], "<u2"), row["cu_seqlens"][1:]
        )
        for doc_id, start, ids in zip(row["doc_ids"], row["starts"], segments):
            pieces_by_doc[doc_id][start] = ids.tolist()
    tokenizer = Tokenizer.from_file(byte_encoding().path)
    decoded = {
        doc_id: tokenizer.decode(sum(map(pieces.get, sorted(pieces)), [])[:-1])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert decoded == dict(read_corpus_rows(small_dir))
    batches = [
        batch
        for file in Path(tmp_path).rglob("*.parquet")
        for batch in read_token_matrices(file, "<u2", 10)
    ]
    loaded = [row.tobytes() for batch in batches for row in batch.input_ids]
    assert sorted(loaded) == sorted(row["input_ids"] for row in written)
    assert (
        batches[0].position_ids.shape == (10, 2048) and len(batches[0].cu_seqlens) == 10
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = table(spark, [])
    assert (
        pack_documents(empty_df, byte_encoding()).collect()
        == packed_sequences(empty_df, byte_encoding()).collect()
        == []
    )
    with pytest.raises(ValueError, match="don't fit"):
        token_pieces(empty_df, Encoding(byte_encoding().path, 0, "u1"), 8)
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.createDataFrame([(9,)], "length int"), 8)
