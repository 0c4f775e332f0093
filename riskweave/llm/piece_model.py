"""A SentencePiece model as a table of pieces and costs whose minimum-cost path matches the model's encoding.

For unigram models, a piece's cost is its negative score, and path costs are summed. For BPE models, a piece's cost is
one rank per byte: the rank of the merge across the boundary after that byte. Path costs are concatenated. Of two paths
to the same position, the better one merges first across the boundary before the other's last piece. BPE builds both
identically up to that merge and always applies the best available merge, so its own path beats all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskweave.llm.arrays import binary_array, get_bytes_and_offsets

SPACE_MARK = "▁"
# Maximum word length for lattice encoding, which is quadratic in the word length.
MAX_WORD_BYTES = 512
# Ranks are big-endian so they compare bytewise. The unmerged boundary after a piece sorts after every merge rank.
RANK_BYTES = 3
OPEN_GAP = b"\xff" * RANK_BYTES
# SentencePiece's penalty for an unknown character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` holds ``piece`` (bytes with literal spaces), ``id`` and ``cost``; ``surfaces`` maps ids to bytes."""

    definition: bytes
    is_bpe: bool
    adds_space: bool
    pieces: pa.Table
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model file on the submitting machine. Lossless encoding requires byte fallback."""
        definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=definition)
        all_ids = range(model.get_piece_size())
        is_bpe = not _has_nbest(model)
        byte_ids = {
            bytes.fromhex(model.id_to_piece(i)[3:5]): i
            for i in all_ids
            if model.is_byte(i)
        }
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in all_ids if not any(check(i) for check in special_checks)
        ]
        piece_ids = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids
        }
        scores = {piece: model.get_score(i) for piece, i in piece_ids.items()}
        costs = (
            _compute_merge_costs(scores)
            if is_bpe
            else {piece: -score for piece, score in scores.items()}
        )

        unknown_cost = _UNKNOWN_PENALTY - min(scores.values())
        vocab = {
            byte: (i, OPEN_GAP if is_bpe else unknown_cost * (byte[0] >> 6 != 2))
            for byte, i in byte_ids.items()
        }
        vocab |= {
            piece.encode(): (piece_ids[piece], cost) for piece, cost in costs.items()
        }
        surfaces = {i: piece.encode() for piece, i in piece_ids.items()} | {
            i: byte for byte, i in byte_ids.items()
        }
        columns = {
            "piece": list(vocab),
            "id": pa.array([piece_id for piece_id, _ in vocab.values()], pa.int32()),
            "cost": pa.array(
                [cost for _, cost in vocab.values()],
                pa.binary() if is_bpe else pa.float64(),
            ),
        }
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        return cls(
            definition,
            is_bpe,
            adds_space,
            pa.table(columns),
            [surfaces.get(i, b"") for i in all_ids],
        )

    def joinable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that can be adjacent within a piece or UTF-8 character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        data, offsets = get_bytes_and_offsets(self.pieces["piece"].combine_chunks())
        interior_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        joinable[data[interior_positions - 1], data[interior_positions]] = True
        return joinable


class WordSplitter:
    """Applies the model's text normalisation and splits at byte boundaries that no piece can span."""

    def __init__(self, definition: bytes, joinable: np.ndarray):
        self.model = SentencePieceProcessor(model_proto=definition)
        self.separable = ~joinable.reshape(-1)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = [
            self.model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = get_bytes_and_offsets(pa.array(normalised, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )


def encode_overlong(definition: bytes, words: pa.Array) -> pa.ListArray:
    """Encode normalised words that exceed the lattice size limit with the native SentencePiece encoder."""
    model = SentencePieceProcessor(model_proto=definition)
    # Prepend an out-of-vocabulary character so each word is encoded as it would be mid-text.
    prefix = "\U0010fffd"
    encoded = [
        model.encode(prefix + word.decode())[len(model.encode(prefix)) :]
        for word in words.to_pylist()
    ]
    return pa.array(encoded, pa.list_(pa.int32()))


def _has_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best segmentation, which distinguishes unigram models from BPE."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _compute_merge_costs(scores: dict[str, float]) -> dict[str, bytes]:
    """Compute the BPE merge rank at each byte boundary of each piece in isolation, omitting unreachable pieces."""
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
    }
    costs = {}
    for piece in scores:
        symbols, merge_ranks = list(piece), {}
        while pairs := [
            (ranks[scores[a + b]], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            rank, i = min(pairs)
            merge_ranks[len("".join(symbols[: i + 1]).encode())] = rank
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(symbols) > 1:
            continue
        if any(later < earlier for earlier, later in pairwise(merge_ranks.values())):
            raise ValueError(
                f"The piece {piece!r} ranks before one of its parts, which BPE training never leads to"
            )
        # Boundaries inside a multibyte character get rank 0, ahead of every merge.
        encoded_ranks = (
            merge_ranks.get(offset, 0).to_bytes(RANK_BYTES)
            for offset in range(1, len(piece.encode()))
        )
        costs[piece] = b"".join(encoded_ranks) + OPEN_GAP
    return costs
