"""Tokenize documents with a ``tokenizers`` file and split the token ids into chunks that fit a context window."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE

from riskweave.llm.arrays import (
    binary_array,
    is_space,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    slice_batches_by_bytes,
)
from riskweave.llm.documents import select_texts

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PROBE_TEXT = "It's 10  o'clock,\n\n and\tthe café   isn't  open .\r\nOr is it? See example.com,or www.example.org... "
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Delimits the words batched into one tokenizer call. It contains a safe split point, so no word can contain it.
_SEPARATOR = "\x01 !"
_MAX_CACHED_WORDS = 1_500_000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: a ``tokenizers`` file on the driver, the EOS id ending each document, and the NumPy dtype.

    If ``literal_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    dtype: str = "<u4"
    literal_specials: bool = False


def token_pieces(docs: DataFrame, encoding: Encoding, window: int) -> DataFrame:
    """Tokenize each document, append the EOS id, and split into full windows plus a remainder, without truncation.

    Returns one row per chunk: ``start`` is its token offset in the document, ``doc_tokens`` is the document's token
    count, and ``ids`` holds the chunk's token ids as bytes. A null or empty text yields one chunk with only the EOS
    id. Every row of ``docs`` is processed regardless of its id, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    definition = Path(encoding.path).read_text(encoding="utf-8")
    _validate_tokenizer(definition, encoding)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, 4 << 20):
            # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = _CachingWordEncoder(
                    tokenizer_bc.value["definition"], encoding
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], encoding.end_id)
            sizes = np.diff(offsets) + 1
            chunk_counts = -(-sizes // window)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = concat_ranges(0, chunk_counts) * window
            length = np.minimum(window, sizes[row_idx] - start)
            columns = [
                batch["doc_id"].take(row_idx),
                start,
                length,
                sizes[row_idx],
                binary_array(ids, sizes_to_offsets(length)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_texts(docs).mapInArrow(tokenize_and_chunk, PIECES_SCHEMA)


def _load_tokenizer(definition: str, encoding: Encoding) -> Tokenizer:
    # Spark already runs a task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = encoding.literal_specials
    return tokenizer


def _validate_tokenizer(definition: str, encoding: Encoding) -> None:
    """Raise ``ValueError`` if token ids overflow the dtype or a word's tokens depend on neighbouring words."""
    tokenizer = _load_tokenizer(definition, encoding)
    if (
        max(tokenizer.get_vocab_size() - 1, encoding.end_id)
        > np.iinfo(encoding.dtype).max
    ):
        raise ValueError(
            f"The ids of {encoding.path} don't fit the type {encoding.dtype}"
        )
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    per_word_ids, _ = _CachingWordEncoder(definition, encoding).encode(
        pa.array([probe])
    )
    if per_word_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"{encoding.path} doesn't split texts at white space and punctuation"
        )


class _CachingWordEncoder:
    """Encoder that caches token ids per word. Produces the same ids as the tokenizer, several times faster."""

    def __init__(self, definition: str, encoding: Encoding):
        self.tokenizer = _load_tokenizer(definition, encoding)
        self.dtype = encoding.dtype
        self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.separator_id = self.tokenizer.token_to_id(_SEPARATOR)
        if isinstance(self.tokenizer.model, BPE):
            # Words are already deduplicated, so the model's own cache would only add overhead.
            self.tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(strings)
        split_offsets = _safe_split_offsets(data, text_offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy().astype(np.int64)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        # It is faster to build the hash table on the small batch and probe it with the large cache than the reverse.
        matches = pc.index_in(self.words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = [
            self._tokenize(new_words[start : start + 1024])
            for start in range(0, len(new_words), 1024)
        ]
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *new_ids])
        return self.ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        joined = _SEPARATOR.join(words.cast(pa.string()).to_numpy(zero_copy_only=False))
        ids = np.array(
            self.tokenizer.encode_batch_fast(
                [joined + _SEPARATOR], add_special_tokens=False
            )[0].ids
        )
        ends = np.flatnonzero(ids == self.separator_id)
        offsets = np.append(0, ends - np.arange(len(words)))
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, ends).astype(self.dtype)
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the text can be split without breaking a token.

    Splits fall between texts, at the start of whitespace, before a word's leading space, and between a letter and a
    comma or full stop.
    """
    is_visible = np.arange(256) > 32
    is_visible[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] - np.uint8(33) < 94)
    other_spaces = np.flatnonzero((data[:-1] == 32) & ~is_boundary[:-2])
    is_boundary[other_spaces[is_visible[data[other_spaces + 1]]]] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[
        before_punctuation[(data[before_punctuation] | 32) - np.uint8(ord("a")) < 26]
        + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
