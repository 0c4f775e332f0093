"""A dictionary-encoded corpus stored in blocks, each with its own vocabulary and its texts as indices into it.

A per-word lookup over the corpus would shuffle one row per word occurrence. Here only each block's distinct words are
joined, which takes about 20x fewer rows. The blocks are bucketed, so lookup results are shuffled to them and the texts
are not reshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskweave.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    compress_ints,
    slice_batches_by_bytes,
    decompress_ints,
)
from riskweave.llm.scratch import materialize_bucketed
from riskweave.operators.skew import get_shuffle_task_count

# Maps texts to a flat binary array of their words and the word count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


class Block:
    """A stored block whose fields are decoded on demand."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self._row = row
        self.number = row["block"][0].as_py()

    def documents(self) -> pa.RecordBatch:
        """Return the document metadata: all columns except ``text``, plus ``n_words``."""
        return pa.RecordBatch.from_struct_array(self._row["documents"][0].values)

    def codes(self) -> np.ndarray:
        """Return the concatenated words of all documents as indices into ``words``."""
        return self._numbers("codes", np.int32)

    def words(self) -> pa.Array:
        """Return the block's vocabulary of distinct words."""
        return binary_array(
            self._numbers("word_bytes", np.uint8),
            sizes_to_offsets(self._numbers("word_sizes", np.int32)),
        )

    def per_word(self, **columns: pa.Array | np.ndarray) -> pa.Table:
        """Build a table of ``block``, ``code`` and the given columns, with one row per distinct word."""
        vocab_size = len(next(iter(columns.values())))
        return pa.table(
            {
                "block": np.full(vocab_size, self.number),
                "code": np.arange(vocab_size, dtype=np.int32),
                **columns,
            }
        )

    def _numbers(self, name: str, dtype: type) -> np.ndarray:
        return decompress_ints(self._row[name][0].as_buffer(), dtype)


class CodedCorpus:
    """A DataFrame with ``text``, encoded in blocks of about ``block_words`` words. A text never spans blocks."""

    def __init__(
        self, rows: DataFrame, make_splitter: Callable[[], Splitter], block_words: int
    ):
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splitter = None
            block_ids = count(TaskContext.get().partitionId() << 24)
            doc_buffer = []
            word_buffer = []
            for batch in slice_batches_by_bytes(batches):
                splitter = splitter or make_splitter()
                words, word_counts = splitter(batch["text"])
                # take() copies the rows, which allows the batch's text buffers to be freed.
                metadata = batch.drop_columns("text").take(np.arange(len(batch)))
                doc_buffer.append(
                    metadata.append_column(
                        "n_words", pa.array(word_counts, pa.int64())
                    ).to_struct_array()
                )
                word_buffer.append(words.dictionary_encode())
                if (
                    sum(map(len, word_buffer)) + sum(map(len, doc_buffer))
                    >= block_words
                ):
                    yield _flush_block(next(block_ids), doc_buffer, word_buffer)
            if doc_buffer:
                yield _flush_block(next(block_ids), doc_buffer, word_buffer)

        metadata_schema = (
            rows.drop("text").selectExpr("*", "0L as n_words").schema.simpleString()
        )
        schema = f"block long, documents array<{metadata_schema}>, codes binary, word_sizes binary, word_bytes binary"
        self._blocks = materialize_bucketed(
            rows.mapInArrow(encode_partition, schema),
            "block",
            get_shuffle_task_count(rows.sparkSession),
        )
        self.block_count = self._blocks.count()

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(Block(batch.slice(row_index, 1))).to_batches(
                        100_000
                    )

        return self._blocks.mapInArrow(map_partition, schema)

    def map_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` on ``block`` and apply ``func`` to each block and its matching rows."""

        def map_cogroup(block_row: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            _release_memory()
            return func(Block(block_row), lookup_rows)

        lookup_df = lookup_df.withColumnRenamed("block", "answered").groupBy("answered")
        return (
            self._blocks.groupBy("block")
            .cogroup(lookup_df)
            .applyInArrow(map_cogroup, schema)
        )


def _release_memory() -> None:
    """Release unused memory from Arrow's pool, where it would otherwise be unavailable to NumPy."""
    pa.default_memory_pool().release_unused()


def _flush_block(
    block_id: int,
    doc_buffer: list[pa.StructArray],
    word_buffer: list[pa.DictionaryArray],
) -> pa.RecordBatch:
    """Build a block from the buffered slices and clear both buffers."""
    encoded = pa.chunked_array(word_buffer).unify_dictionaries()
    documents = pa.concat_arrays(doc_buffer)
    doc_buffer.clear()
    word_buffer.clear()
    encoded = encoded.combine_chunks()
    _release_memory()
    codes = encoded.indices.to_numpy()
    # Assign smaller codes to frequent words to improve compression.
    frequency_order = np.argsort(
        -np.bincount(codes, minlength=len(encoded.dictionary)), kind="stable"
    )
    data, offsets = get_bytes_and_offsets(encoded.dictionary.take(frequency_order))
    return pa.record_batch(
        {
            "block": [block_id],
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "codes": [
                compress_ints(np.argsort(frequency_order).astype(np.int32)[codes])
            ],
            "word_sizes": [compress_ints(np.diff(offsets).astype(np.int32))],
            "word_bytes": [compress_ints(data)],
        }
    )
