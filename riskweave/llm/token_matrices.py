"""Write a corpus as packed token id matrices for variable-length attention.

Document chunks are hash-partitioned into shards of a few million tokens, and each shard is packed by best-fit
decreasing. Token ids cross the network only once, the shards come out shuffled, and packing them independently costs
about one extra window per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from riskweave.llm.arrays import (
    binary_array,
    concat_ranges,
    get_bytes_and_offsets,
    run_starts,
)
from riskweave.llm.best_fit import Placement, plan_best_fit
from riskweave.llm.documents import select_texts
from riskweave.llm.tokenizing import Encoding, token_pieces
from riskweave.sources.storage import write_table

SEQUENCES_SCHEMA = (
    "shard long, sequence_no long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class SequenceBatch(NamedTuple):
    """Token and position id matrices with one row per sequence, plus each sequence's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[np.ndarray]


def packed_sequences(
    docs: DataFrame, encoding: Encoding, window: int = 2048, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return one row per packed sequence, numbered within its ``shard``. A shard covers about ``shard_bytes`` of text.

    ``input_ids`` and ``position_ids`` hold ``window`` values of the encoding's dtype. Positions reset to 0 for each
    segment. After ``n_tokens``, token ids are padded with the EOS id and positions with 0. Segment ``i`` spans
    ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the tokens of ``doc_ids[i]`` from offset ``starts[i]``.

    Texts longer than the window are split, not truncated, and a null or empty text yields just the EOS id. All rows
    are included, even duplicates and those with a null id. Chunks of equal length are ordered by document id and start
    offset. Other columns are ignored. Empty input gives empty output.
    """
    if window - 1 > np.iinfo(encoding.dtype).max:
        raise ValueError(
            f"Positions in a window of {window} don't fit the type {encoding.dtype}"
        )
    num_shards = (
        1
        + (select_texts(docs).agg(F.sum(octet_length("text") + 16)).first()[0] or 0)
        // shard_bytes
    )

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, encoding, window)

    chunks = token_pieces(docs, encoding, window).drop("doc_tokens")
    shard_id = pmod(xxhash64("doc_id", "start", "ids"), num_shards)
    return (
        chunks.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack, SEQUENCES_SCHEMA)
    )


def write_token_matrices(
    docs: DataFrame, output_dir: str, encoding: Encoding, window: int = 2048
) -> DataFrame:
    """Write ``packed_sequences`` to Parquet, overwriting existing output, and return a DataFrame over the files."""
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    write_table(packed_sequences(docs, encoding, window), output_dir, **options)
    return docs.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(output_dir)


def read_token_matrices(
    path: str, dtype: str, batch_size: int = 64
) -> Iterator[SequenceBatch]:
    """Read one output file in batches, as a training loop would. Does not require Spark."""
    for batch in pq.ParquetFile(path).iter_batches(
        batch_size, columns=list(SequenceBatch._fields)
    ):
        ids, positions = (
            get_bytes_and_offsets(batch[name])[0].view(dtype)
            for name in ("input_ids", "position_ids")
        )
        cu_seqlens = list(batch["cu_seqlens"].to_numpy(zero_copy_only=False))
        yield SequenceBatch(
            ids.reshape(len(batch), -1), positions.reshape(len(batch), -1), cu_seqlens
        )


def _pack_shard(chunks: pa.Table, encoding: Encoding, window: int) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "ids")]
    chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
    lengths, counts = np.unique(chunks["length"].to_numpy(), return_counts=True)
    plan = Placement(
        *np.array(plan_best_fit(dict(zip(lengths.tolist(), counts.tolist())), window)).T
    )
    relative_row, slot = np.divmod(
        concat_ranges(0, plan.count), np.repeat(plan.each, plan.count)
    )
    row = np.repeat(plan.sequence, plan.count) + relative_row
    offset = np.repeat(plan.offset, plan.count) + slot * chunks["length"].to_numpy()

    order = np.lexsort((offset, row))
    chunks = chunks.take(order).combine_chunks().to_batches()[0]
    row = row[order]
    offset = offset[order]
    length = chunks["length"].to_numpy()
    num_sequences = row[-1] + 1
    segment_offsets = np.append(run_starts(row), len(row))
    token_counts = (offset + length)[segment_offsets[1:] - 1]
    is_token = np.arange(window) < token_counts[:, None]
    ids = np.full((num_sequences, window), encoding.end_id, encoding.dtype)
    positions = np.zeros_like(ids)
    ids[is_token], positions[is_token] = get_bytes_and_offsets(chunks["ids"])[0].view(
        encoding.dtype
    ), concat_ranges(0, length)
    cu_seqlens = np.insert(offset + length, segment_offsets[:-1], 0).astype(np.int32)
    return pa.table(
        {
            "shard": chunks["shard"][:num_sequences],
            "sequence_no": np.arange(num_sequences),
            "n_tokens": token_counts.astype(np.int32),
            "input_ids": binary_array(ids, np.arange(num_sequences + 1) * window),
            "position_ids": binary_array(
                positions, np.arange(num_sequences + 1) * window
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                segment_offsets + np.arange(num_sequences + 1), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, chunks["doc_id"]),
            "starts": pa.ListArray.from_arrays(segment_offsets, chunks["start"]),
        }
    )
