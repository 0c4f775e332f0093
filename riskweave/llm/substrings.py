"""Substring deduplication of a corpus using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Parsing every document against every reference block would be quadratic, so blocks are partitioned by content. Each
window of words has an *anchor*, its minimum n-gram hash (a minimizer), and each text is split into overlapping
*phrases* whose windows share an anchor. Identical windows have identical anchors, so a phrase can only have a long
factor in its anchor's block, and a phrase whose anchor occurs once has none at all.

A block stores each distinct phrase once, with its occurrence count. A task indexes the block and factorizes its phrases
greedily. A match may straddle the end of a factor, so parsing resumes at the first window that crosses that boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from riskweave.llm import arrays
from riskweave.llm.documents import (
    SPACE_CHARACTERS,
    mangle_columns,
    text_hash_key,
    text_or_empty,
    restore_columns,
)
from riskweave.llm.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_cleanup,
)
from riskweave.operators.skew import (
    key_hash,
    salted_lookup_join,
    get_min_skew_rows,
    get_shuffle_task_count,
)

_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """``window`` is the minimum duplicate length in words. The other settings affect partitioning, not the result."""

    window: int = 35
    anchor_words: int = 8
    block_words: int = 400_000
    max_anchor_phrases: int = 2_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError("anchor_words must lie between 1 and window")


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove every window of words that also occurs elsewhere, in the same or another document. No rows are dropped.

    All occurrences are removed, including the first. Adds ``n_words``, ``n_removed`` and the removed ``spans`` as
    zero-based word ranges. Whitespace between the remaining words is preserved. Every row counts as an occurrence
    regardless of its id, so duplicate rows at least one window long become empty. Null, empty and shorter texts are
    unchanged. Other columns pass through unless they collide with an output column. Empty input gives empty output.
    """
    spark = docs.sparkSession
    keyed_docs = mangle_columns(docs).withColumn("key", text_hash_key())

    def find_spans_per_text() -> DataFrame:
        texts = keyed_docs.groupBy("key").agg(
            first(text_or_empty()).alias("text"), count("*").alias("copies")
        )
        texts = materialize_bucketed(texts, "key", get_shuffle_task_count(spark))
        matches = _repeated_spans(texts, config).groupBy("key")
        matches = matches.agg(collect_list(struct("start", "length")).alias("found"))
        return texts.select("key", "copies").join(matches, "key", "left")

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(text: pa.Array, span_lists: pa.Array) -> pa.Array:
        slices = arrays.slice_batches_by_bytes(
            [pa.record_batch({"text": text, "found": span_lists})]
        )
        return pa.concat_arrays(
            [_remove_spans(batch["text"], batch["found"]) for batch in slices]
        )

    spans = materialize_with_cleanup(spark, find_spans_per_text)
    skew_threshold = max(
        get_min_skew_rows(spark),
        (spans.agg(F.sum("copies")).first()[0] or 0) // get_shuffle_task_count(spark),
    )
    hot_keys = [
        key
        for key, in spans.filter(col("copies") > skew_threshold)
        .select(key_hash(["key"]))
        .collect()
    ]
    result = salted_lookup_join(
        keyed_docs, spans.drop("copies"), ["key"], busy=hot_keys
    ).withColumn("cut", remove_spans_udf("text", "found"))
    trimmed = when(col("cut.n_removed") > 0, btrim("cut.text", lit(SPACE_CHARACTERS)))
    added_columns = ["n_words", "n_removed", "spans"]
    output_columns = {
        "text": coalesce(trimmed, "text"),
        **{name: col("cut")[name] for name in added_columns},
    }
    return restore_columns(result.withColumns(output_columns), docs, added_columns)


def _repeated_spans(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Find spans (``key``, ``start``, ``length``) covering duplicate windows in materialized texts with ``copies``."""
    spark = texts.sparkSession
    phrase_key = ["anchor", "content"]
    candidates = materialize_with_cleanup(
        spark,
        lambda: _filter_shared_anchors(materialize(_extract_phrases(texts, config))),
    )
    representative = F.min(struct("key", "start", "length")).alias("sample")
    unique_phrases = (
        candidates.groupBy(*phrase_key)
        .agg(F.sum("copies").alias("copies"), representative)
        .select(*phrase_key, "copies", "sample.*")
    )
    reference = materialize(_with_phrase_words(unique_phrases, texts))

    # Text shared by many documents skews an anchor with too many distinct phrases for one block. Parse those phrases
    # recursively as texts, using each full window as its own anchor, so that no anchor has more than one phrase.
    anchor_counts = reference.groupBy("anchor").count()
    hot_anchors = materialize(
        anchor_counts.filter(col("count") > config.max_anchor_phrases).select("anchor")
    )
    if config.anchor_words == config.window or hot_anchors.isEmpty():
        factors = _compute_factors(reference, config)
    else:
        skewed_phrases = reference.join(hot_anchors, "anchor", "left_semi").select(
            struct(*phrase_key).alias("key"), "text", "copies"
        )
        skewed_spans = _repeated_spans(
            materialize(skewed_phrases), replace(config, anchor_words=config.window)
        )
        factors = _compute_factors(
            reference.join(hot_anchors, "anchor", "left_anti"), config
        )
        factors = factors.unionByName(
            skewed_spans.selectExpr("key.*", "start as offset", "length")
        )
    matches = salted_lookup_join(
        candidates.select(*phrase_key, "key", "start"),
        materialize(factors),
        phrase_key,
        "inner",
    )
    return matches.selectExpr("key", "start + offset as start", "length")


def _extract_phrases(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the position, ``anchor`` and ``content`` hash of every phrase in each text."""
    window = config.window
    ngrams_per_window = config.window - config.anchor_words + 1

    def split_into_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, 1 << 19):
            words = arrays.split_words(batch["text"])
            hashes = words.hashes()
            window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
            window_starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
            window_rows = np.repeat(np.arange(len(batch)), window_counts)
            ngrams = arrays.ngram_hashes(arrays.mix64(hashes), config.anchor_words)
            anchors = _sliding_minima(ngrams, ngrams_per_window)[window_starts]
            runs = np.union1d(
                arrays.run_starts(anchors), arrays.run_starts(window_rows)
            )
            # Only periodic text has anchor runs longer than ngrams_per_window. Split them to keep phrases short.
            first_windows = np.flatnonzero(
                arrays.concat_ranges(0, np.diff(runs, append=len(window_starts)))
                % ngrams_per_window
                == 0
            )
            extra_words = np.diff(first_windows, append=len(window_starts)) - 1
            window_hashes = arrays.ngram_hashes(hashes, window)
            start = window_starts[first_windows]
            row_idx = window_rows[first_windows]
            anchor_repeats = np.cumsum(
                ngrams[window_starts + ngrams_per_window - 1] == anchors
            )
            content_hash = (
                arrays.mix64(window_hashes[start] + extra_words.view(np.uint64))
                + window_hashes[start + extra_words]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "copies": batch["copies"].take(row_idx),
                    "start": (start - words.offsets[row_idx]).astype(np.int32),
                    "length": (window + extra_words).astype(np.int32),
                    "anchor": anchors[first_windows].view(np.int64),
                    "content": content_hash.view(np.int64),
                    "is_periodic": anchor_repeats[first_windows + extra_words]
                    > anchor_repeats[first_windows],
                }
            )

    fields = "copies long, start int, length int, anchor long, content long, is_periodic boolean"
    return texts.mapInArrow(
        split_into_phrases,
        f"key {texts.schema['key'].dataType.simpleString()}, {fields}",
    )


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _filter_shared_anchors(phrases: DataFrame) -> DataFrame:
    """Keep phrases whose anchor occurs more than once, including periodic ones, which may repeat within themselves."""
    total = F.sum(col("copies") + col("is_periodic").cast("long"))
    shared_anchors = (
        phrases.groupBy("anchor")
        .agg(total.alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    return salted_lookup_join(
        phrases.drop("is_periodic"),
        materialize(shared_anchors),
        ["anchor"],
        "left_semi",
    )


def _with_phrase_words(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the text of each distinct phrase from its representative document."""

    def extract_phrase_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches):
            words = arrays.split_words(batch["text"])
            spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            first_word = (
                np.repeat(words.offsets[:-1], batch["wanted"].value_lengths())
                + spans["start"].to_numpy()
            )
            starts = words.starts[first_word]
            sizes = words.ends[first_word + spans["length"].to_numpy() - 1] - starts
            text = arrays.binary_array(
                words.data[arrays.concat_ranges(starts, sizes)],
                arrays.sizes_to_offsets(sizes),
            )
            yield spans.drop_columns("start").append_column(
                "text", text.view(pa.string())
            )

    phrase_spans = sort_array(
        collect_list(struct("start", "length", "anchor", "content", "copies"))
    ).alias("wanted")
    texts_with_spans = texts.join(
        phrases.groupBy("key").agg(phrase_spans), "key"
    ).select("text", "wanted")
    return texts_with_spans.mapInArrow(
        extract_phrase_text,
        "length int, anchor long, content long, copies long, text string",
    )


def _compute_factors(reference: DataFrame, config: PassageDedupConfig) -> DataFrame:
    def parse(block: pa.Table) -> pa.Table:
        return _parse_block(block, config.window)

    min_blocks = (
        reference.agg(F.sum("length")).first()[0] or 0
    ) // config.block_words + 1
    block_id = pmod(
        "anchor", max(min_blocks, 4 * get_shuffle_task_count(reference.sparkSession))
    )
    grouped = reference.drop("length").withColumn("block", block_id).groupBy("block")
    return grouped.applyInArrow(
        parse, "anchor long, content long, offset int, length int"
    )


def _parse_block(block: pa.Table, window: int) -> pa.Table:
    """Find factors of at least ``window`` words that recur in the block. Parsing is vectorized across phrases."""
    words = arrays.split_words(block["text"].combine_chunks())
    codes = words.values().dictionary_encode().indices.to_numpy()
    sizes = np.diff(words.offsets)
    window_starts = arrays.concat_ranges(words.offsets[:-1], sizes - window + 1)
    match_index = _build_match_index(codes, window_starts, window)
    # A phrase duplicated in the corpus is stored only once in the block, so let its windows match themselves.
    duplicate_starts = window_starts[
        np.repeat(block["copies"].to_numpy() > 1, sizes - window + 1)
    ]
    match_index[duplicate_starts] = duplicate_starts

    match_starts = np.append(np.flatnonzero(match_index >= 0), len(codes))
    ends = np.repeat(words.offsets[1:], sizes)
    phrases = np.arange(len(block))
    cursors = words.offsets[:-1]
    steps = np.arange(sizes.max() + 1)
    factors = []
    while len(phrases):
        cursors = match_starts[np.searchsorted(match_starts, cursors)]
        is_active = cursors < words.offsets[phrases + 1]
        phrases = phrases[is_active]
        cursors = cursors[is_active]
        target_idx = cursors[:, None] + steps
        source_idx = match_index[cursors][:, None] + steps
        in_bounds = (target_idx < ends[cursors][:, None]) & (
            source_idx < ends[match_index[cursors]][:, None]
        )
        lengths = (
            in_bounds
            & (
                codes.take(target_idx, mode="clip")
                == codes.take(source_idx, mode="clip")
            )
        ).argmin(axis=1)
        factors.append(
            np.stack([phrases, cursors - words.offsets[phrases], lengths])[
                :, lengths >= window
            ]
        )
        cursors = cursors + np.maximum(lengths - window + 1, 1)
    row_idx, offsets, lengths = np.concatenate(factors, axis=1).astype(np.int32)
    matches = block.select(["anchor", "content"]).take(row_idx)
    return matches.append_column("offset", pa.array(offsets)).append_column(
        "length", pa.array(lengths)
    )


def _build_match_index(
    codes: np.ndarray, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Map each position to another position with the same window hash, or -1 if there is none."""
    hashes = arrays.ngram_hashes(arrays.mix64(codes.astype(np.uint64) + 1), window)[
        window_starts
    ]
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = window_starts[order[duplicates]]
    right = window_starts[order[duplicates + 1]]
    match_index = np.full(len(codes), -1)
    match_index[left], match_index[right] = right, left
    return match_index


def _remove_spans(strings: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping spans and remove them along with the preceding whitespace."""
    words = arrays.split_words(strings)
    text_offsets = arrays.get_bytes_and_offsets(strings)[1]
    spans = span_lists.flatten()
    first_word = (
        np.repeat(words.offsets[:-1], span_lists.value_lengths().fill_null(0))
        + spans.field("start").to_numpy()
    )
    covered = np.zeros(len(words.starts), bool)
    covered[arrays.concat_ranges(first_word, spans.field("length").to_numpy())] = True

    word_rows = np.repeat(np.arange(len(strings)), np.diff(words.offsets))
    runs = arrays.run_starts(2 * word_rows + covered)
    start = runs[covered[runs]]
    length = np.diff(runs, append=len(covered))[covered[runs]]
    row_idx = word_rows[start]
    is_first = start == words.offsets[row_idx]
    byte_starts = np.where(is_first, text_offsets[row_idx], words.ends[start - 1])
    byte_lengths = words.ends[start + length - 1] - byte_starts
    span_offsets = np.searchsorted(row_idx, np.arange(len(strings) + 1))
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(byte_starts, byte_lengths)
    )
    merged = pa.StructArray.from_arrays(
        [start - words.offsets[row_idx], length], ["start", "length"]
    )
    columns = {
        "text": arrays.binary_array(
            remaining_bytes,
            text_offsets - arrays.sizes_to_offsets(byte_lengths)[span_offsets],
        ).view(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(arrays.sizes_to_offsets(length)[span_offsets]),
        "spans": pa.ListArray.from_arrays(span_offsets, merged),
    }
    return pa.record_batch(columns).to_struct_array()
