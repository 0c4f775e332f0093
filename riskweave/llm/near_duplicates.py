"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and exact Jaccard verification.

Identical texts are first collapsed into one node. LSH buckets with the same smallest node (the pivot) form that node's
neighbourhood, so every pair that matches in a band shares a neighbourhood. Tasks process blocks of a neighbourhood and
return a spanning forest instead of all matching pairs. For neighbourhoods with several blocks, a second pass compares
nodes that are still unconnected across blocks. Runtime is therefore linear in the size of a near-duplicate cluster, and
no bucket is ever truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskweave.llm import arrays
from riskweave.llm.documents import (
    NON_SPACE,
    keep_first_by_key,
    mangle_columns,
    text_hash_key,
    text_or_empty,
    select_texts,
    restore_columns,
)
from riskweave.llm.scratch import materialize, materialize_with_cleanup
from riskweave.llm.setsketch import SetSketch
from riskweave.operators.graph import connected_components
from riskweave.operators.skew import salted_lookup_join

# Fixed overhead added to each set's shingle count when sizing blocks, to bound both the number of sets and their bytes.
_SET_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle``-word n-grams have a Jaccard similarity of at least ``min_percent``."""

    shingle: int = 5
    min_percent: int = 80
    sketch: SetSketch = SetSketch()
    block_sets: int = 512

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )
        if self.sketch.miss_rate(self.min_percent / 100) > 1e-3:
            raise ValueError(
                "The sketch would miss links at this similarity; give it more bands or fewer rows"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Words are ASCII-lowercased before comparison. A text shorter than the shingle size forms one shingle. A null or
    blank text has no shingles and matches nothing. ``kept`` is true when ``doc_id`` equals ``component_id``. Rows that
    share an id are each evaluated on their own text, and duplicate rows produce duplicate results. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    sketches = _sketch_documents(docs, config)
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _group_texts(docs, sketches, config)
    )
    joined_df = salted_lookup_join(sketches.drop("bands"), groups, ["key"])
    component_id = coalesce("component_id", "doc_id")
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns regardless of name.

    The row with the smallest id is kept, with nulls ordered last and ties broken by text hash. Exact duplicate rows are
    reduced to one. All rows with null or blank text are kept.
    """
    groups = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _group_texts(docs, _sketch_documents(docs, config), config),
    )
    mangled_df = mangle_columns(docs)
    has_words = text_or_empty().rlike(NON_SPACE)
    distinct_df = keep_first_by_key(
        mangled_df.filter(has_words).withColumn("key", text_hash_key())
    )
    deduplicated_df = distinct_df.join(
        groups.filter("key != kept_key").select("key"), "key", "left_anti"
    )
    return restore_columns(
        deduplicated_df.drop("key").unionByName(mangled_df.filter(~has_words)), docs
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = arrays.split_words(texts, lower=True)
    word_hashes = words.hashes()
    offsets = words.offsets.tolist()
    shingle_hashes = arrays.ngram_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < shingle_size:
            sets.append(
                arrays.ngram_hashes(word_hashes[start:end], max(1, end - start))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(sorted_hashes[arrays.run_starts(sorted_hashes)])
    return sets


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = config.sketch

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, 1 << 17):
            sets = shingle_sets(batch["text"], config.shingle)
            band_keys = sketch.band_keys(sketch.registers(sets))
            bands = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * sketch.bands, band_keys.reshape(-1)
            )
            sizes = pa.array(list(map(len, sets)), pa.int64())
            yield batch.drop_columns("text").append_column(
                "n_shingles", sizes
            ).append_column("bands", bands)

    schema = "doc_id long, key binary, n_shingles long, bands array<long>"
    return materialize(
        select_texts(docs)
        .withColumn("key", text_hash_key())
        .mapInArrow(compute_band_keys, schema)
    )


def _group_texts(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-blank text's ``key`` to its ``component_id`` and the ``kept_key`` of the text with that id."""
    grouped_by_key = sketches.filter("n_shingles > 0").groupBy("key")
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "bands")]
    nodes = grouped_by_key.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    # Materialize the generated node ids before using them, so they can't change when a task is rerun.
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    members = _bucket_neighbourhoods(nodes)
    shingles_df = _compute_shingle_sets(
        docs, nodes.select("key", "node").join(members, "node", "left_semi"), config
    )

    members = salted_lookup_join(
        members,
        materialize(members.groupBy("pivot").agg(_blocks(config).alias("blocks"))),
        ["pivot"],
    )
    labels = connected_components(
        _find_similarity_edges(_tiles_within_blocks(members), shingles_df, config)
    )
    tiles = materialize(
        _tiles_across_blocks(
            members.filter("blocks > 1").drop("blocks"), labels, config
        )
    )
    if (
        not tiles.isEmpty()
        and not (
            cross_block_edges := materialize(
                _find_similarity_edges(tiles, shingles_df, config)
            )
        ).isEmpty()
    ):
        labels = connected_components(labels.toDF("a", "b").union(cross_block_edges))

    labelled_df = materialize(
        nodes.join(labels, "node", "left").select(
            "key", "doc_id", _component_label().alias("component")
        )
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "key"))
    representatives = labelled_df.groupBy("component").agg(
        first_doc["doc_id"].alias("component_id"), first_doc["key"].alias("kept_key")
    )
    return salted_lookup_join(
        labelled_df, materialize(representatives), ["component"]
    ).select("key", "component_id", "kept_key")


def _bucket_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, each with that bucket's smallest node as ``pivot``."""
    buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("count")
    )
    shared_buckets = salted_lookup_join(
        buckets,
        materialize(pivots.filter("count > 1").drop("count")),
        ["bucket"],
        "inner",
    )
    return materialize(shared_buckets.drop("bucket").distinct())


def _compute_shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute registers and shingles for candidate nodes only. Storing them for all documents would double the data."""

    def serialize_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, 1 << 17):
            sets = shingle_sets(batch["text"], config.shingle)
            columns = [
                pa.array([row.tobytes() for row in rows])
                for rows in (config.sketch.registers(sets), sets)
            ]
            yield pa.record_batch(
                [batch["node"], *columns], ["node", "registers", "shingles"]
            )

    candidate_texts = (
        keep_first_by_key(select_texts(docs).withColumn("key", text_hash_key()))
        .join(candidate_nodes, "key")
        .select("node", "text")
    )
    return materialize(
        candidate_texts.mapInArrow(
            serialize_shingle_sets, "node long, registers binary, shingles binary"
        )
    )


def _blocks(config: SimilarityConfig, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs, optionally filtered by ``condition``."""
    weight = col("n_shingles") + _SET_WEIGHT
    total_weight = F.sum(
        weight if condition is None else when(condition, weight).otherwise(0)
    )
    return ceil(total_weight / (config.block_sets * _SET_WEIGHT))


def _component_label() -> Column:
    return coalesce("component", "node")


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block. The pivot is replicated to every block to connect its near duplicates."""
    assigned_block = array(pmod(xxhash64("pivot", "node"), "blocks"))
    block_ids = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(assigned_block)
    assigned_df = members.withColumn("left", explode(block_ids))
    return assigned_df.selectExpr(
        "pivot", "left", "left as right", "true as is_left", "node", "node as label"
    )


def _tiles_across_blocks(
    members: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair blocks so that each node outside a neighbourhood's largest component is compared with every other node."""
    labelled_df = materialize(
        members.join(labels, "node", "left")
        .withColumn("label", _component_label())
        .drop("component")
    )
    component_sizes = labelled_df.groupBy("pivot", "label").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    labelled_df = salted_lookup_join(
        labelled_df, materialize(largest_components), ["pivot"]
    )
    is_outside_largest = col("label") != col("largest")
    block_counts = _blocks(config, is_outside_largest).alias("loose"), _blocks(
        config, ~is_outside_largest
    ).alias("settled")
    candidates = salted_lookup_join(
        labelled_df,
        materialize(
            labelled_df.groupBy("pivot").agg(*block_counts).filter("loose > 0")
        ),
        ["pivot"],
        "inner",
    )

    # Blocks outside the largest component ("loose") are numbered first and paired with every block, including
    # themselves. Blocks inside it ("settled") are paired only with those outside.
    node_hash = xxhash64("pivot", "node")
    block_id = when(is_outside_largest, pmod(node_hash, "loose")).otherwise(
        col("loose") + pmod(node_hash, "settled")
    )
    paired_block_ids = sequence(
        lit(0), col("loose") - 1 + when(is_outside_largest, col("settled")).otherwise(0)
    )
    paired_df = candidates.withColumn("block", block_id).withColumn(
        "partner", explode(paired_block_ids)
    )
    tile_exprs = (
        "least(block, partner) as left",
        "greatest(block, partner) as right",
        "block <= partner as is_left",
    )
    return paired_df.selectExpr("pivot", *tile_exprs, "node", "label")


def _find_similarity_edges(
    tiles: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_edges(tile, config)

    return (
        tiles.join(shingles_df, "node")
        .groupBy("pivot", "left", "right")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over the labels for all matches between the tile's two sides, or within its only side."""
    sketch = config.sketch
    tile = tile.sort_by([("is_left", "descending"), ("node", "ascending")])
    registers = (
        arrays.get_bytes_and_offsets(tile["registers"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    data, offsets = arrays.get_bytes_and_offsets(tile["shingles"].combine_chunks())
    shingles = data.view(np.uint64)
    starts = offsets // 8
    sizes = np.diff(offsets) // 8
    bands = sketch.band_keys(registers)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    num_left = int(tile["is_left"].to_numpy().sum())

    for row in range(min(num_left, len(tile) - 1)):
        first_candidate = num_left if num_left < len(tile) else row + 1
        candidates = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[row]
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            threshold = config.min_percent / 100
            candidates = candidates[
                sketch.may_reach(
                    registers[row],
                    sizes[row],
                    registers[candidates],
                    sizes[candidates],
                    threshold,
                )
            ]
        if len(candidates):
            row_shingles = shingles[starts[row] : starts[row + 1]]
            candidate_shingles = shingles[
                arrays.concat_ranges(starts[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared,
                arrays.sizes_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            matches = candidates[
                100 * intersection_sizes
                >= config.min_percent
                * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabelled = labels != initial_labels
    return pa.table({"a": labels[is_relabelled], "b": initial_labels[is_relabelled]})
