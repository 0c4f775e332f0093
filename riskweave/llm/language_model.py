"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006), trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table contributes one customer to a shared parent restaurant, which has a uniform base distribution. A Gibbs sweep
resamples the table counts of all bigrams in parallel, conditioned on the previous sweep's totals, as is usual in
distributed samplers (Newman et al., 2009). Predictive probabilities are averaged over the sweeps after burn-in.

No words or bigrams are pruned. A bigram seen once always has exactly one table, so only repeated bigrams are resampled.
Bigrams are partitioned by their own hash, which spreads frequent words across all tasks and avoids skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from riskweave.llm import arrays
from riskweave.llm.coded_corpus import Block, CodedCorpus
from riskweave.llm.documents import text_or_empty
from riskweave.llm.scratch import materialize, materialize_with_cleanup
from riskweave.llm.seating import sample_table_counts
from riskweave.operators.skew import (
    find_skewed_keys,
    salted_lookup_join,
    get_shuffle_task_count,
)

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorConfig:
    """The discount and strength shared by all restaurants, and the number of burn-in and sampling sweeps."""

    discount: float = 0.8
    strength: float = 100.0
    burn_in: int = 2
    samples: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.discount < 1
            or self.strength <= 0
            or self.burn_in < 0
            or self.samples < 1
        ):
            raise ValueError(
                "The model needs a discount between 0 and 1, a positive strength and at least one sample"
            )

    def tables(
        self,
        hashes: np.ndarray,
        customer_counts: np.ndarray,
        new_table_weights: np.ndarray,
        sweep: int,
    ) -> np.ndarray:
        """Sample a table count for each n-gram, seeded by its hash, the configured seed and the sweep number."""
        return sample_table_counts(
            customer_counts,
            new_table_weights,
            self.discount,
            hashes ^ arrays.mix64(np.uint64([self.seed << 32 | sweep])),
        )


class _TokenTotals(NamedTuple):
    """Training set statistics: total tokens, distinct words, and words that occur exactly once."""

    tokens: int
    words: int
    single_words: int


class _SamplerState(NamedTuple):
    """Sampler state after a sweep.

    Holds the counts of the repeated ``words``, column expressions for their backoff weight (``opening``) and ``parent``
    probability, and the parent restaurant's total table count.
    """

    words: DataFrame
    opening: Column
    parent: Column
    parent_tables: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: PitmanYorConfig = PitmanYorConfig(),
    block_words: int = 2_500_000,
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, and score all rows. To score new texts, add them as held-out rows.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The result has, per row, ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under a unigram model with add-0.5 smoothing), ``score`` (the log10 probability under the Pitman-Yor
    model) and ``perplexity``. All out-of-vocabulary words share one extra vocabulary entry.

    A null or empty text has only the end-of-text token. Duplicate rows and rows with null ids are included; a row is
    used for training unless ``held_out`` is true. Without training rows, all scores are 0. Other columns are used only
    to evaluate ``held_out``. Empty input returns an empty DataFrame. The result doesn't depend on the partitioning.
    """
    spark = docs.sparkSession
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    input_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        is_held_out,
        text_or_empty().alias("text"),
    )
    corpus = CodedCorpus(input_df, lambda: _tokenize, block_words)
    block_word_counts = corpus.map(
        _word_counts, "block long, code int, word long, count long"
    )
    word_counts = materialize(
        block_word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = _TokenTotals(
        *word_counts.selectExpr(
            "nvl(sum(count), 0)", "count_if(count > 0)", "count_if(count = 1)"
        ).first()
    )
    bigram_counts = materialize(
        _count_bigrams(corpus, max(get_shuffle_task_count(spark), corpus.block_count))
    )

    def build_word_states() -> DataFrame:
        def run_sampler() -> DataFrame:
            repeated_bigrams = corpus.map_with(
                bigram_counts,
                _repeated_bigrams,
                "context long, word long, customers long",
            )
            return _run_gibbs_sampler(
                word_counts, materialize(repeated_bigrams), totals, config
            )

        return (
            block_word_counts.drop("count")
            .join(
                materialize_with_cleanup(spark, run_sampler).hint("shuffle_hash"),
                "word",
            )
            .drop("word")
        )

    def score_block(block: Block, block_stats: pa.Table) -> pa.Table:
        return _score_block(block, block_stats, totals, config)

    # Use empty arrays rather than nulls: Spark takes quadratic time to convert consecutive null arrays to Arrow.
    word_states = materialize_with_cleanup(spark, build_word_states).withColumn(
        "customers", array().cast("array<long>")
    )
    model_stats = word_states.unionByName(
        bigram_counts.drop("owned"), allowMissingColumns=True
    )
    scores = corpus.map_with(model_stats, score_block, _SCORES_SCHEMA)
    return scores.select(
        *scores.columns[:4],
        lit(totals.tokens).cast("long").alias("train_tokens"),
        *scores.columns[4:],
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count of each text.

    The empty string is the end-of-text token, which also serves as the context of the next text's first word.
    """
    words = arrays.split_words(strings, lower=True)
    token_lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    token_bytes = words.data[~arrays.is_space(words.data)]
    return (
        arrays.binary_array(token_bytes, arrays.sizes_to_offsets(token_lengths)),
        np.diff(words.offsets) + 1,
    )


def _training_mask(block: Block) -> np.ndarray:
    documents = block.documents()
    return np.repeat(
        ~documents["held_out"].to_numpy(zero_copy_only=False), documents["n_words"]
    )


def _word_counts(block: Block) -> pa.Table:
    hashes = arrays.hash_binary_values(block.words()).view(np.int64)
    return block.per_word(
        word=hashes,
        count=np.bincount(block.codes()[_training_mask(block)], minlength=len(hashes)),
    )


def _bigram_hash(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        context_hashes.view(np.uint64) * arrays.GOLDEN_RATIO_64
        + word_hashes.view(np.uint64)
    )


def _unique_index_and_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in hash order, and the inverse mapping, as in ``np.unique``."""
    # Sorting values is much faster than argsort, so pack the indices into the low bits of the hashes.
    index_bits = len(hashes).bit_length()
    order = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=hashes.dtype)
    ).view(np.int64)
    order &= (1 << index_bits) - 1
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    starts = arrays.run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(hashes))
    )
    return order[starts], inverse


class _Bigrams:
    """A block's distinct (context, word) bigrams in hash order. ``of_token`` maps each token to its bigram's index."""

    def __init__(self, block: Block):
        codes = block.codes()
        self.word_hashes = arrays.hash_binary_values(block.words()).view(np.int64)
        unique_indices, self.of_token = _unique_index_and_inverse(
            _bigram_hash(self.word_hashes[np.roll(codes, 1)], self.word_hashes[codes])
        )
        self.contexts = codes[unique_indices - 1]
        self.words = codes[unique_indices]

    def hashes(self, chunk: slice = slice(None)) -> np.ndarray:
        """Return the bigram hashes, which are consistent across blocks."""
        return _bigram_hash(
            self.word_hashes[self.contexts[chunk]], self.word_hashes[self.words[chunk]]
        )


def _count_bigrams(corpus: CodedCorpus, num_shards: int) -> DataFrame:
    """Count each block's bigrams over the whole training set. Each bigram is marked ``owned`` in exactly one block.

    Shuffling one row per bigram would be too expensive, so each block emits one array per shard of the hash range.
    """

    def compute_partial_counts(block: Block) -> pa.Table:
        bigrams = _Bigrams(block)
        hashes = bigrams.hashes()
        counts = np.bincount(
            bigrams.of_token[_training_mask(block)], minlength=len(hashes)
        ).astype(np.int32)
        shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
        starts = arrays.run_starts(shard_ids)
        block_ids = np.full(len(starts), block.number)
        offsets = np.append(starts, len(shard_ids))
        list_columns = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (hashes.view(np.int64), counts)
        )
        return pa.table(
            [block_ids, shard_ids[starts], *list_columns],
            ["block", "shard", "pairs", "counts"],
        )

    def merge_partial_counts(shard: pa.Table) -> pa.Table:
        bigram_hashes = shard["pairs"].combine_chunks()
        unique_indices, inverse = _unique_index_and_inverse(
            bigram_hashes.flatten().to_numpy()
        )
        total_counts = np.bincount(inverse, _flatten_to_numpy(shard["counts"])).astype(
            np.int64
        )[inverse]
        is_owned = np.zeros(len(inverse), bool)
        is_owned[unique_indices] = True
        list_columns = (
            pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(bigram_hashes.value_lengths()), values
            )
            for values in (total_counts, is_owned)
        )
        return pa.table(
            [shard["block"], shard["shard"], *list_columns],
            ["block", "shard", "customers", "owned"],
        )

    counts_by_shard = corpus.map(
        compute_partial_counts,
        "block long, shard int, pairs array<long>, counts array<int>",
    ).groupBy("shard")
    return counts_by_shard.applyInArrow(
        merge_partial_counts,
        "block long, shard int, customers array<long>, owned array<boolean>",
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _repeated_bigrams(block: Block, replies: pa.Table) -> pa.Table:
    bigrams = _Bigrams(block)
    replies = replies.sort_by("shard")
    counts = _flatten_to_numpy(replies["customers"])
    mask = _flatten_to_numpy(replies["owned"]) & (counts > 1)
    context_hashes, word_hashes = (
        bigrams.word_hashes[codes[mask]] for codes in (bigrams.contexts, bigrams.words)
    )
    return pa.table(
        {"context": context_hashes, "word": word_hashes, "customers": counts[mask]}
    )


def _run_gibbs_sampler(
    word_counts: DataFrame,
    bigrams: DataFrame,
    totals: _TokenTotals,
    config: PitmanYorConfig,
) -> DataFrame:
    """Return each ``word`` with its ``count`` and its state at the end of burn-in and after each sampling sweep.

    A state consists of the word's backoff weight as a context (``opening``) and its ``parent`` probability. These are
    enough to reproduce the sample for any bigram, so per-bigram table counts don't need to be stored.
    """
    skewed_keys = {
        join_key: find_skewed_keys(bigrams, [join_key])
        for join_key in ("context", "word")
    }
    # Start with one table per customer. A word is a context as often as it occurs, so its count initializes both.
    initial_counts = word_counts.selectExpr(
        "word", "count", "count as tables", "count as customers"
    )
    repeated_words = initial_counts.filter("count > 1")
    fixed_words = initial_counts.filter("count <= 1").withColumn(
        "parent_tables", col("count")
    )
    states = [_resample_parent_tables(repeated_words, totals.words, totals, config, 0)]
    for sweep in range(1, config.burn_in + config.samples + 1):
        weighted_bigrams, prev_state = bigrams, states[-1]
        for join_key, value in (
            ("context", prev_state.opening.alias("opening")),
            ("word", prev_state.parent.alias("parent")),
        ):
            lookup_df = prev_state.words.select(
                col("word").alias(join_key), value
            ).hint("shuffle_hash")
            weighted_bigrams = salted_lookup_join(
                weighted_bigrams, lookup_df, [join_key], "inner", skewed_keys[join_key]
            )
        count_deltas = _resample_context_tables(weighted_bigrams, config, sweep)
        updated_counts = (
            count_deltas.union(repeated_words)
            .groupBy("word")
            .agg(*[F.sum(name).alias(name) for name in repeated_words.columns[1:]])
        )
        states.append(
            _resample_parent_tables(
                updated_counts, prev_state.parent_tables, totals, config, sweep
            )
        )

    joined_df = repeated_words.select("word", "count")
    all_columns = []
    for index, state in enumerate(states[config.burn_in :]):
        columns = [
            state.opening.alias(f"opening{index}"),
            state.parent.alias(f"parent{index}"),
        ]
        joined_df = joined_df.join(state.words.select("word", *columns), "word")
        all_columns = all_columns + columns
    return joined_df.union(fixed_words.select("word", "count", *all_columns))


def _resample_context_tables(
    bigrams: DataFrame, config: PitmanYorConfig, sweep: int
) -> DataFrame:
    """Resample bigram table counts. Summed by word, the rows give its count deltas from one table per customer."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, 32)):
            contexts, words, customer_counts, new_table_weights = (
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            )
            deltas = (
                config.tables(
                    _bigram_hash(contexts, words),
                    customer_counts,
                    new_table_weights,
                    sweep,
                )
                - customer_counts
            )
            for keys, name in ((contexts, "tables"), (words, "customers")):
                unique_indices, inverse = _unique_index_and_inverse(keys)
                columns = dict.fromkeys(
                    ["count", "tables", "customers"],
                    np.zeros(len(unique_indices), np.int64),
                )
                columns[name] = np.bincount(inverse, deltas).astype(np.int64)
                yield pa.record_batch({"word": keys[unique_indices], **columns})

    weighted_bigrams = bigrams.selectExpr(
        "context", "word", "customers", "opening * parent as pull"
    )
    return weighted_bigrams.mapInArrow(
        resample_partition, "word long, count long, tables long, customers long"
    )


def _resample_parent_tables(
    word_counts: DataFrame,
    prev_parent_tables: int,
    totals: _TokenTotals,
    config: PitmanYorConfig,
    sweep: int,
) -> _SamplerState:
    """Resample each repeated word's table count in the parent restaurant, given the parent's previous table total."""

    def compute_new_table_weight(num_tables: int) -> float:
        return (config.strength + config.discount * num_tables) / (totals.words + 1)

    @arrow_udf("long")
    def sample_parent_tables(
        word_hashes: pa.Array, customer_counts: pa.Array
    ) -> pa.Array:
        hashes = arrays.mix64(word_hashes.to_numpy().view(np.uint64))
        new_table_weights = np.full(
            len(word_hashes), compute_new_table_weight(prev_parent_tables)
        )
        return pa.array(
            config.tables(hashes, customer_counts.to_numpy(), new_table_weights, sweep)
        )

    resampled_df = materialize(
        word_counts.withColumn(
            "parent_tables", sample_parent_tables("word", "customers")
        )
    )
    sums = resampled_df.agg(F.sum("customers"), F.sum("parent_tables")).first()
    total_customers, total_tables = (
        totals.single_words + (total or 0) for total in sums
    )
    word_weight = (
        col("customers")
        - config.discount * col("parent_tables")
        + compute_new_table_weight(total_tables)
    )
    backoff_weight = config.strength + config.discount * col("tables")
    return _SamplerState(
        resampled_df,
        backoff_weight,
        word_weight / (config.strength + total_customers),
        total_tables,
    )


def _score_block(
    block: Block, block_stats: pa.Table, totals: _TokenTotals, config: PitmanYorConfig
) -> pa.Table:
    bigrams = _Bigrams(block)
    documents = block.documents()
    bigram_counts = _flatten_to_numpy(
        block_stats.select(["shard", "customers"])
        .drop_null()
        .sort_by("shard")["customers"]
    )
    word_states = (
        block_stats.drop_columns(["shard", "customers"]).drop_null().sort_by("code")
    )
    word_counts = word_states["count"].to_numpy()
    state_indices = range(config.samples + 1)
    backoff_weights, parent_probs = (
        np.column_stack([word_states[f"{name}{n}"] for n in state_indices])
        for name in ("opening", "parent")
    )

    log_probs = np.zeros(len(bigram_counts))
    for start in range(0, len(bigram_counts), 1 << 17):
        chunk = slice(start, start + (1 << 17))
        new_table_weights = backoff_weights.take(
            bigrams.contexts[chunk], axis=0
        ) * parent_probs.take(bigrams.words[chunk], axis=0)
        hashes = bigrams.hashes(chunk)
        customer_counts = bigram_counts[chunk]
        weight_sums = np.zeros(len(customer_counts))
        for sample in range(config.samples):
            table_counts = config.tables(
                hashes,
                customer_counts,
                new_table_weights[:, sample],
                config.burn_in + sample + 1,
            )
            weight_sums += (
                customer_counts
                - config.discount * table_counts
                + new_table_weights[:, sample + 1]
            )
        log_probs[chunk] = np.log10(
            weight_sums
            / config.samples
            / (config.strength + word_counts[bigrams.contexts[chunk]])
        )

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            bigram_values[bigrams.of_token],
            arrays.sizes_to_offsets(documents["n_words"])[:-1],
        )

    unigram_log_probs = np.log10(
        (word_counts + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "held_out": documents["held_out"],
            "n_tokens": documents["n_words"],
            "n_known": sum_by_document(np.minimum(word_counts, 1)[bigrams.words]),
            "base_score": sum_by_document(unigram_log_probs[bigrams.words]),
            "score": sum_by_document(log_probs),
        }
    )
