"""SentencePiece encoding using a lattice built with joins, and decoding using a column expression.

Each distinct word in the corpus is encoded once, using only built-in functions: its substrings are joined to the piece
table, the resulting edges are grouped by word, and the Viterbi algorithm selects the best path.
"""

from __future__ import annotations

import base64
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    explode_outer,
    from_json,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from riskweave.llm.arrays import sizes_to_offsets, run_starts
from riskweave.llm.coded_corpus import Block, CodedCorpus
from riskweave.llm.documents import let, select_texts
from riskweave.llm.piece_model import (
    MAX_WORD_BYTES,
    OPEN_GAP,
    RANK_BYTES,
    PieceModel,
    WordSplitter,
    encode_overlong,
)
from riskweave.llm.scratch import materialize_bucketed, materialize_with_cleanup
from riskweave.operators.skew import get_shuffle_task_count


def encode_documents(
    docs: DataFrame, model: PieceModel, block_words: int = 6_000_000
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, matching native SentencePiece output.

    Text is split into words at boundaries that no piece can span. Rare words over 512 bytes skip the lattice and fall
    back to the native encoder. Null or empty text yields no ids. Every row is encoded, including duplicates and rows
    with a null id. Other columns are ignored. Empty input yields empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.definition, model.joinable_bytes())
    )
    corpus = CodedCorpus(
        select_texts(docs), lambda: WordSplitter(*broadcast_model.value), block_words
    )
    word_codes = corpus.map(
        lambda block: block.per_word(word=block.words()),
        "block long, code int, word binary",
    )

    def build_token_lookup() -> DataFrame:
        # Each word expands to dozens of edges, so Spark must not size these partitions by input size.
        num_buckets = get_shuffle_task_count(spark)
        num_tasks = num_buckets * (3 * corpus.block_count // num_buckets + 1)
        words = (
            word_codes.select("word")
            .filter(length("word") <= MAX_WORD_BYTES)
            .repartition(num_tasks, "word")
            .distinct()
        )
        vocabulary = materialize_bucketed(
            encode_words(words, model), "word", num_buckets
        )
        return word_codes.join(vocabulary, "word").drop("word")

    def assemble(block: Block, token_lookup: pa.Table) -> pa.Table:
        return _encode_block(
            block, _ids_by_code(block, token_lookup, broadcast_model.value[0])
        )

    return corpus.map_with(
        materialize_with_cleanup(spark, build_token_lookup),
        assemble,
        "doc_id long, ids array<int>",
    )


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the token ``ids`` on the minimum-cost lattice path for each distinct binary ``word``."""
    max_piece_bytes = pc.max(pc.binary_length(model.pieces["piece"])).as_py()
    starts = words.withColumn("start", explode(sequence(lit(0), length("word") - 1)))
    ends = sequence(
        col("start") + 1, least(length("word"), col("start") + max_piece_bytes)
    )
    spans = starts.withColumn("end", explode_outer(ends))
    spans = spans.withColumn(
        "piece", substring("word", col("start") + 1, col("end") - col("start"))
    )
    edges = spans.join(
        broadcast(words.sparkSession.createDataFrame(model.pieces)), "piece"
    )
    lattices = edges.groupBy("word").agg(
        collect_list(struct("end", "start", "id", "cost")).alias("edges")
    )
    return lattices.select(
        "word", _viterbi(sort_array("edges"), model.is_bpe).alias("ids")
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Null input returns null. Null, special and out-of-range ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD."""
    vocab_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces],
        separators=(",", ":"),
    )
    surfaces = from_json(lit(vocab_json), "array<binary>").cast("array<string>")
    text = make_valid_utf8(
        array_join(transform(ids, lambda token_id: get(surfaces, token_id)), "")
    )
    if not model.adds_space:
        return text
    return let(
        text,
        lambda decoded: substr(decoded, when(decoded.startswith(" "), 2).otherwise(1)),
    )


def _viterbi(edges: Column, is_bpe: bool) -> Column:
    """Return the token ids of the best path through ``edges``, which must be sorted by end and start.

    The accumulator holds the best path to each position, with the latest position first.
    """

    def make_path(last_start: Column, cost: Column, ids: Column) -> Column:
        return array(
            struct(last_start.alias("start"), cost.alias("cost"), ids.alias("ids"))
        )

    def get_merge_rank(path: Column, boundary: Column) -> Column:
        return substring(path["cost"], boundary * RANK_BYTES + 1, lit(RANK_BYTES))

    def relax(best_paths: Column, edge: Column) -> Column:
        prefix = element_at(best_paths, -1 - edge["start"])
        current_best = best_paths[0]
        if is_bpe:
            cost = concat(prefix["cost"], edge["cost"])
            # The current best path's last piece starts further left, and ties go to the leftmost merge.
            is_better = get_merge_rank(prefix, current_best["start"]) <= get_merge_rank(
                current_best, edge["start"]
            )
        else:
            cost = prefix["cost"] + edge["cost"]
            is_better = cost < current_best["cost"]
        candidate = make_path(
            edge["start"], cost, concat(prefix["ids"], array(edge["id"]))
        )
        return (
            when(size(best_paths) == edge["end"], concat(candidate, best_paths))
            .when(is_better, concat(candidate, F.slice(best_paths, 2, edge["end"])))
            .otherwise(best_paths)
        )

    init_cost, dtype = (OPEN_GAP, "binary") if is_bpe else (0.0, "double")
    init = make_path(lit(0), lit(init_cost), array()).cast(
        f"array<struct<start: int, cost: {dtype}, ids: array<int>>>"
    )
    return aggregate(edges, init, relax, lambda best_paths: best_paths[0]["ids"])


def _ids_by_code(
    block: Block, token_lookup: pa.Table, definition: bytes
) -> pa.ListArray:
    words = block.words()
    ids = token_lookup["ids"].combine_chunks()
    overlong_codes = np.flatnonzero(pc.binary_length(words).to_numpy() > MAX_WORD_BYTES)
    if len(overlong_codes):
        ids = pa.concat_arrays(
            [
                ids,
                encode_overlong(definition, words.take(overlong_codes)).cast(ids.type),
            ]
        )
    return ids.take(
        np.argsort(np.append(token_lookup["code"].to_numpy(), overlong_codes))
    )


def _encode_block(block: Block, ids_by_code: pa.ListArray) -> pa.Table:
    """Encode a block's documents in chunks by concatenating the token ids of their words."""
    documents = block.documents()
    codes = block.codes()
    chunks = []
    doc_offsets = sizes_to_offsets(documents["n_words"].to_numpy())
    chunk_starts = run_starts(doc_offsets[:-1] >> 18).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(documents)]):
        encoded_words = ids_by_code.take(codes[doc_offsets[start] : doc_offsets[end]])
        token_offsets = encoded_words.offsets.take(
            doc_offsets[start : end + 1] - doc_offsets[start]
        )
        chunks.append(pa.ListArray.from_arrays(token_offsets, encoded_words.values))
    return pa.table({"doc_id": documents["doc_id"], "ids": pa.chunked_array(chunks)})
