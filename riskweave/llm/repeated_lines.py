"""Corpus-wide deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each document emits only the minimum hash in each window of its line hashes. Two identical runs of ``min_run`` lines
contain a full window, so they are guaranteed to emit the same fingerprint at the same offset. Positions that share a
fingerprint are extended in both directions to the full run length, and each candidate run is matched only against its
earliest occurrence, avoiding all-pairs comparison. Longer duplicates are the union of these runs.

Only built-in functions are used, and the text is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskweave.llm.documents import (
    SPACE_CHARACTERS,
    let,
    mangle_columns,
    text_or_empty,
    restore_columns,
)
from riskweave.llm.scratch import materialize
from riskweave.operators.skew import salted_lookup_join

_DOCUMENT_KEY = ["doc_order", "text_hash"]
_MAX_LONG = 2**63 - 1


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, ngram_size: int = 2
) -> DataFrame:
    """Return all rows of ``docs``, removing runs of at least ``min_run`` lines that also start at an earlier position.

    Adds ``n_lines`` and ``n_removed_lines``. ``ngram_size`` is the number of lines per hash: smaller values produce
    fewer fingerprints but more false-positive matches to extend, without changing the result.

    Comparison ignores leading and trailing whitespace. Blank lines neither count towards a run nor break it, and are
    removed if they fall inside a duplicate run. Positions are ordered by ``doc_id`` (nulls last), then by line;
    different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document and
    get the same result. Null text stays null, and fully duplicated text becomes empty. Texts may be any length. Other
    columns pass through unless they share a name with an output column. Empty input yields empty output.
    """
    if not 1 <= ngram_size <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    df = mangle_columns(docs).withColumns(
        {"doc_order": sort_key, "text_hash": xxhash64("text", isnull("doc_id"))}
    )
    duplicates = materialize(
        _find_duplicate_runs(
            materialize(_fingerprints(df, min_run, ngram_size)), min_run
        )
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "doomed")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    output_cols = {
        "text": when(isnull("doomed"), col("text")).otherwise(
            let(split("text", "\n"), drop_duplicate_lines)
        ),
        "n_lines": when(col("text") != "", newline_count + 1).otherwise(0).cast("long"),
        "n_removed_lines": coalesce(array_size("doomed"), lit(0)).cast("long"),
    }
    # Line number arrays compress so well that Spark would underestimate their size and choose a broadcast join.
    joined = df.join(duplicates.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
    return restore_columns(
        joined.withColumns(output_cols), docs, ["n_lines", "n_removed_lines"]
    )


def _fingerprints(rows: DataFrame, min_run: int, ngram_size: int) -> DataFrame:
    """Return one row per window minimum, with the ``hashes`` and ``numbers`` of all lines in the runs containing it."""
    max_offset = min_run - ngram_size
    stripped = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(SPACE_CHARACTERS))
    )

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    def winnow(lines: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            # Break ties by rightmost position so every copy of the window selects the same n-gram.
            return struct(
                xxhash64(F.slice(lines, start, ngram_size)["hash"]).alias("hash"),
                (-start).alias("back"),
            )

        def add_context(fingerprint: Column) -> Column:
            start = greatest(-fingerprint["back"] - max_offset, lit(1))
            context = F.slice(lines, start, -fingerprint["back"] + min_run - start)
            context_cols = context["hash"].alias("hashes"), context["number"].alias(
                "numbers"
            )
            return struct(fingerprint["hash"].alias("print"), *context_cols)

        ngrams = transform(sequence(lit(1), size(lines) - ngram_size + 1), hash_ngram)
        starts = sequence(lit(1), size(lines) - min_run + 1)
        minima = let(
            ngrams,
            lambda arr: transform(
                starts, lambda i: array_min(F.slice(arr, i, max_offset + 1))
            ),
        )
        selected = let(
            minima,
            lambda arr: F.filter(
                arr, lambda minimum, i: ~minimum.eqNullSafe(get(arr, i - 1))
            ),
        )
        return when(size(lines) >= min_run, transform(selected, add_context))

    # Use inline_outer so Spark does not evaluate the expression again in an inferred filter for empty arrays.
    fingerprints = inline_outer(
        let(array_compact(transform(stripped, hash_line)), winnow)
    )
    return rows.select(*_DOCUMENT_KEY, fingerprints).filter(isnotnull("print"))


def _find_duplicate_runs(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Return each document's line numbers to remove (``doomed``): those in runs with an earlier occurrence."""
    shared = fingerprints.groupBy("print").count().filter("count > 1").drop("count")
    matched = salted_lookup_join(fingerprints, shared, ["print"], "left_semi")

    def build_run(start: Column) -> Column:
        position = struct(*_DOCUMENT_KEY, element_at("numbers", start).alias("line"))
        hashes = F.slice("hashes", start, min_run)
        last_line = element_at("numbers", start + min_run - 1)
        return struct(
            xxhash64(hashes).alias("run"),
            position.alias("position"),
            last_line.alias("last"),
        )

    candidate_runs = transform(
        sequence(lit(1), size("hashes") - min_run + 1), build_run
    )
    runs = materialize(matched.select("print", inline_outer(candidate_runs)))
    join_keys = ["print", "run"]
    earliest = runs.groupBy(*join_keys).agg(
        F.min("position").alias("earliest"), count("*").alias("count")
    )
    duplicates = salted_lookup_join(
        runs, earliest.filter("count > 1"), join_keys, "inner"
    ).filter("position > earliest")
    line_numbers = array_distinct(flatten(collect_set(sequence("line", "last"))))
    return (
        duplicates.select("position.*", "last")
        .groupBy(*_DOCUMENT_KEY)
        .agg(line_numbers.alias("doomed"))
    )
