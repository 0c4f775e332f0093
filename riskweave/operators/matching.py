"""Find duplicate customers by fuzzy matching: the same date of birth, and names within an edit distance of two.

Blocking avoids comparing all pairs. Each name gets signatures such that any two similar names are guaranteed to share
one, and edit distance is computed only for those candidate pairs. There are two signature schemes:

* *Segments.* Two edits leave one third of a name intact, shifted by at most two positions. This needs few signatures
  at any length, but all names with the same surname become candidates.
* *Deletions.* Two similar names become equal after deleting at most two characters from each. This needs hundreds of
  signatures, but only near-identical names become candidates.

Deletions are used for large blocks, such as a placeholder birth date, and segments elsewhere and for very long names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    levenshtein,
    regexp_replace,
    upper,
    xxhash64,
)

from riskweave.functions.text import WHITESPACE, strip
from riskweave.operators.identity import CUSTOMER_NUMBER
from riskweave.operators.skew import (
    salted_many_to_many_join,
    salted_lookup_join,
    get_shuffle_task_count,
)
from riskweave.sources.storage import materialize

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 64
LONG_NAME_LENGTH = 48

_DELETION_KEYS = """
    array_distinct(flatten(transform(sequence(1, length(name) + 1), first ->
        transform(sequence(first + 1, length(name) + 2), second ->
            xxhash64(dob, overlay(overlay(name placing '' from second for 1) placing '' from first for 1))))))
"""
# Hash segment ``part`` of three for a name of length ``size``, offset by ``shift`` characters.
_SEGMENT_KEY = """xxhash64(dob, {size}, part, substr(
    name, int(part * {size} div 3) + 1 + {shift}, int((part + 1) * {size} div 3 - part * {size} div 3)))"""
_OWN_SEGMENT_KEYS = f"transform(sequence(0, 2), part -> {_SEGMENT_KEY.format(size='length(name)', shift=0)})"
_SHORTER_NAME_SEGMENT_KEYS = f"""
    array_distinct(flatten(flatten(transform(sequence(length(name) - {MAX_EDITS}, length(name)), size ->
        transform(sequence(0, 2), part -> transform(sequence(-{MAX_EDITS}, {MAX_EDITS}), shift ->
            {_SEGMENT_KEY.format(size="size", shift="shift")}))))))
"""


def distinct_deposit_holders(deposits: DataFrame) -> DataFrame:
    """Return distinct non-null (cif, name, dob) deposit holders, with names uppercased and whitespace collapsed."""
    normalized_name = regexp_replace(
        upper(strip("linked_fino_a_c_customer_name")), f"[{WHITESPACE}]+", " "
    )
    customers = deposits.select(
        strip(CUSTOMER_NUMBER).alias("cif"),
        normalized_name.alias("name"),
        strip("linked_fino_a_c_customer_dob").alias("dob"),
    )
    return customers.distinct().dropna()


def find_similar_names(
    customers: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return pairs of different names (``name``, ``other``) with the same ``dob`` within two edits, and their distance."""
    names = materialize(customers.select("dob", "name").distinct())
    block_sizes = names.groupBy("dob").count().filter("count > 1")
    names = salted_lookup_join(names, block_sizes, ["dob"], "inner").repartition(
        get_shuffle_task_count(names.sparkSession), "dob", "name"
    )
    # The two length ranges overlap by MAX_EDITS, so every matching pair falls entirely within one of them.
    deletion_filter = (
        f"count > {large_block_threshold} and length(name) <= {LONG_NAME_LENGTH}"
    )
    segment_filter = f"count <= {large_block_threshold} or length(name) > {LONG_NAME_LENGTH - MAX_EDITS}"

    def build_signatures(
        condition: str, signatures_expr: str, is_index: bool, is_probe: bool
    ) -> DataFrame:
        return names.filter(condition).selectExpr(
            "dob",
            "name",
            f"explode({signatures_expr}) as signature",
            f"{is_index} as offers",
            f"{is_probe} as seeks",
        )

    signatures = materialize(
        build_signatures(deletion_filter, _DELETION_KEYS, is_index=True, is_probe=True)
        .union(
            build_signatures(
                segment_filter, _OWN_SEGMENT_KEYS, is_index=True, is_probe=False
            )
        )
        .union(
            build_signatures(
                segment_filter,
                _SHORTER_NAME_SEGMENT_KEYS,
                is_index=False,
                is_probe=True,
            )
        )
    )
    # Most signatures belong to a single name. Dropping them by aggregation is much cheaper than joining them.
    signature_stats = signatures.groupBy("signature").agg(
        (F.min(xxhash64("name")) < F.max(xxhash64("name"))).alias("many")
    )
    signatures = materialize(
        salted_lookup_join(
            signatures, signature_stats.filter("many"), ["signature"], "left_semi"
        )
    )
    index_side = signatures.filter("offers").select("signature", "dob", "name")
    probe_side = signatures.filter("seeks").selectExpr(
        "signature", "dob", "name as other"
    )
    candidates = salted_many_to_many_join(index_side, probe_side, ["signature", "dob"])
    candidates = candidates.filter(
        "length(name) < length(other) or length(name) = length(other) and name < other"
    )
    distances = candidates.select(
        "dob",
        "name",
        "other",
        levenshtein("name", "other", MAX_EDITS).alias("name_distance"),
    )
    return distances.filter("name_distance >= 0").distinct()


def find_duplicate_customers(
    deposits: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return pairs of customer numbers that are likely duplicates, with the minimum edit distance between their names."""
    customers = materialize(distinct_deposit_holders(deposits))
    exact_matches = (
        customers.groupBy("dob", "name")
        .count()
        .filter("count > 1")
        .selectExpr("dob", "name", "name", "0")
    )
    matches = materialize(
        find_similar_names(customers, large_block_threshold).union(exact_matches)
    )
    matches_with_cif = materialize(
        salted_many_to_many_join(matches, customers, ["dob", "name"])
    )
    pairs = salted_many_to_many_join(
        matches_with_cif,
        customers.selectExpr("dob", "name as other", "cif as other_cif"),
        ["dob", "other"],
    )
    canonical_pair = least("cif", "other_cif").alias("cif_a"), greatest(
        "cif", "other_cif"
    ).alias("cif_b")
    return (
        pairs.filter("cif != other_cif")
        .groupBy(*canonical_pair)
        .agg(F.min("name_distance").alias("name_distance"))
    )
