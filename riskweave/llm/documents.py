"""Document schema conventions and helpers shared by all operators.

A document is a row with ``doc_id`` and ``text``. Either may be null, and neither needs to be unique. Null text is
treated as an empty string. A word is a sequence of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
SPACE_CHARACTERS = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def words(text: Column) -> Column:
    """Split text into an array of words without normalizing them."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0)


def text_hash_key() -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide in a corpus of billions of documents."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def keep_first_by_key(rows: DataFrame, key: str = "key") -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per key. Spark prunes duplicates of hot keys before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(asc_nulls_last("doc_id"))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def mangle_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with columns added by an operator."""
    return docs.toDF(*_mangled_names(docs))


def restore_columns(
    rows: DataFrame, docs: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the column names of ``docs`` and append ``result_cols``, which replace input columns of the same name."""
    name_pairs = zip(_mangled_names(docs), docs.columns)
    return rows.select(
        *[
            col(mangled).alias(name)
            for mangled, name in name_pairs
            if name.lower() not in result_cols
        ],
        *result_cols,
    )


def _mangled_names(docs: DataFrame) -> list[str]:
    lowercase_names = (name.lower() for name in docs.columns)
    return [
        name if name in ("doc_id", "text") else f"_other{index}"
        for index, name in enumerate(lowercase_names)
    ]
