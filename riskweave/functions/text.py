"""String helpers for identifiers and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    format_string,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    translate,
    when,
)

# The characters that have the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_INVALID_NAME_CHARS = "[^a-z0-9_]"


def as_text(column: Column | str) -> Column:
    """Cast a column, given as a ``Column`` or by name, to string."""
    return (col(column) if isinstance(column, str) else column).cast("string")


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(as_text(text), lit(WHITESPACE))


def strip(text: Column | str) -> Column:
    """Apply ``trim`` and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def pseudonym(identifier: Column | str) -> Column:
    """Return the SHA-256 hex digest of a stripped identifier, unsalted so separately hashed tables can be joined."""
    return sha2(strip(identifier), 256)


def serial_id(prefix: str, number: Column | str) -> Column:
    """Format an ID like ``PREFIX_000042``, zero-padding the number to at least six digits."""
    return format_string(f"{prefix}_%06d", number)


def standard_name(name: str) -> str:
    """Normalize a column name: ``' A/C No. '`` becomes ``'ac_no'``."""
    return re.sub(
        _INVALID_NAME_CHARS, "", name.strip(WHITESPACE).lower().replace(" ", "_")
    )


def standard_name_of(cell: Column) -> Column:
    """Normalize a header cell using the same rules as ``standard_name``; null if the result is empty."""
    name = regexp_replace(
        translate(lower(trim(cell)), " ", "_"), _INVALID_NAME_CHARS, ""
    )
    return when(name != "", name)
