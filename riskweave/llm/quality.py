"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

All logic uses built-in row-level expressions, so it runs in a single scan without a shuffle. The cost is at most
O(n log n) in the text length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from riskweave.llm.documents import (
    NON_SPACE,
    let,
    mangle_columns,
    text_or_empty,
    restore_columns,
    words,
)

SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation and optional closing quotes or brackets, followed by whitespace or the end of the text.
# Terminators from scripts written without spaces match anywhere.
SENTENCE_END = r"""(?:[.!?…؟।]["'”’»)\]]{0,3}(?!\S)|[。！？])"""
MENU_SEPARATOR = r" [|>»›·•] "
# Common phrases in site navigation and in legal or technical notices.
MENU_ITEMS = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of use",
    "uses cookies",
)
LINE_RULES = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    # Longer lines containing a notice or menu phrase are assumed to be prose that mentions it.
    max_notice_chars: int = 200
    max_menu_item_chars: int = 30
    # Minimum characters expected in prose per menu separator, and per run of symbols or exclamation marks.
    min_chars_per_mark: int = 30
    notices: tuple[str, ...] = NOTICES
    menu_items: tuple[str, ...] = MENU_ITEMS


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return all rows of ``docs`` with failing lines removed from ``text``, plus these metrics on the original text:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words covered by windows that occur more than once in the text);
    - ``base_failed``: the document has too few words or too many repeated words;
    - ``n_boilerplate_lines``, ``n_navigation_lines``, ``n_punctuation_lines``: line counts by first failed rule;
    - ``lost_chars`` (characters in removed lines) and ``kept`` (not ``base_failed`` and within the removal limit).

    Rows are evaluated independently, so null ids, duplicate ids and duplicate rows have no effect. Null or empty text
    is unchanged, with zero counts and ``kept`` set to false. Blank lines are preserved. Values exactly at a threshold
    pass. Other columns pass through unless they share a name with an output column. Empty input yields empty output.
    """
    lines = split(text_or_empty(), "\n")
    labelled = transform(
        lines,
        lambda line: struct(
            line.alias("line"), _failed_rule(line, rules).alias("rule")
        ),
    )
    # A generator is evaluated once, whereas a projection would be inlined into every downstream filter on its output.
    df = mangle_columns(docs).select(
        "*", inline(transform(array(labelled), _line_metrics))
    )
    df = df.select(
        "*",
        inline(
            transform(array(words(text_or_empty())), lambda w: _word_metrics(w, rules))
        ),
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    exceeds_removal_limit = 100 * col("lost_chars") > rules.max_lost_percent * F.length(
        text_or_empty()
    ).cast("long")
    df = df.withColumns(
        {
            "text": when(isnotnull("text"), col("clean_text")),
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL)).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    return restore_columns(
        df, docs, [*count_cols, "base_failed", "kept", *rule_cols, "lost_chars"]
    )


def _failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all rules."""
    length = F.length(line)

    def matches_phrase(phrases: tuple[str, ...], max_chars: int) -> Column:
        pattern = (
            rf"\b(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases)})\b"
        )
        return (
            (length <= max_chars) & line.rlike(f"(?iu){pattern}")
            if phrases
            else lit(False)
        )

    def is_too_frequent(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)) > greatest(
            length / rules.min_chars_per_mark, lit(1)
        )

    # Accept a sentence ending anywhere in the second half of the line, to tolerate trailing words.
    has_sentences = substr(line, greatest(floor(length / 2).cast("int"), lit(1))).rlike(
        SENTENCE_END
    )
    return (
        when(~line.rlike(NON_SPACE), None)
        .when(matches_phrase(rules.notices, rules.max_notice_chars), "boilerplate")
        .when(
            matches_phrase(rules.menu_items, rules.max_menu_item_chars)
            | is_too_frequent(MENU_SEPARATOR),
            "navigation",
        )
        .when(~has_sentences | is_too_frequent(r"[#*$%&|<>!?]{2,}"), "punctuation")
    )


def _line_metrics(judged: Column) -> Column:
    passed = F.filter(judged, lambda entry: entry["rule"].isNull())["line"]
    failed = F.filter(judged, lambda entry: entry["rule"].isNotNull())["line"]
    non_blank = F.filter(judged["line"], lambda line: line.rlike(NON_SPACE))

    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(judged["rule"], lambda name: name == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    return struct(
        array_join(passed, "\n").alias("clean_text"),
        F.length(array_join(failed, "")).cast("long").alias("lost_chars"),
        let(non_blank, lambda lines: F.size(lines) - F.size(array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *map(count_failures, LINE_RULES),
    )


def _word_metrics(tokens: Column, rules: QualityRules) -> Column:
    size = rules.repeat_window
    starts = sequence(lit(1), F.size(tokens) - size + 1)
    window_hashes = let(
        transform(tokens, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, size))
        ),
    )
    n_repeated = when(
        F.size(tokens) > size,
        let(window_hashes, lambda h: _count_repeated_words(h, size)),
    ).otherwise(0)
    return struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(concat_ws("", tokens)).cast("long").alias("word_chars"),
        n_repeated.cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(window_hashes: Column, window_size: int) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting makes equal hashes adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window_size))
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    windows = transform(
        window_hashes,
        lambda value, start: struct(value.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(array_distinct(window_hashes)) == F.size(window_hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
    )
