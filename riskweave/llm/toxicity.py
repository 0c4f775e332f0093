"""Score toxicity by the density of terms from a weighted lexicon, which can be extended from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    xxhash64,
)

from riskweave.llm.arrays import slice_batches_by_bytes
from riskweave.llm.documents import text_hash_key, select_texts
from riskweave.llm.lexicon import TermMatcher, fold
from riskweave.llm.scratch import materialize
from riskweave.operators.skew import get_shuffle_task_count
from riskweave.sources.storage import scratch_scope

# Common English insults and threats, weighted by how reliably they indicate toxicity, then benign phrases to exclude.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "dumb": 0.5,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser*": 0.7,
    "moron*": 1.0,
    "scum": 0.9,
    "shut up": 0.5,
    "stupid": 0.8,
}
EXCEPTION_PHRASES = (
    "dumb luck",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing added to the word count, so that one term in a very short text doesn't produce an extreme density.
_PADDING_WORDS = 20
_STEM_LETTERS = range(4, 9)
_MIN_WEIGHT = 0.35
_VOTES_PER_TEXT = 3
# Cap on the matched weight feature: one match may be noise, but a few are not. Above it, only density adds signal.
_FULL_EVIDENCE = 2.0
# L2 regularization strength pulling the three coefficients toward their initial values.
_PRIOR_PRECISION = np.diag([0.5, 0.002, 0.5])


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1, exception phrases, and logistic regression coefficients.

    ``slope`` is the coefficient for the square root of the matched weight per word, and ``evidence`` is the
    coefficient for the total matched weight, capped at 2.
    """

    weights: dict[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    intercept: float = -3.5
    slope: float = 45.0
    evidence: float = 0.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, ``density`` (weight per word) and matched ``terms``.

    The score depends only on the full text, so identical texts score the same, and null ids, duplicate ids and
    duplicate rows have no effect. Null and empty texts get the lowest score. Other columns are ignored. Empty input
    gives empty output.
    """
    matches = _match_terms(select_texts(docs), lexicon, "doc_id long")
    sqrt_density, capped_weight = _logistic_features()
    score = 1 / (
        1
        + exp(
            -(
                lexicon.intercept
                + lexicon.slope * sqrt_density
                + lexicon.evidence * capped_weight
            )
        )
    )
    return matches.select("doc_id", score.alias("score"), "density", "terms")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_labels: int = 200_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, and fit its logistic regression coefficients.

    ``labels`` has ``doc_id`` and ``toxic``. The fit samples the ``max_labels`` ids with the smallest hash and adds at
    most ``max_terms`` terms. Null ids and labels other than 0 and 1 are ignored, and conflicting labels resolve to
    toxic. Identical texts are deduplicated. If either class is missing, ``base_lexicon`` is returned unchanged.
    """
    labels_by_doc = labels.filter(
        isnotnull("doc_id") & col("toxic").isin(0, 1)
    ).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(text_hash_key().alias("key"))
    )
    examples = labelled.agg(F.max("toxic").alias("toxic"), first("text").alias("text"))
    with scratch_scope():
        examples = materialize(
            examples.repartition(get_shuffle_task_count(docs.sparkSession), "key").drop(
                "key"
            )
        )
        if examples.select("toxic").distinct().count() < 2:
            return base_lexicon
        candidates = _select_discriminative_terms(
            materialize(_term_counts(examples)), max_terms
        )
        # Near-duplicates of one toxic text make all its rare words look discriminative. Keep only the terms that rank
        # among the strongest in at least one toxic text.
        candidate_lexicon = replace(
            base_lexicon, weights={row.term: row.strength for row in candidates}
        )
        matches = _match_terms(
            examples.filter("toxic = 1"), candidate_lexicon, "toxic int"
        )
        selected_terms = {
            term
            for term, in matches.select(explode(F.slice("terms", 1, _VOTES_PER_TEXT)))
            .distinct()
            .collect()
        }
        learned_weights = {
            row.term: row.weight for row in candidates if row.term in selected_terms
        }
        return _calibrate_lexicon(
            replace(base_lexicon, weights=base_lexicon.weights | learned_weights),
            examples,
        )


def _logistic_features() -> tuple[Column, Column]:
    return sqrt(least("density", lit(1.0))), least("weight", lit(_FULL_EVIDENCE))


def _match_terms(
    rows: DataFrame, lexicon: Lexicon, passthrough_schema: str
) -> DataFrame:
    """Replace ``text`` with its matched ``weight``, ``density`` and distinct ``terms``, sorted by descending weight."""
    lexicon_bc = rows.sparkSession.sparkContext.broadcast(
        (lexicon.weights, lexicon.exceptions)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(*lexicon_bc.value)
        for batch in slice_batches_by_bytes(batches):
            weights, word_counts, terms = [], [], []
            for normalized in map(fold, batch["text"].to_pylist()):
                hits = matcher.hits(normalized)
                weights.append(math.fsum(weight for weight, _ in hits))
                word_counts.append(normalized.count(" ") + 1 + _PADDING_WORDS)
                terms.append([term for _, term in sorted(set(hits), reverse=True)])
            passthrough = batch.drop_columns("text")
            columns = [
                *passthrough.columns,
                weights,
                np.divide(weights, word_counts),
                pa.array(terms, pa.list_(pa.string())),
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, "weight", "density", "terms"]
            )

    return rows.mapInArrow(
        match_batches,
        f"{passthrough_schema}, weight double, density double, terms array<string>",
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Compute ``clean`` and ``toxic`` document frequencies per word. A stem's counts are the sums over its words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, 8 << 20):
            counters = Counter(), Counter()
            for toxic, text in zip(
                batch["toxic"].to_pylist(), batch["text"].to_pylist()
            ):
                counters[toxic].update(set(fold(text).split()))
            for toxic, counter in enumerate(counters):
                counts = np.fromiter(counter.values(), np.int64, len(counter))
                terms = pa.array(list(counter), pa.string())
                yield pa.record_batch(
                    {
                        "term": terms,
                        "clean": counts * (1 - toxic),
                        "toxic": counts * toxic,
                    }
                )

    def sum_by_term(rows: DataFrame) -> DataFrame:
        return rows.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in ("clean", "toxic")]
        )

    word_counts = sum_by_term(
        examples.mapInArrow(count_words, "term string, clean long, toxic long")
    )
    stems = [
        expr(f"if(length(term) >= {size}, left(term, {size}) || '*', null)")
        for size in _STEM_LETTERS
    ]
    return sum_by_term(
        word_counts.withColumn("term", explode(array("term", *stems))).dropna()
    ).filter("clean + toxic > 2")


def _select_discriminative_terms(counts: DataFrame, max_terms: int) -> list:
    """Select terms strongly associated with toxic texts, by a likelihood-ratio test corrected for multiple testing."""
    num_terms, toxic_total, clean_total = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return []
    base_rate = toxic_total / (toxic_total + clean_total)
    term_total = col("toxic") + col("clean")

    def log_likelihood_ratio(name: str, expected_rate: float) -> Column:
        return col(name) * log(greatest(name, lit(1)) / (term_total * expected_rate))

    strength = log_likelihood_ratio("toxic", base_rate) + log_likelihood_ratio(
        "clean", 1 - base_rate
    )
    weight = ((col("toxic") + base_rate) / (term_total + 1) - base_rate) / (
        1 - base_rate
    )
    scored_terms = counts.select(
        "term", strength.alias("strength"), weight.alias("weight")
    )
    significant_terms = scored_terms.filter(
        (col("strength") >= math.log(num_terms)) & (col("weight") >= _MIN_WEIGHT)
    )
    return (
        significant_terms.orderBy(desc("strength"), "term").limit(max_terms).collect()
    )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the logistic regression by Newton's method on a histogram of the rounded features."""
    sqrt_density, capped_weight = _logistic_features()
    bins = _match_terms(examples, lexicon, "toxic int").groupBy(
        F.round(sqrt_density, 3), F.round(capped_weight, 1)
    )
    *columns, totals, toxic_counts = np.array(
        sorted(bins.agg(count("*"), F.sum("toxic")).collect()), float
    ).T
    features = np.column_stack([np.ones(len(totals)), *columns])
    prior = np.array([lexicon.intercept, lexicon.slope, lexicon.evidence])

    def loss(coefs: np.ndarray) -> float:
        penalty = (coefs - prior) @ _PRIOR_PRECISION @ (coefs - prior) / 2
        return (
            totals @ np.logaddexp(0, features @ coefs)
            - toxic_counts @ (features @ coefs)
            + penalty
        )

    coefs = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (totals * probs - toxic_counts) + _PRIOR_PRECISION @ (
            coefs - prior
        )
        step = np.linalg.solve(
            (features.T * totals * probs * (1 - probs)) @ features + _PRIOR_PRECISION,
            gradient,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    intercept, slope, evidence = coefs.tolist()
    return replace(lexicon, intercept=intercept, slope=slope, evidence=evidence)
