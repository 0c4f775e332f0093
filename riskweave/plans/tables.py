"""Tables shared across jobs. Each is loaded from the output folder if it was saved there, and computed otherwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave.config import Limits, Policy
from riskweave.operators import cleaning, features, identity, point_in_time, scoring
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.columns import bind_columns, select_existing, with_text_columns
from riskweave.operators.features import AccountHistories
from riskweave.operators.parcels import ROW_LOCATOR, with_row_locator
from riskweave.operators.profiles import LOGIN_COLUMNS
from riskweave.operators.skew import shuffles_sized_for
from riskweave.session import run_concurrently
from riskweave.sources.schemas import (
    ACCOUNT_LINKS,
    BANK_FEEDS,
    DEPOSITS,
    LOGINS,
    MANDATES,
    Feed,
)
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace

CLEAN_LOGINS = "clean_logins"
CLEAN_MANDATES = "clean_mandates"
CLEAN_DEPOSITS = "clean_deposits"
CLEAN_LINKS = "clean_links"
QUALITY_REPORT = "quality_report"
IDENTITY_MAP = "identity_map"
BASE_FEATURES = "base_features"
HISTORY_FEATURES = "history_features"
ANOMALIES = "anomaly_scores"
ALERTS = "alerts"
OUTCOMES = "alert_outcomes"
SHADOW_ALERTS = "shadow_alerts"
SHADOW_SUMMARY = "shadow_summary"
SWEEP = "threshold_sweep"
WORKLOAD = "workload_estimate"
THRESHOLDS = "thresholds"
PRODUCTION_ALERTS = "production_alerts"

TRANSACTION_AND_USER_COLUMNS = (*TRANSACTION_COLUMNS, "usr_id")
_LIMITS_METADATA_COLUMN = "high_value_flag"
_CLEANERS_BY_FEED = {
    LOGINS: (CLEAN_LOGINS, cleaning.clean_logins),
    MANDATES: (CLEAN_MANDATES, cleaning.clean_mandates),
    DEPOSITS: (CLEAN_DEPOSITS, cleaning.clean_deposits),
    ACCOUNT_LINKS: (CLEAN_LINKS, cleaning.clean_links),
}


def logins(workspace: Workspace) -> DataFrame:
    """Return the clean logins."""
    return _get_clean_table(workspace, LOGINS)


def materialize_logins(workspace: Workspace) -> DataFrame:
    """Materialize the logins' user, device and IP columns for reuse, so full login rows are shuffled only once."""
    logins_df = with_text_columns(logins(workspace), *LOGIN_COLUMNS).select(
        *LOGIN_COLUMNS
    )
    if workspace.has(CLEAN_LOGINS):
        return logins_df
    with shuffles_sized_for(workspace.raw(LOGINS)):
        return materialize(logins_df, compact=True)


def mandates(workspace: Workspace) -> DataFrame:
    """Return the clean mandates."""
    return _resolve_account_key(_get_clean_table(workspace, MANDATES))


def deposits(workspace: Workspace) -> DataFrame:
    """Return the clean deposits."""
    return _resolve_account_key(_get_clean_table(workspace, DEPOSITS))


def get_clean_datasets(workspace: Workspace) -> dict[str, DataFrame]:
    """Return the three clean tables in their saved form, keyed by the dataset label used in reports."""
    return {feed.dataset: _get_clean_table(workspace, feed) for feed in BANK_FEEDS}


def customers(workspace: Workspace) -> DataFrame:
    """Return the accounts in the clean mandates, with their canonical customer IDs."""
    return identity.with_customer_id(identity.account_sizes(mandates(workspace)))


def get_account_links(workspace: Workspace) -> DataFrame:
    """Return the clean links between login users and accounts."""
    return _resolve_account_key(_get_clean_table(workspace, ACCOUNT_LINKS))


def get_account_histories(
    workspace: Workspace, columns: Sequence[str] | None = TRANSACTION_COLUMNS
) -> AccountHistories:
    """Return the clean mandates as account histories, keeping the ``columns`` that exist, or all columns if None."""
    mandates_df = (
        mandates(workspace)
        if columns is None
        else select_existing(mandates(workspace), columns)
    )
    if workspace.has(CLEAN_MANDATES):
        return AccountHistories.of_stored(mandates_df)
    source_df = cleaning.normalize_ids(
        bind_columns(workspace.raw(MANDATES), MANDATES), ["account_id", "usr_id"]
    )
    return AccountHistories.of_derived(mandates_df, source_df)


def whole_histories(workspace: Workspace) -> AccountHistories:
    """Return account histories for outputs that keep every mandate column. Even deduplication runs on narrow rows."""
    if workspace.has(CLEAN_MANDATES):
        return AccountHistories.of_stored(mandates(workspace)).whole()
    typed_df = with_row_locator(
        cleaning.cast_mandates(cleaning.bind_mandates(workspace.raw(MANDATES)))
    )
    deduped_df = cleaning.first_of_each_transaction(
        select_existing(typed_df, [*TRANSACTION_AND_USER_COLUMNS, *ROW_LOCATOR])
    )
    return AccountHistories(
        materialize(deduped_df.drop("transactionid"), compact=True), wide=typed_df
    )


def table_wide_scores(workspace: Workspace) -> dict[str, int]:
    """Compute the two consistency scores over all clean logins."""
    return features.table_wide_scores(logins(workspace))


def get_point_in_time_inputs(workspace: Workspace) -> list[DataFrame]:
    """Return the materialized transactions and login snapshots used to compute point-in-time features."""
    transactions_df = select_existing(
        with_text_columns(mandates(workspace), "usr_id"), TRANSACTION_AND_USER_COLUMNS
    )
    return run_concurrently(
        workspace.spark,
        lambda: (
            transactions_df
            if workspace.has(CLEAN_MANDATES)
            else materialize(transactions_df)
        ),
        lambda: materialize(point_in_time.login_snapshots(logins(workspace))),
    )


def save_features(
    workspace: Workspace,
    name: str,
    limits: Limits,
    compute: Callable[[], DataFrame],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Save a feature table, recording the limits used for its flags in column metadata.

    Shuffles are sized for ``source_df``, the stored table being extended, which defaults to the mandates.
    """
    if source_df is None:
        source_df = _load_or_compute(
            workspace, CLEAN_MANDATES, lambda: workspace.raw(MANDATES)
        )
    with shuffles_sized_for(source_df):
        return workspace.build(
            name,
            lambda: compute().withMetadata(
                _LIMITS_METADATA_COLUMN, {"limits": repr(limits)}
            ),
        )


def has_features(workspace: Workspace, name: str, limits: Limits | None) -> bool:
    """Return whether a feature table was saved with the given limits. None matches any limits."""
    if not workspace.has(name):
        return False
    return limits is None or workspace.load(name).schema[
        _LIMITS_METADATA_COLUMN
    ].metadata.get("limits") == repr(limits)


def get_feature_table(
    workspace: Workspace,
    limits: Limits | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return the mandates with base and history features, using the saved or default limits if ``limits`` is None.

    If ``only`` is given, just the transaction key columns and the named features are computed and returned.
    """
    if has_features(workspace, HISTORY_FEATURES, limits):
        features_df = workspace.load(HISTORY_FEATURES)
    else:
        columns = only and (
            TRANSACTION_AND_USER_COLUMNS
            if set(only) & set(features.USER_FEATURES)
            else TRANSACTION_COLUMNS
        )
        histories, scores = _get_histories_and_scores(workspace, columns)
        deposits_df = (
            deposits(workspace)
            if only is None or set(only) & set(features.DEPOSIT_FEATURES)
            else None
        )
        features_df = features.all_features(
            histories, logins(workspace), deposits_df, scores, limits or Limits()
        )
    return (
        features_df
        if only is None
        else select_existing(features_df, [*TRANSACTION_COLUMNS, *only])
    )


def whole_feature_table(
    workspace: Workspace, limits: Limits | None = None
) -> DataFrame:
    """Return the same rows as ``get_feature_table``, with much less shuffling for jobs that use every column."""
    if has_features(workspace, HISTORY_FEATURES, limits):
        return workspace.load(HISTORY_FEATURES)
    actions = partial(whole_histories, workspace), partial(table_wide_scores, workspace)
    histories, scores = run_concurrently(workspace.spark, *actions)
    return features.all_features(
        histories, logins(workspace), deposits(workspace), scores, limits or Limits()
    )


def get_or_create_features(
    workspace: Workspace, limits: Limits | None = None
) -> DataFrame:
    """Return the saved feature table, first building it with ``whole_feature_table`` if needed."""
    if has_features(workspace, HISTORY_FEATURES, limits):
        return workspace.load(HISTORY_FEATURES)
    compute = partial(whole_feature_table, workspace, limits)
    return save_features(workspace, HISTORY_FEATURES, limits or Limits(), compute)


def get_rule_features(workspace: Workspace, limits: Limits) -> DataFrame:
    """Return transactions with at least the features the rules need under these limits. Deposits are not required."""
    if has_features(workspace, HISTORY_FEATURES, limits):
        return workspace.load(HISTORY_FEATURES)
    histories, scores = _get_histories_and_scores(workspace)
    return features.with_consistency(
        features.rule_features(histories, limits), scores, limits
    )


def compute_alerts(workspace: Workspace, policy: Policy = Policy()) -> DataFrame:
    """Compute alerts for a policy, ignoring any saved alerts."""
    return scoring.select_alert_columns(
        scoring.score(get_rule_features(workspace, policy.limits), policy)
    )


def alerts(workspace: Workspace) -> DataFrame:
    """Return the live alerts, computing them with the default policy if none are saved."""
    return _load_or_compute(workspace, ALERTS, lambda: compute_alerts(workspace))


def saved_alerts(workspace: Workspace) -> DataFrame:
    """Return the live alerts, saving them first if needed."""
    return workspace.saved(ALERTS, lambda: alerts(workspace))


def _get_clean_table(workspace: Workspace, feed: Feed) -> DataFrame:
    name, cleaner = _CLEANERS_BY_FEED[feed]
    return _load_or_compute(workspace, name, lambda: cleaner(workspace.raw(feed)))


def _resolve_account_key(clean_df: DataFrame) -> DataFrame:
    """Use ``account_hash`` as ``account_id`` in a sanitized table, dropping rows where the hash is null."""
    if "account_id" in clean_df.columns:
        return clean_df
    return clean_df.dropna(subset="account_hash").withColumn(
        "account_id", col("account_hash")
    )


def _get_histories_and_scores(
    workspace: Workspace, columns: Sequence[str] | None = TRANSACTION_COLUMNS
) -> list:
    return run_concurrently(
        workspace.spark,
        lambda: get_account_histories(workspace, columns),
        lambda: table_wide_scores(workspace),
    )


def _load_or_compute(
    workspace: Workspace, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    return workspace.load(name) if workspace.has(name) else compute()
