"""Streaming job that maintains each user's login profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lit,
    nullif,
    sha2,
    to_json,
    unhex,
    when,
)

from riskweave.config import Limits
from riskweave.functions.numeric import zero_if_null
from riskweave.operators import profiles
from riskweave.operators.cleaning import normalize_ids
from riskweave.operators.profiles import CHANNELS, DEVICE
from riskweave.sources.schemas import LOGINS
from riskweave.sources.storage import materialize
from riskweave.sources.versioned import UpsertTable
from riskweave.sources.workspace import Workspace
from riskweave.streaming.runner import (
    TriggerConfig,
    read_stream,
    run_deduplicated_stream,
)

_USAGE_KEY = ("usr_id", "kind", "value")


def stream_login_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-user login counts and consistency scores. Duplicates are dropped however late they arrive."""
    workspace = Workspace(spark, input_dir, output_dir)
    usage_table = UpsertTable(spark, workspace.path("login_usage"), _USAGE_KEY)
    profiles_table = UpsertTable(spark, workspace.path("login_profiles"), ["usr_id"])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        usage_updates_df = materialize(
            compute_usage_updates(batch_df, usage_table.read(before=version))
        )
        usage_table.write(usage_updates_df.drop("added"), version)
        profiles_table.write(
            compute_profile_updates(
                usage_updates_df, profiles_table.read(before=version), limits
            ),
            version,
        )

    logins_df = normalize_ids(read_stream(workspace, LOGINS, pace), ["usr_id"])
    # The state store holds a hash of each record instead of all its columns.
    record_json = to_json(
        array(*[col(name).cast("string") for name in logins_df.columns])
    )
    columns = ["usr_id", *[channel.column for channel in CHANNELS]]
    return run_deduplicated_stream(
        logins_df,
        unhex(sha2(record_json, 256)),
        columns,
        profiles_table,
        process_batch,
        pace,
    )


def compute_usage_updates(
    new_logins_df: DataFrame, stored_usage_df: DataFrame | None
) -> DataFrame:
    """Return the new (``added``) and cumulative (``logins``) counts for each user and device or address in the batch.

    Unknown devices and addresses are keyed by the empty string.
    """
    batch_counts_df = (
        profiles.user_usage(new_logins_df)
        .fillna({"value": ""})
        .withColumnRenamed("logins", "added")
    )
    if stored_usage_df is None:
        return batch_counts_df.withColumn("logins", col("added"))
    return batch_counts_df.join(stored_usage_df, list(_USAGE_KEY), "left").withColumn(
        "logins", col("added") + zero_if_null("logins")
    )


def compute_profile_updates(
    usage_updates_df: DataFrame,
    stored_profiles_df: DataFrame | None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return updated profiles for the users in the output of ``compute_usage_updates``.

    Counts only increase, so unchanged usage rows are not needed.
    """
    is_device = col("kind") == DEVICE.kind
    is_first_use = isnotnull("value") & (col("added") == col("logins"))
    profiles_df = (
        usage_updates_df.withColumn("value", nullif("value", lit("")))
        .groupBy("usr_id")
        .agg(
            F.sum(when(is_device, col("added"))).alias("total_logins"),
            count_if(is_device & is_first_use).alias("device_count"),
            *profiles.top_usage(),
        )
    )
    if stored_profiles_df is not None:
        prior_profiles_df = stored_profiles_df.join(
            profiles_df, "usr_id", "left_semi"
        ).select(*profiles_df.columns)
        profiles_df = (
            profiles_df.union(prior_profiles_df)
            .groupBy("usr_id")
            .agg(
                *[F.sum(name).alias(name) for name in ("total_logins", "device_count")],
                *[F.max(channel.score).alias(channel.score) for channel in CHANNELS],
            )
        )
    return profiles_df.withColumn("strong_auth_flag", profiles.strong_auth_flag(limits))
