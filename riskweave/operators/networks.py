"""Link analysis across accounts, login users, customer numbers and devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    substr,
    when,
)

from riskweave.operators.graph import connected_components, nearest_source
from riskweave.operators.identity import CUSTOMER_NUMBER
from riskweave.operators.profiles import DEVICE
from riskweave.operators.skew import salted_lookup_join
from riskweave.session import run_concurrently
from riskweave.sources.storage import materialize


def cluster_customers(
    identifiers: DataFrame, links: DataFrame, customer_numbers: DataFrame
) -> DataFrame:
    """Cluster (kind, identifier) rows into customers using the links from accounts to users and customer numbers.

    The cluster id is its smallest ``kind:identifier``.
    """
    account_node = _node_id("account", "account_id").alias("a")
    edges = links.dropna().select(account_node, _node_id("user", "usr_id").alias("b"))
    edges = edges.union(
        customer_numbers.select(account_node, _node_id("cif", CUSTOMER_NUMBER))
    )
    nodes = identifiers.select(
        "kind", "identifier", concat_ws(":", "kind", "identifier").alias("node")
    )
    materialized_nodes, labels = run_concurrently(
        edges.sparkSession,
        lambda: materialize(nodes),
        lambda: connected_components(edges),
    )
    labelled = materialized_nodes.join(labels, "node", "left")
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("kind") == "account").alias("cluster_accounts"),
    )
    return salted_lookup_join(members, clusters, ["component"]).drop(
        "component", "node"
    )


def find_device_rings(user_devices: DataFrame) -> DataFrame:
    """Return one row per user who shares a device, with their ring: a connected component of users and shared devices.

    The graph is bipartite, so a kiosk with a million users produces a million edges rather than a trillion.
    """
    pairs = materialize(user_devices.select("usr_id", DEVICE.column))
    shared_devices = (
        pairs.groupBy(DEVICE.column).count().filter("count > 1").drop("count")
    )
    edges = _user_device_edges(
        salted_lookup_join(pairs, shared_devices, [DEVICE.column], "left_semi")
    )
    user_id = when(
        col("node").startswith("user:"), substr("node", lit(len("user:") + 1))
    )
    members = connected_components(edges).select("component", user_id.alias("usr_id"))
    rings = members.groupBy("component").agg(
        F.min("usr_id").alias("ring_id"),
        count("usr_id").alias("ring_users"),
        count_if(isnull("usr_id")).alias("shared_devices"),
    )
    return salted_lookup_join(members.dropna(), rings, ["component"]).drop("component")


def fraud_distance(
    accounts: DataFrame, links: DataFrame, user_devices: DataFrame
) -> DataFrame:
    """For each materialized account, find the nearest ``has_fraud`` account via users and devices, and the hop count."""
    nodes = accounts.withColumn("node", _node_id("account", "account_id"))
    edges = links.dropna().select(
        _node_id("account", "account_id").alias("a"),
        _node_id("user", "usr_id").alias("b"),
    )
    sources = nodes.filter("has_fraud").withColumnRenamed("account_id", "source")
    distances = nearest_source(edges.union(_user_device_edges(user_devices)), sources)
    return nodes.join(distances, "node", "left").selectExpr(
        "account_id", "hops", "source as nearest_fraud_account"
    )


def _user_device_edges(user_devices: DataFrame) -> DataFrame:
    return user_devices.select(
        _node_id("user", "usr_id").alias("a"),
        _node_id("device", DEVICE.column).alias("b"),
    )


def _node_id(node_type: str, id_column: str) -> Column:
    return concat(lit(f"{node_type}:"), id_column)
