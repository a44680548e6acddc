"""Identity stitching: resolve anonymous device ids to known users.

Devices and users form a bipartite graph with an edge for every tracked event
or identify call that carries both ids. Each connected component is labelled
by its smallest node, users ordering before devices, so a component with any
user is labelled by its smallest user id.

Labels come from ``components``, which needs few rounds however long a chain is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_labels

C = F.col

def _user_node(user_id):
    return F.struct(F.lit(0).alias("k"), user_id.cast("long").alias("u"), F.lit("").alias("a"))


def _device_node(anonymous_id):
    return F.struct(F.lit(1).alias("k"), F.lit(0).cast("long").alias("u"), anonymous_id.alias("a"))


def identity_stitching(tracks: DataFrame, identifies: DataFrame) -> DataFrame:
    """One row per anonymous id: its resolved user (smallest in its component) and user count."""
    pairs = tracks.select("anonymous_id", "user_id").unionByName(identifies.select("anonymous_id", "user_id"))
    devices = pairs.filter(C("anonymous_id").isNotNull()).select("anonymous_id").distinct()
    edges = (
        pairs.filter(C("anonymous_id").isNotNull() & C("user_id").isNotNull())
        .distinct()
        .select(_device_node(C("anonymous_id")).alias("src"), _user_node(C("user_id")).alias("dst"))
    )
    labels = connected_labels(edges)
    users_per_component = (
        labels.filter(C("node.k") == 0).groupBy("label").agg(F.count(F.lit(1)).alias("component_users"))
    )
    device_labels = labels.filter(C("node.k") == 1).select(C("node.a").alias("anonymous_id"), "label")
    resolved = device_labels.join(users_per_component, "label", "left").select(
        "anonymous_id",
        F.when(C("label.k") == 0, C("label.u")).alias("resolved_user_id"),
        F.coalesce(C("component_users"), F.lit(0)).cast("long").alias("component_users"),
    )
    return devices.join(resolved, "anonymous_id", "left").select(
        "anonymous_id",
        "resolved_user_id",
        F.coalesce(C("component_users"), F.lit(0)).cast("long").alias("component_users"),
    )
