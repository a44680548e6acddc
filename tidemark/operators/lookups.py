"""Small lookup tables, keyed and de-duplicated before they are joined.

No join is hinted: Spark broadcasts a lookup whose measured size is small and
shuffles one that has grown, so building a plan starts no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = F.col


def channel_rules(utm_channels: DataFrame) -> DataFrame:
    """Channel lookup keyed by source and medium, NULL and empty text being one value.

    Output: ``rule_source``, ``rule_medium`` (never NULL) and ``rule_channel``, one
    row per key. Keys are case-sensitive and a NULL key is not a wildcard.
    """
    rules = utm_channels.select(
        F.coalesce(C("utm_source"), F.lit("")).alias("rule_source"),
        F.coalesce(C("utm_medium"), F.lit("")).alias("rule_medium"),
        "channel",
    )
    return rules.groupBy("rule_source", "rule_medium").agg(F.min("channel").alias("rule_channel"))


def prepared_channels(utm_channels: DataFrame) -> DataFrame:
    """Channel rules ready to join: keyed and de-duplicated."""
    if "rule_source" in utm_channels.columns:
        return utm_channels
    return channel_rules(utm_channels)


def prepared_plans(plan_catalog: DataFrame) -> DataFrame:
    """Plan limits ready to join: keyed and de-duplicated."""
    if "plan_product" in plan_catalog.columns:
        return plan_catalog
    return plan_limits(plan_catalog)


def prepared_features(product_features: DataFrame) -> DataFrame:
    """Feature flags ready to join: keyed and de-duplicated."""
    if "flag_product" in product_features.columns:
        return product_features
    return feature_flags(product_features)


def attach_channel(df: DataFrame, utm_channels: DataFrame, name: str = "acquisition_channel") -> DataFrame:
    """Add the channel of each row's ``utm_source`` and ``utm_medium``; ``other`` if none matches.

    ``utm_channels`` is the raw lookup or its ``prepared_channels`` form; a
    model graph prepares it once so the size check runs once.
    """
    rules = prepared_channels(utm_channels)
    joined = df.join(
        rules,
        (F.coalesce(df["utm_source"], F.lit("")) == rules["rule_source"])
        & (F.coalesce(df["utm_medium"], F.lit("")) == rules["rule_medium"]),
        "left",
    )
    return joined.withColumn(name, F.coalesce(C("rule_channel"), F.lit("other"))).drop(
        "rule_source", "rule_medium", "rule_channel"
    )


def plan_limits(plan_catalog: DataFrame) -> DataFrame:
    """Plan catalogue keyed by product, plan name and billing period (one row per key)."""
    return plan_catalog.groupBy(
        C("product").alias("plan_product"),
        C("plan_name").alias("plan_plan_name"),
        C("billing_period").alias("plan_billing_period"),
    ).agg(
        F.min_by(
            F.struct(
                C("max_users").alias("plan_max_users"),
                C("storage_gb").alias("plan_storage_gb"),
                C("support_tier").alias("plan_support_tier"),
            ),
            C("plan_id"),
        ).alias("plan")
    ).select("plan_product", "plan_plan_name", "plan_billing_period", "plan.*")


def feature_flags(product_features: DataFrame) -> DataFrame:
    """Feature availability per plan tier, one row per product and feature name."""
    return product_features.groupBy(
        C("product").alias("flag_product"), C("feature_name").alias("flag_feature_name")
    ).agg(
        F.min("starter_enabled").alias("starter_enabled"),
        F.min("professional_enabled").alias("professional_enabled"),
        F.min("enterprise_enabled").alias("enterprise_enabled"),
    )
