"""Grouping address spellings that denote the same place.

Nodes are distinct non-empty addresses.  Two addresses are linked when they
fold to the same address key or when records with the same complaint id
carry them.  Both kinds of link are "membership in a group" (a key group or
an id group): each member is linked with the smallest address of its group.
Most groups have a single address and give no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.operators.analytics import address_key
from civicstat.operators.components import connected_components
from civicstat.scratch import stored


def address_memberships(clean: DataFrame) -> DataFrame:
    """Distinct ``(group, address)`` pairs: key groups and complaint-id groups."""
    rows = clean.where(F.col("address") != "")
    by_key = rows.select(F.concat(F.lit("k:"), address_key(F.col("address"))).alias("group"), "address")
    by_id = rows.where(F.col("complaint_id") != "").select(
        F.concat(F.lit("i:"), F.col("complaint_id")).alias("group"), "address"
    )
    return by_key.unionByName(by_id).distinct()


def address_variant_groups(clean: DataFrame) -> DataFrame:
    """One row per address: its group id (smallest address) and group size."""
    members = stored(address_memberships(clean), "address-groups")
    several = members.groupBy("group").agg(F.min("address").alias("a"), F.max("address").alias("b")).where("a <> b")
    links = members.join(several.select("group", "a"), "group").select("a", F.col("address").alias("b"))
    labels = (
        members.select("address").distinct()
        .join(connected_components(links).withColumnRenamed("node", "address"), "address", "left")
        .select("address", F.coalesce("component", "address").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("address", "group_id", "group_size")
