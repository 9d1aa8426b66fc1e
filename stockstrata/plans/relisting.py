"""Entity resolution for products listed under multiple product IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockstrata.operators.components import connected_components
from stockstrata.operators.joins import lookup_join
from stockstrata.plans.readings import drop_null_product_ids
from stockstrata.sources.workspace import materialize


def product_groups(snapshots: DataFrame) -> DataFrame:
    """Group product IDs into connected components by shared match keys, using the minimum ID as the group ID.

    The match key is title and brand, lowercased and trimmed. Each ID is linked only to the minimum ID with
    the same key, so the number of edges per key is linear rather than quadratic.
    """
    listings = materialize(
        drop_null_product_ids(snapshots)
        .select("product_id", "title", "brand")
        .distinct()
        .selectExpr(
            "product_id", "lower(trim(title)) AS title", "lower(trim(brand)) AS brand"
        )
    )
    matchable_listings = listings.filter("title <> '' AND brand <> ''")
    shared_keys = (
        matchable_listings.groupBy("title", "brand")
        .agg(
            F.min("product_id").alias("first_id"), F.max("product_id").alias("last_id")
        )
        .filter("first_id < last_id")
    )
    edges = lookup_join(matchable_listings, shared_keys, ["title", "brand"]).select(
        "product_id", "first_id"
    )

    members = connected_components(edges).withColumnRenamed("node", "product_id")
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("ids")
    )
    return (
        listings.select("product_id")
        .distinct()
        .join(lookup_join(members, groups, ["component"]), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(ids, 1) AS group_size",
        )
    )
