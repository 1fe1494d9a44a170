"""Connected components of SKUs that share listings, whose units are counted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmix.operators.components import find_component_roots
from salesmix.operators.skew import join_lookup
from salesmix.session import materialize


def listing_families(listings: DataFrame) -> DataFrame:
    """Return each SKU's family ID (the minimum SKU in its component) and the family's size."""
    anchors = listings.groupBy("asin").agg(expr("min(sku) AS anchor"))
    # Link each SKU to its listing's minimum SKU to connect them without generating all pairs.
    links = materialize(join_lookup(listings, anchors, ["asin"]).drop("asin"))
    edges = links.filter("sku <> anchor").selectExpr("sku AS node", "anchor AS other")
    roots = find_component_roots(edges).withColumnRenamed("node", "sku")

    members = (
        links.groupBy("sku")
        .agg(expr("count_if(sku = anchor) AS anchored_asins"))
        .join(roots, "sku", "left")
        .selectExpr("sku", "coalesce(root, sku) AS family", "anchored_asins")
    )
    family_sizes = members.groupBy("family").agg(
        expr("count(*) AS family_skus"), expr("sum(anchored_asins) AS family_asins")
    )
    families = join_lookup(members, family_sizes, ["family"])
    return families.select("sku", "family", "family_skus", "family_asins")
