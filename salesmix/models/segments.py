"""Cluster SKUs by the distribution of their units across the seven sales types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from salesmix.analytics.mix import units_by_type
from salesmix.schemas import SALES_TYPES
from salesmix.session import materialize

SHARES = [f"{prefix}_share" for prefix in SALES_TYPES.values()]


def sales_type_shares(facts: DataFrame) -> DataFrame:
    """Compute unit shares by sales type for each SKU with sales. Negative totals are clamped to 0."""
    qty_exprs = [f"greatest({prefix}_qty, 0)" for prefix in SALES_TYPES.values()]
    return (
        facts.groupBy("sku")
        .agg(*units_by_type())
        .selectExpr("*", f"{' + '.join(qty_exprs)} AS total")
        .filter("total > 0")
        .selectExpr(
            "sku",
            *(f"{qty} / total AS {share}" for qty, share in zip(qty_exprs, SHARES)),
        )
    )


def sku_mix_segments(
    facts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means `segment`, numbered from 0, to `sales_type_shares`."""
    shares = materialize(sales_type_shares(facts))
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_segments = shares.select(*SHARES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return shares.withColumn("segment", lit(0))
    features_df = shares.withColumn("features", array_to_vector(array(*SHARES)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
