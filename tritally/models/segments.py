"""Clustering of sites by the data quality issues in their treatment reports, for targeted remediation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.concordance import monthly_sums
from tritally.presets import TX_CURR
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables

# All three features lie between 0 and 1, so they need no scaling.
_FEATURES = {
    "khis_missing": "count_if(khis IS NULL) / count(*)",
    "ndw_missing": "count_if(ndw IS NULL) / count(*)",
    "mean_gap": """coalesce(
        avg(least(abs(ndw - khis) / greatest(abs(khis), 1), 1)) FILTER (WHERE discordant IS NOT NULL), 0)""",
}


def segment_sites(
    monthly_totals: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Compute each site's features and k-means `segment` from one indicator's `monthly_sums`.

    Segments are numbered by increasing severity, so segment 0 has the best data quality.
    """
    features = [F.expr(feature).alias(name) for name, feature in _FEATURES.items()]
    sites = checkpoint(monthly_totals.groupBy("site_code").agg(*features))
    if sites.isEmpty():
        return sites.withColumn("segment", F.lit(0))
    site_vectors = sites.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100).fit(site_vectors)
    severities = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(range(len(severities)), key=severities.__getitem__)
    segment = F.get(
        F.lit([ranked_clusters.index(cluster) for cluster in range(len(severities))]),
        "prediction",
    )
    return model.transform(site_vectors).select(
        *sites.columns, segment.alias("segment")
    )


def site_quality_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster sites into at most five segments by missing KHIS months, missing warehouse months and discordance."""
    return segment_sites(monthly_sums(Tables(spark, data_dir), [TX_CURR]))
