"""Stratified sampling of sites for verification against paper records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.concordance import build_concordance_report, is_discordant
from tritally.operators.numbering import number_rows
from tritally.presets import REPORT_RULES, TX_CURR
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables

# Sample one in every N sites.
_CONCORDANT_SAMPLING_INTERVAL = 10
_DEFAULT_SAMPLING_INTERVAL = 4


def sample_sites(report: DataFrame, seed: int) -> DataFrame:
    """Flag an exact quota of sites per stratum in one indicator's report as `sampled`.

    Sites are ranked by a hash of the seed and site code, so the sample does not depend on row order or
    partitioning. `weight` is the number of sites that each sampled site represents.
    """
    stratum = (
        F.when(F.expr("0 IN (khis, datim, ndw)"), "missing")
        .when(is_discordant("datim") | is_discordant("ndw"), "discordant")
        .otherwise("agreeing")
    )
    sites = checkpoint(report.select("site_code", stratum.alias("stratum")))
    ranked_sites = number_rows(
        sites, ["stratum", F.xxhash64(F.lit(seed), "site_code"), "site_code"], "place"
    ).rows
    # Safe to broadcast: there are only three strata.
    strata = F.broadcast(
        ranked_sites.groupBy("stratum").agg(
            F.min("place").alias("first_place"), F.count("*").alias("stratum_sites")
        )
    )
    interval_sql = f"if(stratum = 'agreeing', {_CONCORDANT_SAMPLING_INTERVAL}, {_DEFAULT_SAMPLING_INTERVAL})"
    return (
        ranked_sites.join(strata, "stratum")
        .withColumn("quota", F.expr(f"ceil(stratum_sites / {interval_sql})"))
        .selectExpr(
            "site_code",
            "stratum",
            "stratum_sites",
            "quota",
            "stratum_sites / quota AS weight",
            "place - first_place < quota AS sampled",
        )
    )


def verification_site_sample(
    spark: SparkSession, data_dir: DataDir, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of sites for verification, oversampling those with discordant treatment counts."""
    rules = [rule for rule in REPORT_RULES if rule.indicator == TX_CURR]
    return sample_sites(build_concordance_report(Tables(spark, data_dir), rules), seed)
