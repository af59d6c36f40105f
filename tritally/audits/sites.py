"""Site identity audits. Systems are joined on a manually entered code, so code errors appear as count mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.labels import is_placeholder_code, normalize_name
from tritally.operators.components import find_component_roots
from tritally.operators.master import facts_of, labelled_org_units
from tritally.operators.near_names import find_fuzzy_matches
from tritally.operators.relations import join_skewed_groups, get_latest_rows
from tritally.presets import DATIM, KHIS, RAW_SOURCES
from tritally.session import checkpoint, materialize
from tritally.sources.tables import DataDir, Tables

_LINK_STATUS_SQL = """
    CASE WHEN greatest(khis_units, datim_units) > 1 THEN 'ambiguous'
         ELSE CASE khis_units + datim_units + least(ndw_rows, 1)
              WHEN 3 THEN 'all_three' WHEN 2 THEN 'two' ELSE 'one' END END"""


def site_code_crosswalk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each site code to the systems that contain it, flagging missing or ambiguous codes."""
    tables = Tables(spark, data_dir)
    unit_exprs = {
        system.lower(): f"if(source_system = '{system}', org_unit, NULL)"
        for system in RAW_SOURCES
    }
    units_by_code = (
        labelled_org_units(tables)
        .where("site_code != ''")
        .groupBy("site_code")
        .agg(
            *(
                F.expr(f"count({unit_expr}) AS {system}_units")
                for system, unit_expr in unit_exprs.items()
            ),
            *(
                F.expr(f"min({unit_expr}) AS {system}_org_unit")
                for system, unit_expr in unit_exprs.items()
            ),
        )
    )
    ndw_names = (
        tables["ndw_facts"]
        .where("site_code != ''")
        .groupBy("site_code", F.col("facility_name").alias("ndw_name"))
        .agg(F.expr("max(ndw_id) AS ndw_id"), F.expr("count(*) AS named_rows"))
    )
    ndw_sites = get_latest_rows(
        ndw_names, ["site_code"], "ndw_id", F.expr("sum(named_rows) AS ndw_rows")
    )
    count_columns = ["khis_units", "datim_units", "ndw_rows"]
    return (
        units_by_code.join(ndw_sites, "site_code", "full")
        .fillna(0, count_columns)
        .select(
            "site_code", *count_columns, "khis_org_unit", "datim_org_unit", "ndw_name"
        )
        .withColumn("link_status", F.expr(_LINK_STATUS_SQL))
    )


def site_identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group org units into connected components, linked transitively by shared IDs and site codes."""
    tables = Tables(spark, data_dir)
    lookup_pairs = labelled_org_units(tables).select("org_unit", "site_code")
    analytics_pairs = tables["analytics_facts"].selectExpr(
        "org_unit", "trim(site_code) AS site_code"
    )
    unit_code_pairs = checkpoint(lookup_pairs.unionByName(analytics_pairs).distinct())

    # Link each org unit to the minimum org unit with the same code to avoid all-pairs edges.
    valid_pairs = unit_code_pairs.where(~is_placeholder_code("site_code"))
    code_groups = valid_pairs.groupBy("site_code").agg(
        F.expr("min(org_unit) AS least_unit"), F.expr("count(*) AS members")
    )
    code_groups = materialize(code_groups)
    roots = find_component_roots(
        join_skewed_groups(
            valid_pairs, code_groups, "site_code", F.col("org_unit")
        ).select("org_unit", "least_unit")
    )

    # Attribute each code to its minimum org unit so it is counted only once in its cluster.
    members = checkpoint(
        unit_code_pairs.selectExpr("org_unit", "0 AS codes")
        .unionByName(code_groups.selectExpr("least_unit AS org_unit", "1 AS codes"))
        .groupBy("org_unit")
        .agg(F.sum("codes").alias("codes"))
        .join(roots.withColumnRenamed("node", "org_unit"), "org_unit", "left")
        .selectExpr("org_unit", "coalesce(root, org_unit) AS cluster_id", "codes")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS members"), F.expr("sum(codes) AS cluster_codes")
    )
    members_with_sizes = join_skewed_groups(
        members, materialize(cluster_sizes), "cluster_id", F.col("org_unit")
    )
    return members_with_sizes.selectExpr(
        "org_unit", "cluster_id", "members AS cluster_units", "cluster_codes"
    )


def site_name_matching(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each DATIM unit with no site code match in KHIS, find all KHIS units with a name within edit distance 2."""
    org_units = labelled_org_units(Tables(spark, data_dir))
    khis_units = facts_of(org_units, KHIS)
    khis_codes = khis_units.select("site_code").where("site_code != ''").distinct()
    unmatched_units = facts_of(org_units, DATIM).join(khis_codes, "site_code", "anti")

    def prepare_names(df: DataFrame, system: str, match_column: str) -> DataFrame:
        names = df.select("org_unit", "unit_name", normalize_name("unit_name"))
        return names.toDF(f"{system}_org_unit", f"{system}_name", match_column).where(
            f"{match_column} != ''"
        )

    probes = prepare_names(unmatched_units, "datim", "probe")
    targets = prepare_names(khis_units, "khis", "target")
    return (
        find_fuzzy_matches(probes.select("probe"), targets.select("target"))
        .join(probes, "probe")
        .join(targets, "target")
        .select(
            "datim_org_unit", "khis_org_unit", "datim_name", "khis_name", "distance"
        )
    )
