"""Repair DATIM site codes from the KHIS facility list and publish a report that includes the recovered volume.

A missing, outdated or misassigned code drops a site from the comparison or attributes its values to another site.
Only exact matches are applied: by org unit ID, then by a normalized name unique among KHIS facilities.
`site_name_matching` suggests fuzzy matches for the rest. The stored lookups and facts are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.labels import is_placeholder_code, normalize_name
from tritally.operators.concordance import REPORT_KEY, compare_sites
from tritally.operators.indicators import (
    Rules,
    filter_rules_by_source,
    select_site_values,
)
from tritally.operators.master import facts_of, labelled_org_units
from tritally.operators.relations import join_salting_hot_keys
from tritally.presets import DATIM, KHIS, NDW, REPORT_RULES
from tritally.session import materialize, run_concurrently
from tritally.sinks.formats import CSV
from tritally.sinks.store import Store
from tritally.sources.tables import Tables


def match_site_codes(tables: Tables) -> DataFrame:
    """Return each DATIM unit with its `old_code`, `new_code` and an `is_linked` flag for codes found in KHIS.

    Candidates are KHIS units with a non-placeholder code. Units are matched by ID first. A unit with no ID match,
    whose code belongs to no candidate, is matched by normalized name if exactly one candidate has that name.
    Unmatched units keep their code and have null `khis_org_unit` and `decided_by` (otherwise `id` or `name`).
    """
    units = labelled_org_units(tables).withColumn("name", normalize_name("unit_name"))
    candidates = facts_of(units, KHIS).where(~is_placeholder_code("site_code"))
    unique_match_sql = "if(count(*) = 1, min(struct(site_code, org_unit, 'name' AS decided_by)), NULL) AS by_name"
    lookups = {
        "org_unit": candidates.selectExpr(
            "org_unit", "struct(site_code, org_unit, 'id' AS decided_by) AS by_id"
        ),
        "site_code": candidates.selectExpr("site_code", "true AS is_known").distinct(),
        "name": candidates.where("name != ''")
        .groupBy("name")
        .agg(F.expr(unique_match_sql)),
    }
    matched = facts_of(units, DATIM)
    for join_key, lookup in lookups.items():
        matched = join_salting_hot_keys(matched, lookup, [join_key], "org_unit")
    return matched.withColumn(
        "match", F.expr("coalesce(by_id, if(is_known, NULL, by_name))")
    ).selectExpr(
        "org_unit",
        "unit_name",
        "site_code AS old_code",
        "coalesce(match.site_code, site_code) AS new_code",
        "match.org_unit AS khis_org_unit",
        "match.decided_by",
        "match IS NOT NULL OR is_known IS NOT NULL AS is_linked",
    )


def publish_repaired_report(
    tables: Tables, store: Store, rules: Rules = REPORT_RULES
) -> DataFrame:
    """Overwrite `site_code_repairs`, `unlinked_sites` and the sorted CSV `repaired_report`, and return the report.

    The report has two extra columns: `repaired_units` counts the repaired units contributing to each row, and
    `datim_recovered` is their contribution to the DATIM total.
    """
    matched = materialize(match_site_codes(tables))
    repairs = matched.where("NOT old_code <=> new_code").drop("is_linked")
    unlinked = matched.where("NOT is_linked").selectExpr(
        "org_unit", "unit_name", "old_code AS site_code"
    )

    datim_unit_values = select_site_values(
        tables, filter_rules_by_source(rules, DATIM), unit=F.col("org_unit")
    )
    recoded = datim_unit_values.join(
        repairs.selectExpr("org_unit AS unit", "new_code"), "unit", "left"
    )
    values = recoded.withColumn(
        "site_code", F.coalesce("new_code", "site_code")
    ).unionByName(
        select_site_values(tables, filter_rules_by_source(rules, KHIS, NDW)),
        allowMissingColumns=True,
    )
    recovered_total = F.expr(
        "coalesce(sum(value) FILTER (WHERE new_code IS NOT NULL), 0)"
    )
    report = compare_sites(
        values, repaired_units=F.count("new_code"), datim_recovered=recovered_total
    )

    output_table = store.table("repaired_report", CSV)
    run_concurrently(
        store.spark,
        lambda: store.table("site_code_repairs").replace(repairs),
        lambda: store.table("unlinked_sites").replace(unlinked),
        lambda: output_table.replace(report.orderBy(*REPORT_KEY)),
    )
    return output_table.read()


def site_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the concordance report for the stored tables using the repaired DATIM site codes."""
    return publish_repaired_report(Tables(spark, data_dir), Store.scratch(spark))
