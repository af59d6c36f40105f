"""Publish the report and its detail rows from an indicator rule table of any size.

Facts are joined to the rules once, during export. The report is then aggregated from the written export, so
every total reconciles with its published detail rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.values import parse_leading_number
from tritally.jobs.report import write_report
from tritally.operators.concordance import REPORT_KEY, compare_sites
from tritally.operators.indicators import warehouse_as_labelled
from tritally.operators.master import MASTER_COLUMNS, facts_of, label_facts
from tritally.operators.relations import join_null_safe, union_all
from tritally.operators.rule_table import RULE_MATCH_KEY, build_rule_lookup
from tritally.presets import FISCAL_YEAR, NDW, SOURCES, fiscal_year_quarters
from tritally.schemas import get_column_names
from tritally.session import run_concurrently
from tritally.sinks.formats import PARQUET, FileFormat
from tritally.sinks.store import Store
from tritally.sources.tables import Tables

_RULE_COLUMNS = ("rule_id", "indicator")


def _join_rule_matches(
    tables: Tables, rule_lookup: DataFrame, source_system: str, fiscal_year: int
) -> DataFrame:
    """Return a source system's master or warehouse rows, with one row per fact and matching rule."""
    if source_system == NDW:
        facts = warehouse_as_labelled(tables["ndw_facts"]).withColumn(
            "category_combo", F.lit(None).cast("string")
        )
        return join_null_safe(facts, rule_lookup, RULE_MATCH_KEY).select(
            *get_column_names("ndw_facts"), *_RULE_COLUMNS
        )
    matched = join_null_safe(
        facts_of(tables["data_values"], source_system), rule_lookup, RULE_MATCH_KEY
    )
    return label_facts(matched, tables, fiscal_year_quarters(fiscal_year)).select(
        *MASTER_COLUMNS, *_RULE_COLUMNS
    )


def publish_by_rules(
    tables: Tables,
    rules: DataFrame,
    store: Store,
    fiscal_year: int = FISCAL_YEAR,
    export_store: Store | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Overwrite the three datasets under `export`, then write and return the report with its `exported_rows` counts.

    `rules` has the `indicator_rules` schema. Rules with the same label and system are additive, so a fact matching
    two of them counts twice. The export is written to `export_store`, which defaults to `store`. `fiscal_year` only
    affects the exported `fiscal_quarter`.
    """
    rule_lookup = build_rule_lookup(
        tables.replacing(indicator_rules=rules)
    ).withColumnRenamed("indicator_label", "indicator")

    def export_source(source_system: str) -> DataFrame:
        export_table = (export_store or store).table(
            f"export/{source_system}", file_format
        )
        export_table.replace(
            _join_rule_matches(tables, rule_lookup, source_system, fiscal_year)
        )
        value = (
            F.col("reported").cast("double")
            if source_system == NDW
            else parse_leading_number("value_text")
        )
        return export_table.read().select(
            F.lit(source_system).alias("source_system"),
            *REPORT_KEY,
            value.alias("value"),
        )

    values = union_all(
        run_concurrently(
            store.spark, *(partial(export_source, system) for system in SOURCES)
        )
    )
    return write_report(compare_sites(values, exported_rows=F.count("*")), store)


def rule_driven_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export and report for all stored `indicator_rules`, and return the report."""
    tables = Tables(spark, data_dir)
    return publish_by_rules(tables, tables["indicator_rules"], Store.scratch(spark))
