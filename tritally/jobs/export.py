"""Export the fact rows underlying each figure in the concordance report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tritally.operators.indicators import (
    Rules,
    select_raw_facts,
    select_warehouse_facts,
)
from tritally.operators.master import MASTER_COLUMNS, facts_of, label_facts
from tritally.operators.relations import union_all
from tritally.presets import (
    EXPORT_LABELS,
    NDW,
    RAW_SOURCES,
    REPORT_RULES,
    SOURCES,
    rules_of,
)
from tritally.schemas import get_column_names
from tritally.session import run_concurrently
from tritally.sinks.formats import PARQUET, FileFormat
from tritally.sinks.store import Store
from tritally.sources.tables import Tables


def select_indicator_rows(
    tables: Tables, source_system: str, rules: Rules = REPORT_RULES
) -> DataFrame:
    """Return a source system's facts, one row per matching rule, as master rows with an `indicator` or as NDW rows."""
    if source_system == NDW:
        return select_warehouse_facts(tables["ndw_facts"], rules).select(
            *get_column_names("ndw_facts")
        )
    facts_df = facts_of(tables["data_values"], source_system)
    matched_df = select_raw_facts(facts_df, tables, rules_of(rules, source_system))
    labelled_df = label_facts(matched_df, tables).select(*MASTER_COLUMNS, "indicator")
    return labelled_df.replace(EXPORT_LABELS, subset=["indicator"])


def export_indicator_rows(
    tables: Tables,
    store: Store,
    rules: Rules = REPORT_RULES,
    file_format: FileFormat = PARQUET,
) -> dict[str, DataFrame]:
    """Replace the data sets `export/KHIS`, `export/DATIM` and `export/NDW`, and read them back by name."""

    def export_source(source_system: str) -> DataFrame:
        export_table = store.table(f"export/{source_system}", file_format)
        export_table.replace(select_indicator_rows(tables, source_system, rules))
        return export_table.read()

    return dict(
        zip(
            SOURCES,
            run_concurrently(
                store.spark, *(partial(export_source, source) for source in SOURCES)
            ),
        )
    )


def indicator_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report's underlying facts to a scratch store, and union the three exports under a common schema."""
    exports = export_indicator_rows(Tables(spark, data_dir), Store.scratch(spark))
    master_exprs = (
        "data_id",
        "indicator",
        "site_code",
        "unit_name",
        "period_code",
        "value_text",
    )
    warehouse_exprs = (
        "ndw_id",
        "indicator_name",
        "site_code",
        "facility_name",
        "period_code",
        "string(reported)",
    )
    output_columns = (
        "source_system",
        "row_id",
        "indicator",
        "site_code",
        "site_name",
        "period_code",
        "value_text",
    )
    return union_all(
        df.selectExpr(
            f"'{source}'", *(master_exprs if source in RAW_SOURCES else warehouse_exprs)
        ).toDF(*output_columns)
        for source, df in exports.items()
    )
