"""Run the full pipeline from landed responses to the published report, skipping completed stages on restart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tritally.jobs.data_values import load_data_values
from tritally.jobs.dimensions import refresh_dimensions
from tritally.jobs.masters import build_master
from tritally.jobs.report import publish_report_from_masters, report_table
from tritally.jobs.warehouse import load_warehouse
from tritally.operators.indicators import Rules
from tritally.presets import DATIM, FISCAL_QUARTERS, KHIS, REPORT_RULES
from tritally.session import run_concurrently
from tritally.sinks.folder import Folder
from tritally.sinks.store import Store
from tritally.sources.extracts import ExtractScope
from tritally.sources.tables import Tables


def refresh_everything(
    tables: Tables,
    store: Store,
    run_name: str,
    scope: ExtractScope = ExtractScope(),
    rules: Rules = REPORT_RULES,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
) -> DataFrame:
    """Run the three loaders, build both masters, then publish and return the report.

    Each completed stage writes a marker under `runs/<run_name>`. Rerunning with the same name runs only the
    incomplete stages; a new name runs them all. Stages are idempotent. Failed requests and rejected
    entries are recorded under `unanswered_requests`, `unusable_responses` and `quarantine`.
    """
    spark = store.spark
    stage_markers = Folder(spark, f"{store.root}/runs/{run_name}")
    loaded_tables = Tables(spark, store.root)

    def run_once(stage: str, action: Callable[[], object]) -> None:
        if not stage_markers.has(stage):
            action()
            stage_markers.create_text(stage, datetime.now(UTC).isoformat())

    loaders = {
        "lookups": lambda: refresh_dimensions(tables, store),
        "raw_facts": lambda: load_data_values(tables, store),
        "warehouse_facts": lambda: load_warehouse(tables, store, scope),
    }
    masters = {
        "khis_master": lambda: build_master(
            loaded_tables, store, KHIS, fiscal_quarters
        ),
        "datim_master": lambda: build_master(
            loaded_tables, store, DATIM, fiscal_quarters
        ),
    }
    report = {
        "report": lambda: publish_report_from_masters(
            loaded_tables["ndw_facts"], store, rules
        )
    }
    for stages in (loaders, masters, report):
        run_concurrently(
            spark,
            *(partial(run_once, stage, action) for stage, action in stages.items()),
        )
    return report_table(store).read()


def full_refresh_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses, limiting extracts to 2024, and return the concordance report."""
    return refresh_everything(
        Tables(spark, data_dir),
        Store.scratch(spark),
        "first",
        ExtractScope.of_year(2024),
    )
