"""Build and refresh the master tables: raw facts denormalized with their names and labels for analysts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.jobs.data_values import load_data_values, logged_changes
from tritally.jobs.dimensions import refresh_dimensions
from tritally.jobs.relabel import (
    LABELS,
    get_current_labels,
    new_label_snapshot_name,
    relabel_master,
)
from tritally.operators.master import (
    facts_of,
    label_facts,
    master_rows,
    wide_master_rows,
)
from tritally.operators.relations import (
    get_latest_rows,
    upsert_rows,
    split_by_keys,
    union_all,
)
from tritally.operators.upsert import upsert_facts
from tritally.presets import DATIM, FISCAL_QUARTERS, KHIS, RAW_SOURCES
from tritally.schemas import FACT_KEY
from tritally.session import materialize, run_concurrently
from tritally.sinks.buckets import BucketSpec
from tritally.sinks.store import Store
from tritally.sources.tables import Tables

# Master metadata keys: the version of the store's fact table it reflects, and its fiscal quarter mapping.
_FACTS_VERSION = "facts_version"
_FISCAL_QUARTERS = "fiscal_quarters"

# Change log entries that the master already reflects get a null change type.
_CHANGE_TYPE_SQL = """
    CASE WHEN is_deleted THEN if(is_held, 'delete', NULL)
         WHEN is_held IS NULL THEN 'insert'
         WHEN value_text IS DISTINCT FROM old_value_text THEN 'update' END"""


def build_master(
    tables: Tables,
    store: Store,
    source_system: str,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Rebuild and return the source system's master. The previous version stays readable until it is replaced.

    If the store has its own fact table, `tables` must provide those facts, because later refreshes build on them.
    Otherwise, bucketing is derived from the fact count unless `buckets` is given.
    """
    master = store.master(source_system)
    facts_version = store.table("data_values").version()
    rows = master_rows(tables["data_values"], tables, source_system, fiscal_quarters)
    snapshot_name = new_label_snapshot_name(source_system)
    metadata = {
        _FACTS_VERSION: facts_version,
        _FISCAL_QUARTERS: dict(fiscal_quarters),
        LABELS: snapshot_name,
    }
    run_concurrently(
        store.spark,
        lambda: master.replace(
            rows, metadata, buckets or store.buckets_for(tables["data_values"])
        ),
        lambda: store.table(snapshot_name).replace(
            get_current_labels(tables, source_system)
        ),
    )
    return master.read()


def build_wide_master(
    tables: Tables, store: Store, source_system: str = DATIM
) -> DataFrame:
    """Create the source system's wide master if it does not exist, and return its contents."""
    wide_master = store.table(f"{source_system.lower()}_wide_master")
    wide_master.create(wide_master_rows(tables["data_values"], tables, source_system))
    return wide_master.read()


def refresh_master(tables: Tables, store: Store, source_system: str) -> DataFrame:
    """Incrementally refresh a master from the facts in `store` and return the changed rows.

    Only facts in the change logs are looked up and labelled, and only buckets with changed rows are rewritten.
    The change set is committed before the master, so an interrupted refresh can be rerun.
    Any lookup changes in `tables` are applied first by `relabel_master`.
    """
    relabel_master(tables, store, source_system)
    master = store.master(source_system)
    change_set = store.table(f"{source_system.lower()}_master_changes")
    facts_version = store.table("data_values").version()
    pending_versions = range(master.note(_FACTS_VERSION, 0) + 1, facts_version + 1)
    if not pending_versions and change_set.exists():
        return change_set.read()

    change_log = facts_of(logged_changes(store, pending_versions), source_system)
    _, existing = split_by_keys(
        master.read(master.partitions_of(change_log)), change_log, ["data_id"]
    )
    changed_facts = materialize(
        (
            get_latest_rows(change_log, ["data_id"], "version")
            if len(pending_versions) > 1
            else change_log
        )
        .join(
            existing.selectExpr(
                "data_id", "value_text AS old_value_text", "true AS is_held"
            ),
            "data_id",
            "left",
        )
        .withColumn("change_kind", F.expr(_CHANGE_TYPE_SQL))
        .where("change_kind IS NOT NULL")
        .drop("is_deleted", "is_held", "version")
    )
    change_set.replace(
        label_facts(
            changed_facts, tables, master.note(_FISCAL_QUARTERS, FISCAL_QUARTERS)
        )
    )

    changes = change_set.read()
    inserts, updates, deletes = (
        changes.where(changes.change_kind == kind)
        for kind in ("insert", "update", "delete")
    )
    affected_partitions = master.partitions_of(changes)
    merged = upsert_rows(master.read(affected_partitions), updates, "data_id", deletes)
    master.replace_partitions(
        merged.union(inserts.select(*merged.columns)),
        affected_partitions,
        {_FACTS_VERSION: facts_version},
    )
    return changes


def refresh_masters(tables: Tables, store: Store) -> DataFrame:
    """Refresh both masters and return their change sets with the labels used by the indicator rules."""
    refreshes = [
        partial(refresh_master, tables, store, system) for system in RAW_SOURCES
    ]
    label_columns = (
        "site_code",
        "program_area",
        "numerdom",
        "hiv_status",
        "fiscal_quarter",
    )
    changes = union_all(run_concurrently(store.spark, *refreshes))
    return changes.select(
        *FACT_KEY, "change_kind", "old_value_text", "value_text", *label_columns
    )


def relabel_masters(tables: Tables, store: Store) -> DataFrame:
    """Run `relabel_master` for both source systems and return the changed rows."""
    return union_all(
        run_concurrently(
            store.spark,
            *(partial(relabel_master, tables, store, system) for system in RAW_SOURCES),
        )
    )


def sync_masters(
    tables: Tables, store: Store, fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS
) -> None:
    """Sync both masters with the store's facts and the lookups in `tables`, building any that are missing.

    A master whose quarter mapping differs from `fiscal_quarters` is fully rebuilt.
    """
    facts = store.table("data_values")
    loaded_tables = tables.replacing(data_values=facts.read())
    facts_version = facts.version()

    def sync_master(source_system: str) -> None:
        master = store.master(source_system)
        if master.note(_FISCAL_QUARTERS) != dict(fiscal_quarters):
            build_master(loaded_tables, store, source_system, fiscal_quarters)
        elif master.note(_FACTS_VERSION) != facts_version:
            refresh_master(loaded_tables, store, source_system)
        else:
            relabel_master(loaded_tables, store, source_system)

    run_concurrently(
        store.spark, *(partial(sync_master, system) for system in RAW_SOURCES)
    )


def khis_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the KHIS master from the stored tables."""
    return build_master(Tables(spark, data_dir), Store.scratch(spark), KHIS)


def datim_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the DATIM master from the stored tables."""
    return build_master(Tables(spark, data_dir), Store.scratch(spark), DATIM)


def wide_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the wide DATIM master from the stored tables."""
    return build_wide_master(Tables(spark, data_dir), Store.scratch(spark))


def master_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build masters from deduplicated stored facts, load the landed data values, and return the refresh's changes."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    deduplicated_tables = tables.replacing(
        data_values=upsert_facts(tables["data_values"])
    )
    # Size both masters' buckets as the load does for the fact table: by stored row count, including duplicates.
    buckets = store.buckets_for(tables["data_values"])
    builds = [
        partial(build_master, deduplicated_tables, store, system, buckets=buckets)
        for system in RAW_SOURCES
    ]
    run_concurrently(spark, *builds)
    load_data_values(tables, store)
    return refresh_masters(tables, store)


def master_lookup_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both masters, refresh the lookups from the landed metadata, and return the relabelled rows."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    builds = [partial(build_master, tables, store, system) for system in RAW_SOURCES]
    run_concurrently(spark, *builds, partial(refresh_dimensions, tables, store))
    return relabel_masters(Tables(spark, store.root), store)
