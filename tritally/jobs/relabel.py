"""Propagate renamed, recoded, added and removed lookup entries to existing master tables.

Each master version references a snapshot of the labels it was built with. Diffing that snapshot against the current
lookups detects changes without scanning the facts. Only affected facts are relabelled and only their buckets are
rewritten. If only org units changed, the read is also pruned to their buckets.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.columns import any_of
from tritally.operators.master import (
    MASTER_COLUMNS,
    facts_of,
    label_facts,
    labelled_org_units,
)
from tritally.operators.relations import (
    join_salting_hot_keys,
    upsert_rows,
    split_by_keys,
    union_all,
)
from tritally.session import materialize
from tritally.sinks.store import Store
from tritally.sinks.table import Table
from tritally.sources.tables import Tables

# Metadata key for a master's label snapshot name. The value is null if its rows may have inconsistent labels.
LABELS = "labels"


class _LookupColumns(NamedTuple):
    """A lookup's join key in the master, and the base columns from which its other labels are derived."""

    id_column: str
    labels: tuple[str, ...]


_LOOKUP_COLUMNS = {
    "combo": _LookupColumns("category_combo", ("combo_name",)),
    "element": _LookupColumns("data_element", ("element_name",)),
    "unit": _LookupColumns("org_unit", ("unit_name", "site_code")),
}
_FACT_COLUMNS = (
    "data_id",
    "category_combo",
    "data_element",
    "org_unit",
    "period_code",
    "value_text",
)


def new_label_snapshot_name(source_system: str) -> str:
    """Generate a unique table name for the label snapshot of a master's next version."""
    return f"{source_system.lower()}_master_labels/{uuid.uuid4().hex}"


def get_current_labels(tables: Tables, source_system: str) -> DataFrame:
    """Return `lookup`, `entry_id` and `labels` for each of the system's lookup entries with a non-null label."""
    lookups = {
        "combo": tables["category_combos"],
        "element": tables["data_elements"],
        "unit": labelled_org_units(tables),
    }
    entries = union_all(
        _extract_labels(facts_of(df, source_system), lookup)
        for lookup, df in lookups.items()
    )
    return entries.where("size(array_compact(labels)) > 0")


def relabel_master(tables: Tables, store: Store, source_system: str) -> DataFrame:
    """Relabel a master to match a full rebuild with the lookups in `tables`, and return the changed rows as written.

    Each returned row includes `old_site_code` and `changed_lookups`, which lists the lookups whose labels changed
    (`combo`, `element`, `unit`). No rows are inserted or deleted. The rows and the label snapshot reference are
    committed atomically, so an interrupted run leaves the master unchanged and can be rerun.
    """
    master = store.master(source_system)
    current_labels = get_current_labels(tables, source_system)
    tagged_labels = (
        _get_previous_labels(master, store)
        .withColumn("side", F.lit(1))
        .union(current_labels.withColumn("side", F.lit(2)))
    )
    label_diff = (
        tagged_labels.groupBy(*current_labels.columns)
        .agg(F.bit_or("side").alias("sides"))
        .where("sides != 3")
    )
    changed_entries = materialize(label_diff.select("lookup", "entry_id").distinct())
    changed_lookups = sorted(
        row.lookup for row in changed_entries.select("lookup").distinct().collect()
    )

    changes = _relabel_changed_rows(
        _filter_affected_rows(master, changed_entries, changed_lookups),
        tables,
        source_system,
    )
    if not changed_lookups:
        return changes
    changes = materialize(changes)
    snapshot_name = new_label_snapshot_name(source_system)
    store.table(snapshot_name).replace(current_labels)
    affected_partitions = master.partitions_of(changes)
    master.replace_partitions(
        upsert_rows(master.read(affected_partitions), changes, "data_id"),
        affected_partitions,
        {LABELS: snapshot_name},
    )
    _, updated_rows = split_by_keys(
        master.read(affected_partitions), changes, ["data_id"]
    )
    return updated_rows.join(changes.drop(*MASTER_COLUMNS[1:]), "data_id").select(
        *changes.columns
    )


def _extract_labels(df: DataFrame, lookup: str) -> DataFrame:
    id_column, label_columns = _LOOKUP_COLUMNS[lookup]
    return df.select(F.lit(lookup), id_column, F.array(*label_columns)).toDF(
        "lookup", "entry_id", "labels"
    )


def _get_previous_labels(master: Table, store: Store) -> DataFrame:
    """Read the master's label snapshot, or fall back to scanning its rows for labels, including null ones."""
    if (snapshot_name := master.note(LABELS)) and (
        snapshot := store.table(snapshot_name)
    ).exists():
        return snapshot.read()
    return union_all(
        _extract_labels(master.read(), lookup) for lookup in _LOOKUP_COLUMNS
    )


def _filter_affected_rows(
    master: Table, changed_entries: DataFrame, changed_lookups: list[str]
) -> DataFrame:
    """Return the master rows that reference a changed lookup entry."""
    partitions = None if changed_lookups else []
    if changed_lookups == ["unit"]:
        partitions = master.partitions_of_units(
            changed_entries.selectExpr("entry_id AS org_unit")
        )
    df = master.read(partitions)
    for lookup in changed_lookups:
        id_column = _LOOKUP_COLUMNS[lookup].id_column
        changed_ids = changed_entries.where(
            changed_entries.lookup == lookup
        ).selectExpr(f"entry_id AS {id_column}", f"true AS new_{lookup}")
        df = join_salting_hot_keys(df, changed_ids, [id_column], "data_id")
    return df.where(any_of(F.col(f"new_{lookup}") for lookup in changed_lookups))


def _relabel_changed_rows(
    df: DataFrame, tables: Tables, source_system: str
) -> DataFrame:
    """Relabel master rows with the current lookups and return only those whose labels changed."""
    facts = df.select(
        F.lit(source_system).alias("source_system"),
        *_FACT_COLUMNS,
        F.struct("*").alias("old"),
    )
    changed_lookup_exprs = (
        F.when(
            ~F.expr(" AND ".join(f"{name} <=> old.{name}" for name in columns.labels)),
            lookup,
        )
        for lookup, columns in _LOOKUP_COLUMNS.items()
    )
    column_exprs = {
        "changed_lookups": F.concat_ws(",", *changed_lookup_exprs),
        "old_site_code": F.col("old.site_code"),
        "fiscal_quarter": F.col("old.fiscal_quarter"),
    }
    labelled = (
        label_facts(facts, tables)
        .withColumns(column_exprs)
        .where("changed_lookups != ''")
    )
    return labelled.select(
        "source_system",
        "data_id",
        "changed_lookups",
        "old_site_code",
        *MASTER_COLUMNS[1:],
    )
