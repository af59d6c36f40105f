"""Join raw facts to the data element, category combo and org unit lookups.

Labels are parsed on the lookups, once per lookup row rather than once per fact. Facts with a null or unknown id
are kept, with null labels.

Facts are skewed towards a few elements and one combo, so those two lookups are broadcast whenever they are small
on disk. The org unit lookup grows with the number of sites. Each master table filters it to its own source system
and broadcasts it if it fits; otherwise it uses a shuffle join and salts the hot key (the hub org unit).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.labels import parse_combo_name, parse_element_name, site_code
from tritally.functions.periods import lookup_fiscal_quarter
from tritally.operators.relations import (
    broadcast_if_small_on_disk,
    can_broadcast,
    join_salting_hot_keys,
)
from tritally.presets import FISCAL_QUARTERS
from tritally.sources.tables import Tables

ELEMENT_KEY = ["source_system", "data_element"]
COMBO_KEY = ["source_system", "category_combo"]
ORG_UNIT_KEY = ["source_system", "org_unit"]

MASTER_COLUMNS = """
    data_id category_combo combo_name age_group sex hiv_status data_element element_name program_area
    service_del numerdom disaggregation modality site_code org_unit unit_name period_code fiscal_quarter
    value_text""".split()

WIDE_MASTER_COLUMNS = """
    data_id attribute_combo category_combo combo_name combo_short_name comment_text created data_element
    element_name element_short_name followup last_updated org_unit unit_name unit_short_name period_code
    stored_by value_text""".split()


def labelled_elements(tables: Tables) -> DataFrame:
    """Return data elements with programme area, support type, form code or N/D flag, disaggregation and modality."""
    elements = broadcast_if_small_on_disk(tables["data_elements"]).drop("short_name")
    return elements.withColumns(parse_element_name("element_name", "source_system"))


def labelled_combos(tables: Tables) -> DataFrame:
    """Return category combos with age group, sex and HIV status."""
    combos = broadcast_if_small_on_disk(tables["category_combos"]).drop("short_name")
    return combos.withColumns(parse_combo_name("combo_name"))


def labelled_org_units(tables: Tables) -> DataFrame:
    """Return org units with their name and cross-system site code."""
    return tables["org_units"].select(
        *ORG_UNIT_KEY, "unit_name", site_code("unit_code").alias("site_code")
    )


def facts_of(facts: DataFrame, source_system: str) -> DataFrame:
    """Filter to one source system. Joins on `source_system` propagate the predicate to the lookups."""
    return facts.where(facts.source_system == source_system)


def _join_source_org_units(
    facts: DataFrame, org_units: DataFrame, source_system: str
) -> DataFrame:
    facts = facts_of(facts, source_system)
    source_units = facts_of(org_units, source_system).drop("source_system")
    if can_broadcast(source_units):
        return facts.join(F.broadcast(source_units), "org_unit", "left")
    return join_salting_hot_keys(facts, org_units, ORG_UNIT_KEY, "data_id")


def _with_remaining_labels(
    facts: DataFrame, tables: Tables, fiscal_quarters: Mapping[str, str]
) -> DataFrame:
    return (
        facts.join(labelled_elements(tables), ELEMENT_KEY, "left")
        .join(labelled_combos(tables), COMBO_KEY, "left")
        .withColumn(
            "fiscal_quarter", lookup_fiscal_quarter("period_code", fiscal_quarters)
        )
    )


def label_facts(
    facts: DataFrame,
    tables: Tables,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
) -> DataFrame:
    """Add all lookup names and parsed labels to `facts`, which may come from either source system."""
    facts_with_units = join_salting_hot_keys(
        facts, labelled_org_units(tables), ORG_UNIT_KEY, "data_id"
    )
    return _with_remaining_labels(facts_with_units, tables, fiscal_quarters)


def master_rows(
    facts: DataFrame,
    tables: Tables,
    source_system: str,
    fiscal_quarters: Mapping[str, str] = FISCAL_QUARTERS,
) -> DataFrame:
    """Return one master row per fact of `source_system`."""
    facts_with_units = _join_source_org_units(
        facts, labelled_org_units(tables), source_system
    )
    return _with_remaining_labels(facts_with_units, tables, fiscal_quarters).select(
        *MASTER_COLUMNS
    )


def wide_master_rows(facts: DataFrame, tables: Tables, source_system: str) -> DataFrame:
    """Return all fact columns for `source_system`, with the unparsed names and short names from the lookups."""

    def prefix_short_name(lookup: DataFrame, prefix: str) -> DataFrame:
        return lookup.withColumnRenamed("short_name", f"{prefix}_short_name")

    return (
        _join_source_org_units(
            facts, prefix_short_name(tables["org_units"], "unit"), source_system
        )
        .join(
            prefix_short_name(
                broadcast_if_small_on_disk(tables["data_elements"]), "element"
            ),
            ELEMENT_KEY,
            "left",
        )
        .join(
            prefix_short_name(
                broadcast_if_small_on_disk(tables["category_combos"]), "combo"
            ),
            COMBO_KEY,
            "left",
        )
        .select(*WIDE_MASTER_COLUMNS)
    )
