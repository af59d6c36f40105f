"""Rollups over the administrative hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.schemas import AREA_COLUMNS

_AREA_LEVEL_SQL = """
    CASE WHEN grouping(county_name) = 1 THEN 'nation'
         WHEN grouping(sub_county_name) = 1 THEN 'county'
         WHEN grouping(ward_name) = 1 THEN 'sub_county'
         ELSE 'ward' END AS area_level"""


def roll_up_areas(ward_totals: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Roll up ward totals to ward, sub-county, county and national level, grouped by `group_columns`.

    All columns except `group_columns` and the three area names are summed. Starting from ward totals avoids
    applying the fourfold row expansion of the grouping sets to the fact table.
    """
    measures = [
        name
        for name in ward_totals.columns
        if name not in (*group_columns, *AREA_COLUMNS)
    ]
    grouping_sets = [
        [*group_columns, *AREA_COLUMNS[:depth]]
        for depth in range(len(AREA_COLUMNS) + 1)
    ]
    return (
        ward_totals.groupingSets(grouping_sets, *group_columns, *AREA_COLUMNS)
        .agg(F.expr(_AREA_LEVEL_SQL), *(F.sum(name).alias(name) for name in measures))
        .select(*group_columns, "area_level", *AREA_COLUMNS, *measures)
    )
