"""Test the physical plan properties that determine whether the jobs scale to a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    NO_BROADCAST_CONF,
    make_fact,
    create_dataframe,
    session_settings,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tritally import Tables
from tritally.operators.concordance import build_concordance_report
from tritally.operators.constraints import ViolationCounter, check_constraints
from tritally.operators.master import master_rows, wide_master_rows
from tritally.operators.relations import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    broadcast_if_small_on_disk,
    join_skewed_groups,
    join_salting_hot_keys,
)
from tritally.reports.agreement import top_discordant_sites
from tritally.session import run_concurrently


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(spark, sample_data) -> Tables:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Tables(spark, sample_data)


def test_report_scans_facts_once_with_predicate_pushdown_and_column_pruning(tables):
    (scan,) = re.findall(
        r"FileScan.*data_values.*", get_final_plan(build_concordance_report(tables))
    )
    assert "EqualTo(period_code,2024Q2)" in scan.split("PushedFilters")[1]
    scanned_columns = re.findall(r"(\w+):string", scan.split("ReadSchema")[1])
    assert scanned_columns == [
        "source_system",
        "data_element",
        "org_unit",
        "period_code",
        "category_combo",
        "value_text",
    ]


def test_report_prunes_partitions_not_needed_by_rules(tables, store):
    facts_table = store.table("data_values")
    facts_table.replace(tables["data_values"])
    expected = collect_sorted_rows(build_concordance_report(tables))
    # Corrupt the files of a quarter that no rule selects, so that reading them would fail.
    for file in Path(facts_table.folders(["DATIM-2024Q1"])[0]).glob("*.parquet"):
        file.write_bytes(b"not Parquet")
    assert_rows_equal(
        collect_sorted_rows(
            build_concordance_report(tables.replacing(data_values=facts_table.read()))
        ),
        expected,
    )


def test_master_broadcasts_small_lookups_without_shuffle(tables):
    plan = get_final_plan(master_rows(tables["data_values"], tables, "KHIS"))
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan


@pytest.mark.parametrize("build", [master_rows, wide_master_rows])
def test_master_shuffle_depends_only_on_org_units_of_same_source_system(tables, build):
    spark = tables.spark
    unit_ids = ("hill", "lake", None)
    khis_units = [
        ("hill", "KHIS", "Hill"),
        ("hill", "KHIS", "Hill again"),
        (None, "KHIS", "No id"),
    ]
    datim_units = [
        (unit, "DATIM", "Elsewhere") for unit in (*unit_ids, *map(str, range(100)))
    ]
    lookup_tables = tables.replacing(
        org_units=create_dataframe(
            spark, "org_units", [*khis_units, *datim_units, ("lake", None, "No system")]
        )
    )
    facts_df = create_dataframe(
        spark,
        "data_values",
        [make_fact(data_id, org_unit=unit) for data_id, unit in enumerate(unit_ids)],
    )
    expected = [(0, "Hill"), (0, "Hill again"), (1, None), (2, None)]
    for limit, is_shuffled in (("1000", False), ("10", True)):
        with session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "1",
                BROADCAST_LIMIT_SETTING: limit,
            },
        ):
            master_df = build(facts_df, lookup_tables, "KHIS")
            assert (
                bool(
                    re.search(
                        r"hashpartitioning\([^)]*org_unit", get_final_plan(master_df)
                    )
                )
                == is_shuffled
            )
            assert (
                sorted(collect_sorted_rows(master_df, "data_id", "unit_name"))
                == expected
            )


def test_master_uses_skew_join_when_org_units_are_too_large_to_broadcast(tables):
    facts_df = tables["data_values"].repartition(16)
    skewed_df = facts_df.selectExpr(
        "* EXCEPT (org_unit)", "if(hash(data_id) % 2 = 0, 'hub', org_unit) AS org_unit"
    )
    # The thresholds are scaled down to the size of the test data.
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(tables.spark, skew_join_conf):
        plan = get_final_plan(master_rows(skewed_df, tables, "KHIS"))
    assert re.search(r"SortMergeJoin\(skew=true\) \[source_system#\d+, org_unit", plan)
    assert plan.count("BroadcastHashJoin") == 2


def test_salting_spreads_hot_keys_across_partitions_and_preserves_join_result(spark):
    unit_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 700 END AS unit"
    df = spark.range(9000).selectExpr("id", unit_expr)
    lookup_df = spark.range(500).selectExpr("id AS unit", "-id AS name")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_salting_hot_keys(
            df, lookup_df, ["unit"], "id", rows_per_salt=50
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "unit", "left")
        )
        assert (
            max(
                Counter(
                    collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
                ).values()
            )
            < 9000 / 5
        )


def test_skewed_group_join_spreads_rows_across_partitions_and_preserves_result(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 7, id % 701) AS unit")
    group_sizes_df = (
        df.groupBy("unit")
        .count()
        .withColumnRenamed("count", "members")
        .where("unit < 500")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_skewed_groups(df, group_sizes_df, "unit", df.id, "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(group_sizes_df, "unit", "left")
        )
        assert (
            max(
                Counter(
                    collect_sorted_rows(
                        joined_df.selectExpr("spark_partition_id()", "members > 0")
                    )
                ).values()
            )
            < 30_000 / 4
        )


def test_violations_are_counted_during_write_without_extra_job(spark, store):
    df = spark.range(60)
    counter = ViolationCounter(["even", "third"])
    checked_df = check_constraints(
        df, {"even": df.id % 2 == 0, "third": df.id % 3 == 0}
    )

    def write_and_count() -> dict[str, int]:
        spark.sparkContext.setJobGroup("tally", "")
        store.table("accepted").replace(
            counter.watch(checked_df).where("violations IS NULL")
        )
        return counter.counts()

    assert run_concurrently(spark, write_and_count) == [
        {"accepted": 20, "refused": 40, "even": 30, "third": 20}
    ]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("tally")) == 1


def test_top_discordant_sites_uses_partial_window_group_limit(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit.*, 20, Partial",
        get_final_plan(top_discordant_sites(spark, sample_data)),
    )


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(10_000, True), (100, False)]
)
def test_dataframe_is_broadcast_only_if_measured_size_is_within_limit(
    spark, limit_bytes, is_broadcast
):
    lookup_df = create_dataframe(spark, "id bigint, text string", [(1, "x" * 1000)])
    with session_settings(
        spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: str(limit_bytes)}
    ):
        joined_df = spark.range(5).join(broadcast_if_small(lookup_df), "id")
        assert (
            "BroadcastHashJoin" in get_final_plan(joined_df),
            joined_df.count(),
        ) == (is_broadcast, 1)


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(1_000_000, True), (100, False)]
)
def test_lookup_is_broadcast_only_if_size_on_disk_is_within_limit(
    tables, limit_bytes, is_broadcast
):
    with session_settings(
        tables.spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: str(limit_bytes)}
    ):
        lookup_df = broadcast_if_small_on_disk(tables["data_elements"])
        plan = get_final_plan(tables["data_values"].join(lookup_df, "data_element"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
