"""Test a report and its export against hand-computed results, using synthetic indicator rules."""

from __future__ import annotations

from tests.builders import make_fact, create_dataframe, create_tables
from tests.compare import collect_sorted_rows
from tritally import Store
from tritally.jobs.publication import publish_by_rules
from tritally.operators.master import MASTER_COLUMNS
from tritally.schemas import get_column_names

RULES = [
    {
        "rule_id": 1,
        "source_system": "KHIS",
        "indicator_label": " Own ",
        "element_like": "POS%",
    },
    {
        "rule_id": 2,
        "source_system": "KHIS",
        "indicator_label": " Own ",
        "periods": ["2024q4", "2024Q4", None],
    },
    {
        "rule_id": 3,
        "source_system": "NDW",
        "indicator_label": " Own ",
        "element_like": "tx_urr",
    },
    {"rule_id": 4, "source_system": "DATIM", "indicator_label": "Never", "periods": []},
]


def test_publish_sums_rules_by_label_and_overwrites_on_rerun(spark, store, tmp_path):
    tables = create_tables(
        spark,
        data_values=[
            make_fact(1, "6"),
            make_fact(2, "2", period_code="2024Q4"),
            make_fact(3, None, org_unit="lake"),
            make_fact(4, "9", org_unit="unknown"),
        ],
        org_units=[
            ("hill", "KHIS", None, None, "007"),
            ("lake", "KHIS", None, None, ""),
        ],
        ndw_facts=[
            {"ndw_id": 1, "site_code": "007", "indicator_name": "TXCURR", "reported": 5}
        ],
    )
    export_store = Store(spark, tmp_path / "elsewhere")

    def publish(rules: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            publish_by_rules(
                tables,
                create_dataframe(spark, "indicator_rules", rules),
                store,
                2025,
                export_store,
            )
        )

    assert publish(RULES) == [
        (" Own ", "", 0, 0, 0, 0, 0, 1),
        (" Own ", "007", 0, 10, 5, 0, 50, 4),
    ]
    assert collect_sorted_rows(
        export_store.table("export/KHIS").read(), "data_id", "rule_id", "fiscal_quarter"
    ) == [
        (1, 1, "N/A"),
        (2, 1, "2025Q1"),
        (2, 2, "2025Q1"),
        (3, 1, "N/A"),
        (4, 1, "N/A"),
    ]
    assert export_store.table("export/DATIM").read().columns == [
        *MASTER_COLUMNS,
        "rule_id",
        "indicator",
    ]
    assert export_store.table("export/NDW").read().columns == [
        *get_column_names("ndw_facts"),
        "rule_id",
        "indicator",
    ]

    assert publish(RULES[2:]) == [(" Own ", "007", 0, 0, 5, 0, 0, 1)]
    assert export_store.table("export/KHIS").read().isEmpty()
