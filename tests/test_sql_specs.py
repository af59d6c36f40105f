"""Test that every query with a SQL spec returns the same columns, types and rows as that spec."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import NO_BROADCAST_CONF, session_settings, write_tables
from tests.compare import assert_matches_sql
from tests.hostile import generate_fuzz_rows
from tritally.specs import load_sql_spec

# These return estimates or samples and are tested separately, by brute force or on held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_heavy_reporters",
    "approx_reporting_units",
    "approx_value_quantiles",
    "discordance_risk_model",
    "missing_report_imputation",
    "site_quality_segments",
    "suspicious_report_scores",
    "testing_volume_forecast",
    "verification_site_sample",
}

# Query the fuzz tables in a time zone with daylight saving time, and with broadcast joins disabled.
FUZZ_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York"
} | NO_BROADCAST_CONF

PACKAGES = ("audits", "jobs", "models", "plans", "reports", "sources", "streaming")


def _discover_queries() -> dict[str, Callable]:
    packages = (importlib.import_module(f"tritally.{name}") for name in PACKAGES)
    module_infos = (
        info
        for package in packages
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = _discover_queries()


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def checks(
    request, spark, sample_data, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected queries on one dataset concurrently, since each spends most of its time waiting."""
    data_dir = sample_data
    if request.param != "sample":
        rows_by_table = generate_fuzz_rows(seed=1) if request.param == "hostile" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        row_count = (
            result_df.toArrow().num_rows
            if name in QUERIES_WITHOUT_SQL
            else assert_matches_sql(result_df, load_sql_spec(name), data_dir)
        )
        assert (row_count == 0) == (request.param == "empty")

    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    query_names = [
        spec.params["name"]
        for spec in callspecs
        if spec and spec.params.get("checks") == request.param
    ]
    with session_settings(
        spark, FUZZ_SESSION_CONF if request.param == "hostile" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_unknown_sql_spec_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_spec("no_such_query")
