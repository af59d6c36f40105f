"""Programme-specific presets: source systems, indicator definitions and the reporting calendar."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

KHIS = "KHIS"
DATIM = "DATIM"
NDW = "NDW"
SOURCES = (KHIS, DATIM, NDW)

# The systems that provide raw facts and lookups, and the systems that are compared against KHIS.
RAW_SOURCES = (KHIS, DATIM)
COMPARED_SOURCES = (DATIM, NDW)

# Indicator names as spelled in the published report.
HTS_TST_POS = "HTS_TST_POS"
TX_CURR = "TX_CURR"
MAT_HAART = "MAT_HAART"
INFANT_PROPHYLAXIS = "Infant Profilaxis"

# Indicator label overrides for the row-level export.
EXPORT_LABELS = {MAT_HAART: "PMTCT_ART(MAT HAART)"}

# Warehouse indicator names: people tested, found positive, started on PrEP, started on treatment, and on treatment.
NDW_HTS_TST = "HTSTST"
POSITIVE = "HTSTSTPOS"
NDW_PREP_NEW = "PrEPNEW"
NDW_TX_NEW = "TXNEW"
NDW_TX_CURR = "TXCURR"
WAREHOUSE_INDICATORS = (NDW_HTS_TST, POSITIVE, NDW_PREP_NEW, NDW_TX_NEW, NDW_TX_CURR)

# Snapshot indicators count people at the end of a period, so they must not be summed across months.
SNAPSHOT_INDICATORS = (TX_CURR,)

# The prefix that DATIM adds to the national site code.
SITE_CODE_PREFIX = "Keipsl"

# The default fiscal year for the master tables, and its mapping from calendar quarter to fiscal quarter.
FISCAL_YEAR = 2024
FISCAL_QUARTERS = {
    "2023Q4": "2024Q1",
    "2024Q1": "2024Q2",
    "2024Q2": "2024Q3",
    "2024Q3": "2024Q4",
}
NO_FISCAL_QUARTER = "N/A"

# The retired KHIS form version and its last reporting month.
RETIRED_DATASET = "Ver.2023"
RETIRED_AFTER = "202402"


@dataclass(frozen=True)
class IndicatorRule:
    """Filter conditions that select which facts of one source system are summed into an indicator.

    A fact must match every condition that is not None. Spaces are always significant; only periods are case-sensitive.
    In a pattern, `%` matches any sequence of characters and `_` matches exactly one; there is no escape character.
    """

    source_system: str
    indicator: str
    form_codes: tuple[str, ...] | None = None
    element_like: str | None = None
    program_area: str | None = None
    program_like: str | None = None
    hiv_status: str | None = None
    periods: tuple[str, ...] | None = None


# The line codes of the KHIS monthly form that are summed into each indicator.
FORM_CODES = {
    HTS_TST_POS: (
        "HV01-17",
        "HV01-18",
        "HV01-19",
        "HV01-20",
        "HV01-21",
        "HV01-22",
        "HV01-23",
        "HV01-24",
        "HV01-25",
    ),
    TX_CURR: (
        "HV03-028",
        "HV03-029",
        "HV03-030",
        "HV03-031",
        "HV03-032",
        "HV03-033",
        "HV03-034",
        "HV03-035",
        "HV03-036",
        "HV03-037",
    ),
    MAT_HAART: ("HV02-16", "HV02-17", "HV02-18", "HV02-19", "HV02-21"),
    INFANT_PROPHYLAXIS: ("HV02-39", "HV02-40", "HV02-41"),
}

# The published report's definitions, for April to June 2024. Three KHIS rules have no period filter, so
# they sum every loaded month; use `restrict_rules_to_quarter` for a like-for-like comparison.
REPORT_MONTHS = ("202404", "202405", "202406")
REPORT_RULES = (
    IndicatorRule(KHIS, HTS_TST_POS, form_codes=FORM_CODES[HTS_TST_POS]),
    IndicatorRule(KHIS, TX_CURR, form_codes=FORM_CODES[TX_CURR], periods=("202406",)),
    IndicatorRule(KHIS, MAT_HAART, form_codes=FORM_CODES[MAT_HAART]),
    IndicatorRule(KHIS, INFANT_PROPHYLAXIS, form_codes=FORM_CODES[INFANT_PROPHYLAXIS]),
    IndicatorRule(
        DATIM,
        HTS_TST_POS,
        program_area="HTS_TST ",
        hiv_status=" Positive",
        periods=("2024Q2",),
    ),
    IndicatorRule(DATIM, TX_CURR, element_like="%Hyvw9VnZ2ch%", periods=("2024Q2",)),
    IndicatorRule(DATIM, MAT_HAART, program_like="%PMTCT_ART%", periods=("2024Q2",)),
    IndicatorRule(NDW, HTS_TST_POS, element_like=POSITIVE, periods=REPORT_MONTHS),
    IndicatorRule(NDW, TX_CURR, element_like=NDW_TX_CURR, periods=("202406",)),
)

ALL_PERIOD_RULES = tuple(replace(rule, periods=None) for rule in REPORT_RULES)


def rules_of(
    rules: Iterable[IndicatorRule], *source_systems: str
) -> tuple[IndicatorRule, ...]:
    """Return the rules for the given source systems."""
    return tuple(rule for rule in rules if rule.source_system in source_systems)


def restrict_rules_to_quarter(
    year: int, quarter: int, rules: Iterable[IndicatorRule] = REPORT_RULES
) -> tuple[IndicatorRule, ...]:
    """Restrict every rule to one calendar quarter: its three months, or its last month for a snapshot indicator."""
    if quarter not in range(1, 5):
        raise ValueError(f"A quarter is 1 to 4, not {quarter}.")
    months = tuple(
        f"{year}{month:02}" for month in range(3 * quarter - 2, 3 * quarter + 1)
    )

    def get_periods(rule: IndicatorRule) -> tuple[str, ...]:
        if rule.source_system == DATIM:
            return (f"{year}Q{quarter}",)
        return months[-1:] if rule.indicator in SNAPSHOT_INDICATORS else months

    return tuple(replace(rule, periods=get_periods(rule)) for rule in rules)


def fiscal_year_quarters(fiscal_year: int) -> dict[str, str]:
    """Build the `FISCAL_QUARTERS` mapping for any fiscal year, which starts in October of the previous year."""
    calendar_quarters = [
        f"{fiscal_year - 1}Q4",
        *(f"{fiscal_year}Q{quarter}" for quarter in (1, 2, 3)),
    ]
    return {
        period: f"{fiscal_year}Q{quarter}"
        for quarter, period in enumerate(calendar_quarters, start=1)
    }
