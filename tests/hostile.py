"""Generate small fuzz-test tables full of edge cases: nulls, duplicates, invalid values, ties and malformed bodies.

All data is synthetic, including the corrupted JSON. Keys have low cardinality so that they collide often,
and a third of the rows in each fact table share a single hot key.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tritally.schemas import FACILITY_ELEMENT_PERIOD_KEY, FACT_KEY, ELEMENT_PERIOD_KEY

MONTHS = [f"2023{month}" for month in (10, 11, 12)] + [
    f"20240{month}" for month in range(1, 10)
]
QUARTERS = ["2023Q4", "2024Q1", "2024Q2", "2024Q2", "2024Q3", "2024Q4"]
EDGE_CASE_PERIODS = [
    None,
    "",
    "202413",
    "202400",
    "2024Q5",
    "2024q2",
    "2024W14",
    "202406\n",
    "２０２４０６",
    "a/b=c",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " 7 ",
    "3.5",
    "4e1",
    "12 pax",
    "1,200",
    "NaN",
    "１２",
    "-3",
    ".25",
    "7.",
    "\t8\n",
    "+",
    "0",
]
EDGE_CASE_VALUES += ["5\n", "1e", "12345678901", "\x017"]
CODES = ["10001", "10002", "10003", "10004", "10005"]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "00000",
    "007",
    " 10001 ",
    "10002\t",
    "KEIPSL10003",
    'a,"b"\nc',
    "\\N",
    "#1",
    "é",
]
UNITS = [f"unit{i}" for i in range(5)]

ELEMENTS = [
    ("pos1", "KHIS", "Reactive (band A) HV01-17"),
    ("pos2", "KHIS", "Reactive, band B hv01-25"),
    ("cur", "KHIS", "On therapy HV03-028"),
    ("mat", "KHIS", "HV02-21"),
    ("gap", "KHIS", "Mothers HV02-20"),
    ("inf", "KHIS", "Newborns HV02-39 "),
    ("blank", "KHIS", None),
    ("pos1", "DATIM", "HTS_TST (N, DSD, Index/Age/Sex): Who RECEIVED results"),
    ("hts2", "DATIM", "hts_tst (N, TA,  Van /Age): received results: received results"),
    ("hts3", "DATIM", "HTSXTST (N, DSD, Ferry/Age): received results"),
    ("Hyvw9VnZ2ch", "DATIM", "TX_CURR (N, DSD, Age/Sex): On therapy"),
    ("xhyvw9vnz2chx", "DATIM", "OLD PMTCT-ART (N, TA): Mothers (summed)"),
    ("labN", "DATIM", "LAB (N, DSD): Low"),
    ("labD", "DATIM", " LAB  (D, DSD): Read"),
    ("slash", "DATIM", "A\\B"),
    ("pos1", "OTHER", "HV01-17"),
    ("TXCURR", "NDW", "HTS_TST (N, DSD)"),
]
COMBOS = [
    ("c1", "DATIM", "15-24, Female, Positive"),
    ("c2", "DATIM", " 25+ , Male, New, POSITIVE"),
    ("c3", "DATIM", "15-24,Female,Negative "),
    ("c4", "DATIM", "25+, Male"),
    ("c5", "DATIM", ""),
    ("c6", "DATIM", None),
    ("c1", "KHIS", "default"),
]
RULES = [
    (
        1,
        "KHIS",
        "CODES",
        ["hv01-17", None, "HV01-17", "HV01-25"],
        None,
        None,
        None,
        None,
    ),
    (2, "KHIS", "CODES", None, "POS_", None, None, ["202406", "202406", None]),
    (3, "KHIS", "EMPTY", [], None, None, None, None),
    (4, "DATIM", "EVERYTHING", None, None, None, None, None),
    (5, "DATIM", "POSITIVE", ["n"], None, "HTS_TST ", " positive", ["2024q2"]),
    (6, "DATIM", "BACKSLASH", None, None, "a\\_", None, None),
    (7, "NDW", "TREATMENT", None, "tx%", None, None, None),
    (8, "NDW", "NO_LABELS", None, None, "%", None, None),
    (9, "OTHER", "ELSEWHERE", None, None, None, None, None),
]
CATALOG = [
    (3, "pos1", "Reactive", "HV01-17", "Testing", "Ver.2024"),
    (5, None, "Heading", None, "Testing", None),
    (6, "pos2", "Reactive B", "", "Testing", "Ver.2023"),
    (8, "cur", "n" * 256, "HV03-028", "testing", "Ver.2024"),
    (9, "pos1", "Listed again", "HV01-17", "all", "Ver.2023"),
    (11, "mat", None, "c" * 50, None, ""),
    (12, "gap", "Gap", "HV02-20", "", "ver.2023"),
    (20, "inf", "Newborns", "HV02-39", "Testing", "Ver.2024"),
]


class _FuzzRandom(random.Random):
    def usually(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-50, 20 * count), count)

    def moment(self) -> datetime:
        # Many timestamps fall around New York's spring-forward DST gap.
        start = self.choice([datetime(2024, 3, 10), datetime(2024, 7, 20)])
        return start + timedelta(minutes=30 * self.randrange(10))

    def count(self) -> int | None:
        return self.usually(list(range(12)), [None, -4, 2**31 - 1], 0.06)

    def without_some_keys(self, entry: dict) -> dict:
        return {key: value for key, value in entry.items() if self.random() > 0.04}


def _with_hot_key(
    rows: list[dict], key: tuple[str, ...], **overrides: str
) -> list[dict]:
    hot_key = {name: rows[0][name] for name in key} | overrides
    return [row | hot_key if i % 3 == 0 else row for i, row in enumerate(rows)]


def _random_raw_fact(rng: _FuzzRandom, system: str) -> dict:
    elements = [
        element for element, source_system, _ in ELEMENTS if source_system == system
    ]
    combos = [
        combo for combo, source_system, _ in COMBOS if source_system == system
    ] or ["c1"]
    return {
        "source_system": system,
        "data_element": rng.usually(elements, [None, "", "POS1", "ahyvw9vnz2ch"], 0.06),
        "org_unit": rng.usually(
            UNITS,
            [None, "", "nowhere", *(f"odd{n}" for n in range(len(EDGE_CASE_CODES)))],
            0.2,
        ),
        "period_code": rng.usually(
            QUARTERS if system == "DATIM" else MONTHS,
            EDGE_CASE_PERIODS + ["202406", "2024Q2"],
        ),
        "category_combo": rng.usually(combos, [None, "", "c2"], 0.06),
        "attribute_combo": rng.usually(["team"], [None, "", "other"], 0.06),
        "value_text": rng.usually(
            [str(number) for number in range(12)], EDGE_CASE_VALUES
        ),
        "stored_by": rng.choice(["clerk", "import", "", None]),
        "created": rng.usually([rng.moment()], [None]),
        "last_updated": rng.usually([rng.moment()], [None]),
        "followup": rng.choice([True, False, None]),
        "comment_text": rng.choice([None, "", ' said "so",\r\nthen \\ left ']),
    }


def _make_copied_reports() -> list[dict]:
    """Build streaks of identical reports covering a year boundary, a duplicate row, an added entry and a missing month."""
    entries = [
        ("pos1", "c1", "1"),
        ("pos2", None, "2"),
        (None, "c1", None),
        ("cur", "c1", "4"),
        ("mat", "", "5"),
    ]
    extended_entries = [*entries, ("gap", "c1", "6")]
    reports = {
        "202311": entries,
        "202312": entries + entries[:1],
        "202401": entries,
        "202402": extended_entries,
    }
    reports |= {
        "202403": entries,
        "202405": entries,
        "202406": entries,
        "202407": entries[1:],
        "202408": entries[1:],
    }
    columns = ("data_element", "category_combo", "value_text")
    reporter = {
        "source_system": "KHIS",
        "org_unit": "copier",
        "attribute_combo": "team",
    }
    return [
        reporter | {"period_code": month} | dict(zip(columns, row))
        for month in reports
        for row in reports[month]
    ]


def _random_value_set(rng: _FuzzRandom, system: str) -> dict:
    def random_entry() -> dict | None:
        fact = _random_raw_fact(rng, system)
        edge_case_times = [
            "",
            "soon",
            "2024-02-30T09:00:00",
            "2024-03-10 02:30:00",
            "2024-03-10T02:30",
            None,
        ]
        suffixes = ["", ".5", ".123+0300", ".123456-05:00", "Z"]
        created, updated = (
            rng.usually(
                [rng.moment().isoformat() + rng.choice(suffixes)], edge_case_times
            )
            for _ in "cu"
        )
        keys = (
            "dataElement",
            "orgUnit",
            "period",
            "categoryOptionCombo",
            "attributeOptionCombo",
        )
        payload = dict(zip(keys, (fact[name] for name in FACT_KEY[1:])))
        payload |= {
            "value": fact["value_text"],
            "storedBy": fact["stored_by"],
            "comment": fact["comment_text"],
        }
        payload |= {
            "created": created,
            "lastUpdated": updated,
            "followup": fact["followup"],
            "extra": {"a": [1]},
        }
        return rng.usually([rng.without_some_keys(payload)], [None, {}, 5], 0.02)

    return {"dataValues": [random_entry() for _ in range(rng.randrange(40))]}


def _metadata(rng: _FuzzRandom, kind: str) -> dict:
    records = {"dataElements": ELEMENTS, "categoryOptionCombos": COMBOS}.get(
        kind, [(u, "", u) for u in UNITS]
    )
    entries = [
        {
            "id": rng.usually([record_id], [None, "", "new", "i" * 256]),
            "name": rng.usually(
                [name], [None, "", "Renamed HV01-18", "😀" * 255, "n" * 256]
            ),
            "shortName": rng.usually([None, "short"], ["s" * 256], 0.04),
            "code": rng.usually(CODES, [*EDGE_CASE_CODES, "c" * 256]),
        }
        for record_id, _, name in records + records[:2]
    ]
    return {
        kind: [rng.without_some_keys(entry) for entry in entries],
        "programs": [{"id": "x", "name": "y"}],
    }


def _random_analytics_rows(rng: _FuzzRandom, subject: str) -> dict:
    def random_row() -> list | None:
        location = [
            "Land",
            "North County",
            "Hill Sub County",
            "North Warden Ward",
            "Clinic",
            rng.choice(UNITS),
        ]
        location = [
            rng.usually([cell], [None, "", "w" * 101], 0.02)
            for cell in [*location, "", rng.choice(CODES), ""]
        ]
        edge_case_counts = [
            None,
            "79.0",
            " 8 ",
            "\t8",
            "+3",
            "-2147483648",
            "2147483648",
            " ",
            "8\n",
        ]
        cells = location + [
            rng.usually(["", "0", "4", "17"], edge_case_counts)
            for _ in subject.split(";")
        ]
        return rng.usually([cells], [cells[:-1], [*cells, "1"], cells[:3], [], None])

    return {"rows": [random_row() for _ in range(rng.randrange(6))]}


def _random_extract(rng: _FuzzRandom, period: str | None) -> dict:
    def random_entry() -> dict:
        return {
            "FacilityCode": rng.usually(
                CODES, [10001, None, "\u00a010002\r\n", " \t", True, ["10003"]], 0.3
            ),
            "FacilityName": rng.choice(["Clinic", "\u2003A  clinic\u3000", None, 1.5]),
            "County": rng.choice(["North", " north", {"name": "North"}]),
            "period": rng.usually([period], ["", None, "2024", "20240", "2024061"]),
            "indicator_value": rng.usually(
                [rng.count()], ["12", "-3", "n/a", "", 2**31, 7.5, True, "7.0"], 0.3
            ),
        }

    return {
        "extract": [
            rng.without_some_keys(random_entry())
            for _ in range(rng.choice([0, 2, 3, 3, 3, 4]))
        ]
    }


def _random_responses(rng: _FuzzRandom) -> list[dict]:
    requests = [
        ("data_values", system, "set") for system in ["KHIS", "DATIM"] * 10 + ["OTHER"]
    ]
    kinds = (
        "dataElements",
        "categoryOptionCombos",
        "organisationUnits",
        "organisationUnits",
        "programs",
    )
    requests += [
        ("metadata", system, kind)
        for system in ("KHIS", "DATIM", "OTHER")
        for kind in kinds
    ]
    requests += [
        ("analytics", "KHIS", s)
        for s in ["pos1;pos2;cur", "mat", "pos1;pos1", "gap;unlisted;", "inf"] * 9
    ]
    requests += [
        ("extract", "NDW", name)
        for name in ["TXCURR", "HTSTSTPOS", "TXNEW", "txcurr"] * 12
    ]
    responses = []
    for request_id, (feed, system, subject) in enumerate(requests):
        month = rng.choice(["202312", "202402", "202403", "202405", "202406", "202406"])
        page_numbers = (
            rng.choice([[1], [1, 2], [1, 2, 3], [1, 3], [2], [0, 1]])
            if feed == "extract"
            else [1]
        )
        for page_no in page_numbers * rng.choice([1, 1, 2, 3, 8]):
            period = rng.usually([month], [None, "202413", "2024061", "2024"], 0.08)
            body_factories = {
                "data_values": lambda: _random_value_set(rng, system),
                "metadata": lambda: _metadata(rng, subject),
                "analytics": lambda: _random_analytics_rows(rng, subject),
                "extract": lambda: _random_extract(rng, period),
            }
            body = json.dumps(body_factories[feed](), ensure_ascii=rng.random() < 0.5)
            edge_case_bodies = [
                None,
                "",
                "{}",
                body[:-1],
                body + "}",
                f" {body}\n",
                f"[{body}]",
                "null",
                "<html>",
            ]
            responses.append(
                {
                    "request_id": request_id,
                    "page_no": page_no,
                    "feed": feed,
                    "source_system": system,
                }
                | {
                    "subject": subject,
                    "period_code": period,
                    "page_size": rng.usually([3], [None, 0]),
                }
                | {
                    "start_date": rng.usually([date(2024, 1, 1)], [None], 0.05),
                    "end_date": date(2024, 6, 30),
                }
                | {"fetched_at": rng.moment(), "elapsed_ms": rng.count()}
                | {"http_status": rng.usually([200], [None, 401, 429, 503, 204], 0.25)}
                | {"body": rng.usually([body], edge_case_bodies, 0.2)}
            )
    return [
        row | {"response_id": response_id}
        for row, response_id in zip(responses, rng.ids(len(responses)))
    ]


def _random_run(rng: _FuzzRandom, run_id: int) -> dict:
    dates = [
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 3, 10),
        date(2024, 3, 29),
        date(2024, 3, 30),
    ]
    return {
        "run_id": run_id,
        "submitted_on": rng.choice(dates),
        "start_date": rng.usually(
            dates, [None, date(2019, 7, 31), date(2023, 3, 29), date(2023, 12, 30)], 0.4
        ),
        "end_date": rng.usually(dates, [None, date(2025, 4, 28)], 0.3),
        "last_n_months": rng.usually([None], [0, 1, 3, 14, -1, -2], 0.4),
        "program_area": rng.choice(["all", "all", "Testing", "testing", "", "ALL"]),
        "dataset": rng.choice([None, None, "", "Ver.2023", "Ver.2024"]),
        "row_limit": rng.choice([None, None, 0, 2, 6, -1]),
        "resume_flag": rng.random() < 0.5,
        "update_flag": rng.random() < 0.5,
    }


def generate_fuzz_rows(seed: int) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = _FuzzRandom(seed)
    facts = [
        _random_raw_fact(rng, rng.usually(["KHIS", "DATIM"], ["OTHER"], 0.02))
        for _ in range(2400)
    ]
    facts = (
        _with_hot_key(facts, FACT_KEY, attribute_combo="hub") + _make_copied_reports()
    )
    indicators = ["TXCURR", "TXCURR", "HTSTSTPOS", "HTSTST", "TXNEW"]
    ndw_facts = [
        {
            "ndw_id": ndw_id,
            "site_code": rng.usually(CODES, EDGE_CASE_CODES),
            "reported": rng.count(),
        }
        | {"facility_name": rng.choice(["Clinic", "", " clinic é", None])}
        | {"county_name": rng.choice(["North", " NORTH ", "Sud-é", " ", None])}
        | {"period_code": rng.usually(MONTHS, [*EDGE_CASE_PERIODS, "2024Q2"])}
        | {
            "indicator_name": rng.usually(
                indicators, [None, "txcurr", "TXCURR ", "HtsTstPos"]
            )
        }
        for ndw_id in rng.ids(700)
    ]
    analytics_facts = [
        {
            "fact_id": fact_id,
            "org_unit": rng.choice([*UNITS, "loner", ""]),
            "facility_name": "Clinic",
        }
        | {
            name: rng.choice(["A", "B", "", "Unknown"])
            for name in ("county_name", "sub_county_name", "ward_name")
        }
        | {
            "site_code": rng.usually(
                ["", "0"], [" 10001", "10002", "20000", "s" * 51], 0.05
            )
        }
        | {
            "data_element": rng.choice(["pos1", "pos2", "cur", "other"]),
            "reported": rng.count(),
        }
        | {"period_code": rng.choice(["202401", "202402", "202406", ""])}
        | {"start_date": date(2024, 1, 1), "end_date": date(2024, 6, 30)}
        | {"updated_at": rng.usually([rng.moment()], [None], 0.4)}
        for fact_id in rng.ids(250)
    ]
    ledger = [
        {
            "attempt_id": attempt_id,
            "data_element": rng.choice(["pos1", "pos2", "mat", "inf", None]),
        }
        | {
            "period_code": rng.usually(
                ["202401", "202402", "202403", "202406"], [None, "2024-06"]
            )
        }
        | {
            "load_status": rng.usually(
                ["completed", "failed", "failed"], [None, "Completed", ""], 0.2
            )
        }
        | {"updated_at": rng.usually([rng.moment()], [None])}
        for attempt_id in rng.ids(150)
    ]
    names = [
        "Hill Clinic",
        "HILL-CLINIC",
        "Hil Clinik",
        "Lake Clinic",
        "ab",
        "b",
        "é",
        None,
    ]
    unit_codes = [
        *zip(UNITS, CODES),
        *((f"odd{i}", code) for i, code in enumerate(EDGE_CASE_CODES)),
    ]
    org_units = [
        (
            unit,
            system,
            rng.choice(names),
            rng.choice([None, "short"]),
            code and prefix + code,
        )
        for system, prefix in (
            ("KHIS", ""),
            ("DATIM", "Keipsl "),
            ("OTHER", "KeipslKeipsl"),
        )
        for unit, code in unit_codes
        if system == "KHIS"
        or unit in UNITS
        or (system == "DATIM" and rng.random() < 0.8)
    ]
    return {
        "data_values": [
            row | {"data_id": data_id}
            for row, data_id in zip(facts, rng.ids(len(facts)))
        ],
        "data_elements": ELEMENTS,
        "category_combos": COMBOS,
        "org_units": org_units,
        "ndw_facts": _with_hot_key(
            ndw_facts, ("site_code", "period_code", "indicator_name")
        ),
        "analytics_facts": _with_hot_key(analytics_facts, FACILITY_ELEMENT_PERIOD_KEY),
        "element_catalog": CATALOG,
        "load_ledger": _with_hot_key(
            ledger, ELEMENT_PERIOD_KEY, data_element="pos1", period_code="202403"
        ),
        "load_runs": [_random_run(rng, run_id) for run_id in rng.ids(120)],
        "indicator_rules": RULES,
        "api_responses": _random_responses(rng),
    }
