"""Synthetic test tables with low-cardinality values to force duplicates, ties and key collisions."""

import random
from datetime import date, datetime, timedelta

from rosterlake.sources.layouts import EXPORTS, Kind

_EMPLOYEE_IDS = [f"E{number:02d}" for number in range(60)] + [
    "e01",
    "E01 ",
    "É01",
    "𝐄01",
    "Ｅ01",
]
_STORE_IDS = [f"S{number}" for number in range(12)] + ["s1"]
_MONTHS = [
    f"{year}-{month}"
    for year in (2022, 2023, 2024)
    for month in (1, 2, 3, 4, "04", 11, 12)
]
_DAYS = [
    f"{day}/{year}" for year in range(2020, 2026) for day in ("1/1", "15/03", "31/12")
]
_DAYS_FROM_EXPORT = [-700, -32, -31, -1, 0, 5]
_KPIS = ["Speed", "speed", "Care"]

_VALUES = {
    "employee_id": _EMPLOYEE_IDS + ["E00"] * 8,
    "manager_id": _EMPLOYEE_IDS[:25] + ["E99"],
    "store_id": _STORE_IDS,
    "full_name": ['Ana "A" Test', "Test, Bo", " Cy\nTest ", "Δι \\", "#Ed"],
    "department": ["Tills", "Floor", "tills"],
    "job_role": ["Clerk", "Lead", "Chef"],
    "job_level": ["Junior", "Senior"],
    "kpi_1_name": _KPIS,
    "kpi_2_name": _KPIS,
    "kpi_3_name": _KPIS,
    "age": [-1, 0, 24, 25, 34, 35, 54, 55, 99, 100],
    "exit_date": _DAYS + [None] * 25 + ["31/02/2023"],
    "base_salary_annual": [
        -1.0,
        0.0,
        20000.0,
        20000.01,
        20000.02,
        31000.5,
        45000.0,
        2e6,
    ],
    "training_hours": [-2.0, 0.0, 5.0, 5.5, 10.0, 20.0, 40.0, 200.0, 200.5],
    "overtime_hours": [0.0, 19.5, 20.0, 25.0, 30.0, 31.0],
    "sales_target": [0, 100, 100, 300],
    "sales_actual": [
        -50.0,
        0.0,
        99.99,
        100.0,
        100.1,
        101.5,
        300.2,
        3000.0,
        float("nan"),
    ],
    "city_latitude": [10.0, 10.0, 10.3, 10.6, 999.0],
    "city_longitude": [179.9, -179.9],
}
_VALUES_BY_KIND = {
    Kind.TEXT: ["one", "two", " one"],
    Kind.DATE: _DAYS + ["2021-05-20", "1/1/21"],
    Kind.MONTH: _MONTHS + ["2023-13"],
    Kind.FLAG: ["False"] * 6 + [" no", "0.0", "N", "True", "1", "pending"],
    Kind.DOUBLE: [0.1, 0.7, 1.5, 3.3, 4.0, 99.0, float("nan")],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the five exports and the two change feeds."""
    rng = random.Random(seed)

    def random_value(name: str, kind: Kind):
        if rng.random() < 0.06:
            return None if kind.is_number else rng.choice([None, "", "N/A"])
        return rng.choice(_VALUES.get(name) or _VALUES_BY_KIND[kind])

    def make_export_row(table: str) -> dict:
        return {
            name: random_value(name, kind)
            for name, kind in EXPORTS[table].columns.items()
        }

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def random_timestamp() -> datetime:
        return datetime(2024, 12, 1, 23, 30) + timedelta(
            days=rng.choice([0, 30, 31, 62])
        )

    def make_change(change_id: int) -> dict:
        employee_index = rng.randrange(len(_EMPLOYEE_IDS))
        change_types = [
            "hire",
            "promotion",
            "transfer",
            "details",
            "exit",
            "Exit",
        ] * 12 + ["erase"]
        return {
            "change_id": change_id,
            "recorded_at": random_timestamp(),
            "employee_id": _EMPLOYEE_IDS[employee_index],
            "change_type": rng.choice(change_types),
            "effective_date": date(2025, 1, 1)
            + timedelta(rng.choice(_DAYS_FROM_EXPORT)),
            "department": rng.choice(["Tills"] * 6 + ["N/A", None]),
            "job_role": rng.choice(["Clerk"] * 3 + ["Lead", "Lead", "Chef", None]),
            "base_salary_annual": rng.choice([20000.1] * 5 + [30000.7, 0.0, None]),
            "store_id": rng.choice(
                [f"S{employee_index // 2}"] * 8 + [f"S{employee_index // 2 + 1}", None]
            ),
        }

    def make_correction(correction_id: int) -> dict:
        withdrawn = rng.random() < 0.3
        metadata = {
            "correction_id": correction_id,
            "received_at": random_timestamp(),
            "withdrawn": withdrawn,
        }
        return metadata | make_export_row("monthly_performance")

    row_counts = {
        "employees": 90,
        "stores": 20,
        "monthly_performance": 1500,
        "role_kpis": 900,
        "business_outcomes": 600,
    }
    tables = {
        name: [make_export_row(name) for _ in range(row_count)]
        for name, row_count in row_counts.items()
    }
    tables["employee_changes"] = [make_change(change_id) for change_id in range(400)]
    tables["performance_corrections"] = [
        make_correction(correction_id) for correction_id in range(600)
    ]
    return {name: add_duplicates_and_shuffle(rows) for name, rows in tables.items()}
