"""Plain-Python reference implementation of upload validation, with a synthetic upload generator."""

import csv
import io
import math
import random
import re
from datetime import datetime
from fractions import Fraction

import pyarrow.parquet as pq

from rosterlake.functions.parsing import NULL_MARKERS
from rosterlake.sources.layouts import EXPORTS, Kind
from tests.support import (
    make_arrow_table,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

_INTEGER_BITS = {Kind.INT: 31, Kind.BIGINT: 63}


def validate_uploads(
    uploads: list[dict],
) -> tuple[list[tuple], list[tuple], dict[str, list[tuple]]]:
    """Return per-file validation results, rejected records, and accepted raw rows by layout."""
    file_results = []
    rejected = []
    accepted = {name: [] for name in EXPORTS}
    for file_id, upload in {upload["file_id"]: upload for upload in uploads}.items():
        buffer = io.StringIO(upload["csv_text"].removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        header, layout = [name.lower() for name in header], upload["layout"]
        if layout not in EXPORTS:
            file_results.append(
                (file_id, layout, "unknown_layout", None, None, len(records))
            )
            continue

        columns = EXPORTS[layout].columns
        missing = sorted(columns.keys() - header)
        extra = sorted(header - columns.keys())
        status = "empty" if not header else "missing_columns" if missing else "ok"
        file_results.append(
            (file_id, layout, status, ",".join(missing), ",".join(extra), len(records))
        )
        for record_no, record in enumerate(records if status == "ok" else [], 1):
            padded = record + [""] * len(header)
            cells = {name: padded[header.index(name)] for name in columns}
            errors = (
                [("too_many_fields", None, None)] if len(record) > len(header) else []
            )
            for name, kind in columns.items():
                if reason := _get_cell_error(cells[name], kind):
                    errors.append((reason, name, cells[name]))
            if errors:
                rejected.append((file_id, record_no, layout, *errors[0]))
            else:
                row = {
                    name: _value(cells[name], kind) for name, kind in columns.items()
                }
                accepted[layout].append((file_id, record_no, row))
    return file_results, rejected, accepted


def stage_uploads(uploads: list[dict], layout: str, work_dir) -> list[tuple]:
    """Stage a layout's accepted records with the reference SQL, with file_id and record_no first."""
    records = validate_uploads(uploads)[2][layout]
    table = make_arrow_table(layout, [row for *_, row in records]).select(
        list(EXPORTS[layout].columns)
    )
    for position, name in enumerate(["file_id", "record_no"]):
        table = table.add_column(
            position, name, [[record[position] for record in records]]
        )
    data_dir = write_tables(work_dir)
    pq.write_table(table, work_dir / f"{layout}.parquet")
    return collect_tuples(run_reference_sql(data_dir, f"stage_{layout}"))


def generate_messy_uploads(seed: int) -> list[dict]:
    """Generate synthetic uploads with varied headers, quoting, line endings and invalid numbers."""
    rng = random.Random(seed)
    numeric_values = ["1", "34.0", " 2 ", "-3e1", "", "NA", "NaN"] * 12 + [
        "2.5",
        "3,5",
        "?",
        " ",
        "1e10",
    ]
    text_values = ["E1", "2024-1", "5/6/2021", "no", "", "null"]
    text_values += ['a "b", c', "x\ny", "x\r\n\r\ny", "Ω\\", " "]
    uploads = []
    for file_id in range(120):
        layout = rng.choice([*EXPORTS, "employees", "monthly_performance"])
        columns = EXPORTS[layout].columns
        header = rng.sample(list(columns), len(columns) - (rng.random() < 0.1))
        extra_columns = ["Ärger", "b,a", " store_id", "", header[0]]
        header += rng.sample(extra_columns, rng.choice([0, 0, 2]))
        records = [[rng.choice([str.title, str.upper])(name) for name in header]]
        for _ in range(rng.randrange(8)):
            kinds = [columns.get(name, Kind.TEXT) for name in [*header, "surplus"]]
            fields = [
                rng.choice(numeric_values if kind.is_number else text_values)
                for kind in kinds
            ]
            records.append(fields[: rng.choice([-1] * 8 + [0, 1, 3, None])])

        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        csv_text = buffer.getvalue()
        body = rng.choice(
            [csv_text] * 8 + [csv_text.removesuffix(line_ending)] * 4 + [""]
        )
        uploads.append(
            {
                "file_id": file_id,
                "received_at": datetime(2025, 1, 1),
                "layout": rng.choice([layout] * 15 + [layout.title()]),
                "file_name": "site/upload.csv",
                "csv_text": rng.choice(["", "\ufeff"])
                + rng.choice(["", "", line_ending])
                + body,
            }
        )
    return uploads + rng.sample(uploads, 30)


def _get_cell_error(cell: str, kind: Kind) -> str | None:
    if not kind.is_number or cell in NULL_MARKERS:
        return None
    number = cell.strip(" ")
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number
    )
    if not is_decimal or math.isinf(float(number)):
        return "not_a_number"
    if kind in _INTEGER_BITS:
        limit = 2 ** _INTEGER_BITS[kind]
        if not (Fraction(number).is_integer() and -limit <= Fraction(number) < limit):
            return "not_an_integer"
    return None


def _value(cell: str, kind: Kind):
    if not kind.is_number:
        return cell
    if cell in NULL_MARKERS:
        return None
    return float(cell) if kind is Kind.DOUBLE else int(Fraction(cell))
