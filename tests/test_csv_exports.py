"""Tests for reading raw CSV exports. All files, including the malformed ones, are synthetic."""

import csv
import io
from datetime import date

import pytest

from rosterlake.dataset import Dataset
from rosterlake.errors import (
    MalformedExportError,
    MissingColumnsError,
    MissingTableError,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from rosterlake.sources.csv_files import read_csv, read_export, write_csv
from rosterlake.sources.layouts import BUSINESS_OUTCOMES, STORES
from rosterlake.staging.tables import stage_stores
from tests.support import collect_tuples

HEADER = "Store_Id,Store_Name,City,City_Latitude,City_Longitude,Store_Type,Opening_Date"
BOTH_READ_MODES = pytest.mark.parametrize(
    "single_line", [False, True], ids=["whole", "split"]
)
BOTH_LINE_ENDINGS = pytest.mark.parametrize(
    "ending", ["\n", "\r\n"], ids=["LF", "CRLF"]
)
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def export(tmp_path, text: str, name: str = "stores.csv") -> str:
    path = tmp_path / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_resolves_columns_by_name_and_keeps_unknown_columns(spark, tmp_path):
    path = export(
        tmp_path,
        "\ufeffOpening_Date,Floor.Area,CITY,Store_Type,City_Longitude,City_Latitude,Store_Name,"
        "Store_Id,Row_No\r\n"
        '5/6/2021,big,NA,,NaN, 1.5 ,"#1, ""The"" Shop\\",S1,7.0\r\n',
    )
    staged = stage_stores(read_export(spark, path, STORES))
    assert staged.columns == ["row_no", *STORES.columns, "floor.area"]
    name = '#1, "The" Shop\\'
    assert collect_tuples(staged) == [
        (7, "S1", name, None, 1.5, None, None, date(2021, 6, 5), "big")
    ]


def test_missing_file_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_export(spark, str(tmp_path / "absent.csv"), STORES)
    with pytest.raises(MissingColumnsError, match="store_type"):
        read_export(
            spark, export(tmp_path, HEADER.replace("Store_Type", "Kind")), STORES
        )
    with pytest.raises(MissingColumnsError):
        read_export(spark, export(tmp_path, "", "empty.csv"), STORES)


@pytest.mark.parametrize(
    "numbers, column", [("1.5,2", "sales_target"), ("1,?", "sales_actual")]
)
def test_numeric_parse_error_reports_column(spark, tmp_path, numbers, column):
    header = ",".join(BUSINESS_OUTCOMES.columns)
    path = export(tmp_path, f"{header}\nS1,Tills,2024-1,{numbers},,,,\n")
    with pytest.raises(Exception, match=f"business_outcomes.{column} is no"):
        read_export(spark, path, BUSINESS_OUTCOMES).collect()


@BOTH_READ_MODES
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, single_line):
    export(tmp_path, f"{HEADER}\nS1,A,Town,,,,\n", "stores.csv/1.csv")
    swapped_header = HEADER.replace("Store_Name,City,", "City,Store_Name,")
    export(tmp_path, f"{swapped_header}\nS2,Town,B,,,,\n", "stores.csv/2.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(
            spark, str(tmp_path / "stores.csv"), STORES, single_line=single_line
        ).collect()


@BOTH_READ_MODES
def test_assigns_missing_row_numbers_in_file_order(spark, tmp_path, single_line):
    for part_file, names in {
        "part 1é.csv": range(2),
        "part 2.csv": range(2, 500),
    }.items():
        records = "".join(f"S1,{name},,,,,\n" for name in names)
        export(tmp_path, f"{HEADER}\n{records}", f"stores.csv/{part_file}")
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        stores = read_export(
            spark, str(tmp_path / "stores.csv"), STORES, single_line=single_line
        )
        names_by_row_no = dict(collect_tuples(stores, "row_no", "store_name"))
    assert [int(names_by_row_no[row_no]) for row_no in sorted(names_by_row_no)] == list(
        range(500)
    )


@BOTH_LINE_ENDINGS
@pytest.mark.parametrize(
    ("names", "single_line"),
    [
        (["one, line", '#"', " ," * 9], True),
        (["a\nb", " plain ", '"\n\n""\r\n,', "x\n" * 3000, "\n", "a\r\nb"], False),
    ],
)
def test_preserves_values_and_splits_files_in_single_line_mode(
    spark, tmp_path, names, single_line, ending
):
    rows = [(names[n % len(names)], n, names[n // 7 % len(names)]) for n in range(300)]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending)
    other_columns = [
        name for name in STORES.columns if name not in ("store_name", "city")
    ]
    writer.writerows([["Store_Name", "Row_No", *other_columns, "City"], []])
    writer.writerows(
        [name, row_no, *[""] * len(other_columns), city] for name, row_no, city in rows
    )

    path = export(tmp_path, "\ufeff" + buffer.getvalue())
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        stores = read_export(spark, path, STORES, single_line=single_line)
        assert (
            stores.selectExpr("spark_partition_id()").distinct().count() > 1
        ) == single_line
        assert sorted(collect_tuples(stores, "store_name", "row_no", "city")) == sorted(
            rows
        )


@BOTH_READ_MODES
@BOTH_LINE_ENDINGS
def test_special_characters_and_short_records_load_unchanged(
    spark, tmp_path, single_line, ending
):
    lines = [HEADER, 'S1,5" nails,,,,,', 'S2,"\r",,,,,"x"', 'S3,6" nails', ",,,,,,", ""]
    stores = read_export(
        spark, export(tmp_path, ending.join(lines)), STORES, single_line=single_line
    )
    assert collect_tuples(stores, "row_no", "store_name", "opening_date") == [
        (1, '5" nails', None),
        (2, "\r", "x"),
        (3, '6" nails', None),
        (4, None, None),
    ]


@BOTH_READ_MODES
def test_error_reports_each_malformed_file_and_reason(spark, tmp_path, single_line):
    valid_records = 'S0,"a, b",,,,,\n' * 600
    files = {
        "sound": (valid_records, None),
        "first": ('S1,"open,,,,,\nS2,b,,,,,\n', "unclosed_quote"),
        "last": (f'{valid_records}S1,a,,,,,"open', "unclosed_quote"),
        "middle": (
            f'{valid_records}S1,"open,,,,,\n{valid_records}S2,"open,,,,,\n',
            "unclosed_quote",
        ),
        "comma": (f"{valid_records}S1,a,,,,Big,Mall,1/1/2020\n", "too_many_fields"),
        "trailing": ("S1,a,,,,,,", "too_many_fields"),
        "spread": (
            'S1,,,,"a\nb",,,\n',
            "multi_line_value" if single_line else "too_many_fields",
        ),
    }
    for name, (records, _) in files.items():
        export(tmp_path, f"{HEADER}\n{records}", f"stores.csv/{name}")
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        with pytest.raises(MalformedExportError, match="stores.csv/comma") as exc_info:
            read_export(
                spark, str(tmp_path / "stores.csv"), STORES, single_line=single_line
            )
    errors_by_file = {
        file.rpartition("/")[2]: error for file, error in exc_info.value.faults.items()
    }
    assert errors_by_file == {
        name: error for name, (_, error) in files.items() if error
    }


def test_queries_can_read_exports_directly(spark, tmp_path):
    export(tmp_path, f"{HEADER}\nS9,first,,,,,\nS1,second,,,,,\nS9,later,,,,,\n")
    stores = Dataset(spark, str(tmp_path)).store_list
    assert sorted(collect_tuples(stores, "row_no", "store_name")) == [
        (1, "first"),
        (2, "second"),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " a ",
        " ",
        "#a",
        "Ωé𝐄",
        None,
    ]
    rows = [(text, 0.1 + 0.2, date(1200, 1, 2), True, text) for text in texts]
    df = create_local_dataframe(
        spark, rows, "a STRING, b DOUBLE, c DATE, d BOOLEAN, e STRING"
    )
    write_csv(df, str(tmp_path / "out"))
    assert sorted(
        collect_tuples(read_csv(spark, str(tmp_path / "out"), df.schema)), key=repr
    ) == sorted(rows, key=repr)
