"""Test parsing, bucketing and rounding against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterlake.functions import parsing
from rosterlake.functions.measures import age_band, training_bucket
from rosterlake.functions.months import month_index_to_date, to_month_index
from rosterlake.functions.numbers import percentage, round_aggregate, round_half_even
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.support import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that an expression over the column ``v`` maps each key of a dict to its value."""

    def assert_maps(expression, cases: dict, sql_type: str = "STRING") -> None:
        column = F.expr(expression) if isinstance(expression, str) else expression
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"v {sql_type}"
        ).repartition(1)
        assert (
            dict(collect_tuples(input_df.select("v", column.alias("result")))) == cases
        )

    # Samoa skipped 30 December 2011, which exposes any intermediate conversion to timestamp.
    timezone_conf = {"spark.sql.session.timeZone": "Pacific/Apia"}
    with temporary_settings(
        spark, {"spark.sql.ansi.enabled": request.param, **timezone_conf}
    ):
        yield assert_maps


def test_only_exact_null_markers_parse_as_null(check):
    unchanged_cases = {text: text for text in (" NA", "na", "none", " ", "0", "N/A\n")}
    check(
        parsing.text("v"),
        unchanged_cases | dict.fromkeys([*parsing.NULL_MARKERS, None]),
    )


def test_date_parsing_is_day_first_and_strict(check):
    valid = {
        "09/11/2015": date(2015, 11, 9),
        "5/6/2021": date(2021, 6, 5),
        "29/2/2024": date(2024, 2, 29),
        "30/12/2011": date(2011, 12, 30),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        "31/02/2021",
        "29/2/2023",
        "2021-05-20",
        "1/1/21",
        "1/13/2021",
        "0/1/2021",
    ]
    invalid += [" 1/1/2021", "1/1/2021\n", "001/1/2021", "1/1/0000", "１/1/2021"]
    invalid += ["soon", "", None]
    check(parsing.day_first_date("v"), valid | dict.fromkeys(invalid))


def test_year_month_parses_to_first_day_of_month(check):
    valid = dict.fromkeys(["2022-01", "2022-1"], date(2022, 1, 1))
    valid["9999-12"] = date(9999, 12, 1)
    invalid = [
        "2022-13",
        "2022-0",
        "2022",
        "2022-01-01",
        "22-01",
        "2022-01 ",
        "2022-01\n",
        None,
    ]
    check(parsing.month_start("v"), valid | dict.fromkeys(invalid))


def test_flags_are_true_unless_explicitly_false(check):
    false_values = [
        "False",
        "FALSE",
        " false ",
        "f",
        "No",
        "n",
        "0",
        "0.0",
        "-0",
        "+.0",
        "00.",
        "0e5",
    ]
    true_values = ["True", "1", "2", "y", "pending", "NA", "", " ", None]
    true_values += ["0.01", "0x0", "\tno", "no\n", "."]
    check(
        parsing.flag("v"),
        dict.fromkeys(false_values, False) | dict.fromkeys(true_values, True),
    )


def test_decimal_validation_accepts_only_finite_decimal_literals(check):
    valid = {" 3.5 ": 3.5, "-.5": -0.5, "+5.": 5.0, "1E3": 1000.0, "1e-400": 0.0}
    invalid = [
        "3,5",
        "?",
        "inf",
        "NaN",
        "1e400",
        "1d",
        "0x10",
        "1_0",
        "٣",
        "\t1",
        ".",
        "1e",
        " ",
    ]
    expected_validity = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, "9" * 400], False
    )
    check(parsing.is_decimal("v"), expected_validity)
    check(
        parsing.number("v", "DOUBLE"), valid | {"NA": None, "-Infinity": float("-inf")}
    )


def test_integer_parsing_is_exact(check):
    valid = {
        "34": 34,
        " 34.0 ": 34,
        "3.4e1": 34,
        "3400e-2": 34,
        "-0.0": 0,
        "0e99": 0,
        "-7.": -7,
    }
    valid |= {"34." + "0" * 60: 34, "0" * 60 + "34": 34}
    non_integers = [
        "34.5",
        "1e-30",
        "34." + "0" * 30 + "1",
        "0." + "9" * 19,
        "1e-999999999999",
        "x",
    ]
    common_cases = valid | dict.fromkeys([*non_integers, "1e40", None])
    check(
        parsing.parse_integer("v", "INT"),
        common_cases | {"-2147483648": -(2**31), "2147483648": None},
    )
    boundary_cases = {
        f"{2**63 - 1}": 2**63 - 1,
        f"{2**53 + 1}.0": 2**53 + 1,
        f"{2**63}": None,
    }
    check(parsing.parse_integer("v", "BIGINT"), common_cases | boundary_cases)


def test_age_bands_include_lower_bound(check):
    bands = {
        0: "<25",
        24: "<25",
        25: "25-34",
        44: "35-44",
        54: "45-54",
        55: "55+",
        99: "55+",
    }
    check(age_band("v"), bands | dict.fromkeys([-1, 100, None]), "INT")


def test_training_buckets_include_upper_bound(check):
    buckets = {
        5: "0-5h",
        5.5: "6-10h",
        10: "6-10h",
        20: "11-20h",
        40: "21-40h",
        200: "40h+",
    }
    check(
        training_bucket("v"),
        buckets | dict.fromkeys([-1.0, 0.0, 200.5, None]),
        "DOUBLE",
    )


def test_rounding_is_half_even_in_binary(check):
    check(
        round_half_even("v", 2),
        {0.125: 0.12, 1.015: 1.01, 0.545: 0.55, -0.375: -0.38},
        "DOUBLE",
    )


def test_aggregate_rounding_ignores_floating_point_noise(check):
    near_ties = [3.4564999999999997, 3.4565, 3.4565000000000006]
    check(
        round_aggregate("v", 3),
        dict.fromkeys(near_ties, 3.456) | {3.45651: 3.457},
        "DOUBLE",
    )


def test_percentage_with_zero_denominator_is_null(check):
    check(percentage(F.lit(5), "v"), {20: 25.0, 0: None, None: None}, "INT")


def test_month_index_round_trip(check):
    cases = {
        date(2023, 12, 31): date(2023, 12, 1),
        date(2024, 1, 1): date(2024, 1, 1),
        None: None,
    }
    check(month_index_to_date(to_month_index("v")), cases, "DATE")
