"""Parse exported strings into typed values.

The functions take and return Spark SQL expression strings instead of Columns. They are applied to
every column of every export, and one ``selectExpr`` plans far faster than hundreds of Column calls.
"""

from string import ascii_lowercase, ascii_uppercase

# Placeholder strings that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)

# The patterns end in \z because $ also matches before a trailing newline.
_DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_MONTH = r"^(?!0000)\d{4}-\d{1,2}\z"
_FALSE_FLAG = r"(?i)^ *(?:false|f|no|n|[+-]?(?:0++\.?0*+|\.0++)(?:e[+-]?\d+)?) *\z"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"
_SHORT_DECIMAL = r"^-?\d{1,30}(?:\.\d++)?\z"
_SHORT_INTEGER = r"^-?\d{1,9}\z"
_ZERO = r"^ *[+-]?[0.]++(?:[eE][+-]?\d+)? *\z"
_TWENTY_SIGNIFICANT_DIGITS = r"^[ +\-0.]*+[1-9](?:\.?\d){18}[.0]*+[1-9]"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text(value: str) -> str:
    """Replace ``NULL_MARKERS`` with null, leaving other strings untrimmed."""
    return f"CASE WHEN {value} NOT IN ({_NULL_MARKERS_SQL}) THEN {value} END"


def lower_case(value: str) -> str:
    """Lowercase with an ASCII fast path, as ``lower`` takes seconds to load its Unicode tables."""
    ascii_lower = f"translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({value}) = octet_length({value}), {ascii_lower}, lower({value}))"


def without_nan(value: str) -> str:
    """Replace NaN with null so that it does not propagate through sums and means."""
    return f"nanvl({value}, NULL)"


def day_first_date(value: str) -> str:
    """Parse a day-first date like ``5/6/2021``. Return null for other formats or invalid dates."""
    iso_date = f"regexp_replace({value}, r'{_DAY_FIRST_DATE}', '$3-$2-$1')"
    return f"CASE WHEN {value} RLIKE r'{_DAY_FIRST_DATE}' THEN try_cast({iso_date} AS DATE) END"


def month_start(value: str) -> str:
    """Parse a string like ``2023-4`` as the first day of that month, or null if invalid."""
    return f"CASE WHEN {value} RLIKE r'{_MONTH}' THEN try_cast({value} AS DATE) END"


def flag(value: str) -> str:
    """Parse a boolean: false/f/no/n and zero are false; anything else, including null, is true."""
    return (
        f"coalesce({value} = 'False' OR {value} RLIKE r'{_FALSE_FLAG}', false) = false"
    )


def is_decimal(value: str) -> str:
    """Check whether a string is a finite decimal number, allowing surrounding spaces."""
    is_finite = f"abs(try_cast({value} AS DOUBLE)) < double('Infinity')"
    return f"({value} RLIKE r'{_SHORT_DECIMAL}' OR {value} RLIKE r'{_DECIMAL}' AND {is_finite})"


def parse_integer(value: str, sql_type: str) -> str:
    """Parse an integer like ``34``, ``34.0`` or ``3.4e1``. Return null for fractions or overflow.

    Parsing uses DECIMAL because DOUBLE loses precision beyond 2**53. No BIGINT has twenty
    significant digits, so such values are rejected first to keep the decimal cast exact.
    """
    decimal_expr = f"try_cast({value} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {value} RLIKE r'{_SHORT_INTEGER}' THEN CAST({value} AS {sql_type})
        WHEN {value} NOT RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {value} RLIKE r'{_ZERO}' THEN CAST(0 AS {sql_type})
        WHEN {value} RLIKE r'{_TWENTY_SIGNIFICANT_DIGITS}' THEN NULL
        WHEN abs(try_cast({value} AS DOUBLE)) NOT BETWEEN 1 AND 1e19 THEN NULL
        WHEN {decimal_expr} = try_cast({decimal_expr} AS DECIMAL(19, 0)) THEN try_cast({decimal_expr} AS {sql_type})
    END"""


def number(value: str, sql_type: str) -> str:
    """Parse a string as DOUBLE, INT or BIGINT, returning null if it is invalid for that type."""
    if sql_type == "DOUBLE":
        return f"try_cast({text(value)} AS DOUBLE)"
    return parse_integer(value, sql_type)
