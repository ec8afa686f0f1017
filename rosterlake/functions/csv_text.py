"""Parse RFC 4180 CSV from a string column inside the JVM.

Spark's CSV reader expects files with a common header, but uploads arrive as rows, each with its
own header. As in ``parsing``, the functions take and return Spark SQL expression strings. All regex
quantifiers are possessive to avoid backtracking and stack overflows on long or malformed input.
"""

# An optional quoted part, then anything up to a comma or the end of the line.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}(?:\r?\n)*+(?!\z)({_RECORD})"

# Parser states at the end of a line. A stray quote is a closing quote before the end of a field.
OUTSIDE_QUOTES, INSIDE_QUOTES, STRAY_QUOTE = range(3)
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+)'


def quote_states(line: str) -> str:
    """Return a line's state transitions as an array of end states, indexed by start state."""

    def build_end_state_expr(text: str) -> str:
        return rf"""CASE
            WHEN {text} RLIKE r'\A(?:{_COMPLETE_FIELD},)*+{_COMPLETE_FIELD}\r?\z' THEN {OUTSIDE_QUOTES}
            WHEN {text} RLIKE r'\A(?:{_COMPLETE_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z' THEN {INSIDE_QUOTES}
            ELSE {STRAY_QUOTE}
        END"""

    continuation_line = f"""concat('"', {line})"""
    return f"array({build_end_state_expr(line)}, {build_end_state_expr(continuation_line)}, {STRAY_QUOTE})"


def records(text: str) -> str:
    """Split CSV text into records, including the header. Skip the BOM and empty lines."""
    return f"regexp_extract_all({text}, r'{_NEXT_RECORD}', 1)"


def extract_header(text: str) -> str:
    """Return the CSV header, or null if there are no records."""
    return f"nullif(regexp_extract({text}, r'{_NEXT_RECORD}', 1), '')"


def fields(record: str) -> str:
    """Split a record into unquoted fields, preserving whitespace."""
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN contains({record}, '"')
        THEN transform({raw_fields}, field -> if(field LIKE '"%"', {unquoted}, field))
        ELSE split({record}, ',')
    END"""
