"""CSV readers and writers for the RFC 4180 dialect used by spreadsheets and BI tools.

Spark's reader does all the parsing, regardless of file size. It silently ignores unclosed
quotes and extra fields, so exports are checked for those first.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.errors import MalformedExportError, MissingTableError
from rosterlake.functions import csv_text, parsing
from rosterlake.functions.csv_text import INSIDE_QUOTES, OUTSIDE_QUOTES, STRAY_QUOTE
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.layouts import ROW_NUMBER, Kind, Layout

# By default Spark escapes quotes with a backslash and trims values on write. With any other
# line separator, it would also rewrite line breaks inside quoted values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of rows per output file.
ROWS_PER_FILE = 200_000

# A generated row_no is the file index times this value, plus the row's position in the file.
_POSITIONS_PER_FILE = 1 << 44

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
# A block has fewer rows than bytes.
_ROW_POSITION_EXPR = (
    f"input_file_block_start() + monotonically_increasing_id() % {1 << 33} + 1"
)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with CSV files of up to ``ROWS_PER_FILE`` rows.

    Each file has a header and uses ISO dates.
    """
    writer = df.write.mode("overwrite").options(
        maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.options(multiLine=True, **_CSV_OPTIONS).schema(schema).csv(path)


def read_export(
    spark: SparkSession, path: str, layout: Layout, *, single_line: bool = False
) -> DataFrame:
    """Read a raw export: one CSV file, or a folder of files that share a header and line ending.

    Columns are matched by name, ignoring case and order, and returned with lowercase names: the
    layout's columns first, then any others as strings. Numeric columns are cast, and short records
    are padded with nulls. An unparseable number or a header mismatch between files fails the job
    instead of silently losing values. If ``row_no`` is required but absent, it is generated in
    file name and position order, and is not consecutive.

    Each file is read by one task. Set ``single_line`` when no value contains a line break, so
    that Spark can split large files.

    Raises:
        MissingTableError: ``path`` does not exist.
        MissingColumnsError: The header is missing a column required by the layout.
        MalformedExportError: A file has an ``unclosed_quote``, a record with ``too_many_fields``
            or, when ``single_line`` is set, a ``multi_line_value``.
    """
    if not Folder(spark, path).exists():
        raise MissingTableError(f"The {layout.name} export is missing: {path}")
    header = _csv_reader(spark).csv(path).schema
    if errors := _find_malformed_files(spark, path, header, single_line):
        raise MalformedExportError(errors)
    column_names = [name.lower().removesuffix("\r") for name in header.names]
    layout.require_columns(column_names, path)

    df = (
        _csv_reader(spark)
        .csv(path, header, multiLine=not single_line)
        .toDF(*column_names)
    )
    if _read_lines(spark, path).first()[0].endswith("\r"):
        df = _strip_carriage_returns(df)
    if layout.numbered and ROW_NUMBER not in column_names:
        df = _with_row_number(df)
    declared_columns = layout.stored_columns
    return df.selectExpr(
        *(
            f"{_cast_expr(name, kind, layout)} AS {name}"
            for name, kind in declared_columns.items()
        ),
        *(
            parsing.quote_identifier(name)
            for name in column_names
            if name not in declared_columns
        ),
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(multiLine=True, enforceSchema=False, **_CSV_OPTIONS)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _find_malformed_files(
    spark: SparkSession, path: str, header: StructType, single_line: bool
) -> dict[str, str]:
    """Map each malformed file to its error, checking only lines with quotes or extra commas."""
    has_extra_commas = (
        f"octet_length(value) - octet_length(replace(value, ',')) >= {len(header)}"
    )
    states_expr = f"array({OUTSIDE_QUOTES}, {INSIDE_QUOTES}, {STRAY_QUOTE})"
    fold_template = "aggregate(steps.step, {}, (state, step) -> step[state])"
    transitions_df = (
        _read_lines(spark, path)
        .filter(f"""contains(value, '"') OR {has_extra_commas}""")
        .selectExpr(
            "input_file_name() AS file",
            "input_file_block_start() AS block",
            "monotonically_increasing_id() AS place",
            f"{csv_text.quote_states('value')} AS step",
            f"{has_extra_commas} AS long",
        )
        .withColumn("spans", F.col("step")[OUTSIDE_QUOTES] == INSIDE_QUOTES)
    )
    # Compose the per-line quote state transitions, first by block and then by file.
    for group_keys in (["file", "block"], ["file"]):
        transitions_df = (
            transitions_df.groupBy(*group_keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "step"))).alias("steps"),
                *(F.bool_or(name).alias(name) for name in ("long", "spans")),
            )
            .withColumn(
                "step",
                F.expr(
                    f"transform({states_expr}, first -> {fold_template.format('first')})"
                ),
            )
            .withColumnRenamed("block", "place")
        )

    errors, needs_field_count = {}, False
    for file, transition, has_wide_line, is_multiline in transitions_df.select(
        "file", "step", "long", "spans"
    ).collect():
        if transition[OUTSIDE_QUOTES] != OUTSIDE_QUOTES:
            errors[file] = "unclosed_quote"
        elif is_multiline and single_line:
            errors[file] = "multi_line_value"
        else:
            needs_field_count |= has_wide_line or is_multiline
    extra_field_files = (
        _find_files_with_extra_fields(spark, path, header) if needs_field_count else []
    )
    return dict.fromkeys(extra_field_files, "too_many_fields") | errors


def _find_files_with_extra_fields(
    spark: SparkSession, path: str, header: StructType
) -> list[str]:
    schema = StructType(header.fields[:]).add("_misfit", "string")
    df = _csv_reader(spark).csv(path, schema, columnNameOfCorruptRecord="_misfit")
    extra_fields_df = df.filter(f"size({csv_text.fields('_misfit')}) > {len(header)}")
    # Spark disallows queries on only the corrupt record column, so also count a data column.
    grouped_by_file = extra_fields_df.withColumn("_file", F.input_file_name()).groupBy(
        "_file"
    )
    return [
        row[0]
        for row in grouped_by_file.agg(
            F.count(parsing.quote_identifier(header.names[0]))
        ).collect()
    ]


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Drop empty CRLF lines and strip the trailing CR from each record's last field."""
    columns = [parsing.quote_identifier(name) for name in df.columns]
    is_last_exprs = [
        f"coalesce({', '.join([*columns[i + 1 :], 'NULL'])}) IS NULL"
        for i in range(len(columns))
    ]
    strip_exprs = (
        rf"if(endswith({name}, '\r') AND {is_last}, "
        f"nullif(left({name}, length({name}) - 1), ''), {name})"
        for name, is_last in zip(columns, is_last_exprs)
    )
    non_empty_df = df.filter(rf"NOT ({columns[0]} <=> '\r' AND {is_last_exprs[0]})")
    return non_empty_df.selectExpr(*strip_exprs).toDF(*df.columns)


def _cast_expr(name: str, kind: Kind, layout: Layout) -> str:
    if not kind.is_number:
        return name
    message_expr = f"concat('{layout.name}.{name} is no {kind.value}: ', {name})"
    error_expr = f"CASE WHEN {parsing.text(name)} IS NOT NULL THEN raise_error({message_expr}) END"
    return f"coalesce({parsing.number(name, kind.raw_type)}, {error_expr})"


def _with_row_number(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``row_no``, ordered by file name and position in the file."""
    indexed_files = enumerate(sorted(df.inputFiles()))
    file_index_df = create_local_dataframe(
        df.sparkSession, indexed_files, "_no BIGINT, _file STRING"
    )
    with_position_df = df.selectExpr(
        "*", "input_file_name() AS _file", f"{_ROW_POSITION_EXPR} AS _position"
    )
    row_no = F.expr(f"string(_no * {_POSITIONS_PER_FILE} + _position)")
    return with_position_df.join(file_index_df, "_file", "left").withColumn(
        ROW_NUMBER, row_no
    )
