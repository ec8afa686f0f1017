"""Uploaded files: the verdict on each header, and the records of the files that pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions import csv_text, parsing
from rosterlake.sources.layouts import EXPORTS

STATUS_OK = "ok"

_EXPECTED_HEADER_EXPR = "CASE layout {} END".format(
    " ".join(
        f"WHEN '{name}' THEN array({', '.join(map(repr, layout.columns))})"
        for name, layout in EXPORTS.items()
    )
)


def deduplicate_files(uploads: DataFrame, layout: str | None = None) -> DataFrame:
    """Each file once, however often it was delivered; optionally those of one layout only.

    On a stream this keeps every file id as state, since a copy may come at any later time.
    """
    if layout is not None:
        uploads = uploads.filter(F.col("layout") == layout)
    return uploads.select("file_id", "layout", "file_name", "csv_text").dropDuplicates(
        ["file_id"]
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Add each file's lower-case ``header``, the names ``expected`` there, and its ``status``."""
    status = f"""CASE
        WHEN expected IS NULL THEN 'unknown_layout'
        WHEN size(header) = 0 THEN 'empty'
        WHEN size(array_except(expected, header)) > 0 THEN 'missing_columns'
        ELSE '{STATUS_OK}'
    END"""
    # As a plain column, the header would be cut from the whole text again for each use in a filter.
    header_once = F.explode(F.array(F.expr(csv_text.extract_header("csv_text"))))
    return (
        files.withColumn("header", header_once)
        .withColumn("header", F.expr(parsing.lower_case("header")))
        .withColumn("header", F.expr(f"coalesce({csv_text.fields('header')}, array())"))
        .withColumn("expected", F.expr(_EXPECTED_HEADER_EXPR))
        .withColumn("status", F.expr(status))
    )


def summarise_file_checks(checked_files: DataFrame) -> DataFrame:
    """Per file: its status, the header names it lacks and has in excess, and its record count."""
    return checked_files.selectExpr(
        "file_id",
        "layout",
        "file_name",
        "status",
        "array_join(sort_array(array_except(expected, header)), ',') AS missing_columns",
        "array_join(sort_array(array_except(header, expected)), ',') AS extra_columns",
        f"bigint(greatest(size({csv_text.records('csv_text')}) - 1, 0)) AS record_count",
    )


def refused_files(checked_files: DataFrame) -> DataFrame:
    """The verdicts on the files that cannot be loaded."""
    return summarise_file_checks(checked_files.filter(F.col("status") != STATUS_OK))


def extract_records(checked_files: DataFrame) -> DataFrame:
    """One row per record of the files that passed, numbered from 1 after the header.

    ``fields`` holds the record as sent and ``cells`` its fields in the layout's column order,
    null where the record is short. Records are rebalanced before they are split into fields,
    so that a very large file is not left to one task.
    """
    records = (
        checked_files.filter(F.col("status") == STATUS_OK)
        .selectExpr(
            "file_id",
            "layout",
            "file_name",
            "csv_text",
            "size(header) AS header_size",
            "transform(expected, name -> int(array_position(header, name)) - 1) AS positions",
        )
        .selectExpr(
            "*", f"posexplode({csv_text.records('csv_text')}) AS (record_no, record)"
        )
        .filter("record_no > 0")
        .drop("csv_text")
        .hint("rebalance")
    )
    return (
        records.withColumn("fields", F.expr(csv_text.fields("record")))
        .withColumn(
            "cells", F.expr("transform(positions, position -> get(fields, position))")
        )
        .drop("record", "positions")
    )
