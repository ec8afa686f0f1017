"""Tests for WARC archives. All pages, embedded records and corrupt files are synthetic."""

import gzip

import pytest
from pyspark.errors import PythonException

from rosterlake.llm import queries
from rosterlake.llm.warc import read_warc, resolve_revisits, write_warc
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import store
from tests.llm.support import (
    NO_BROADCASTS,
    run_reference_sql,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(url: bytes, block: bytes) -> bytes:
    """Build a WARC 1.0 record with a folded header line, as a third-party tool might write it."""
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nWARC-Target-URI: %s\r\n"
        % url
    )
    return b"%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (header, len(block), block)


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, compress
):
    at_threshold = "é" * 50
    below_threshold = "s" * 99
    embedded_records = (record(b"fake", b"x") * 3).decode()
    rows = [
        (5, "http://a/", at_threshold),
        (2, "http://b/", at_threshold),
        (None, "http://c/", at_threshold),
    ]
    rows += [
        (3, None, below_threshold),
        (4, "http://d/ \r\nWARC-Type: revisit", below_threshold),
        (6, "u", None),
    ]
    rows += [
        (7, "u", ""),
        (8, "u", embedded_records),
        (8, "u", embedded_records),
        (9, "u", random_text(1, 1_200_000)),
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        "payload",
        "digest",
        "original",
    )
    archive_dir = str(tmp_path / "my archives")
    with temporary_settings(spark, NO_BROADCASTS):
        assert write_warc(pages.coalesce(2), archive_dir, compress=compress) == len(
            rows
        )
        records = store(read_warc(spark, archive_dir))
        resolved = resolve_revisits(records).toArrow()

    def build_expected_row(page_id, html):
        is_revisit = html == at_threshold and page_id != 2
        record_fields = ("revisit", "2") if is_revisit else ("response", None)
        return page_id and str(page_id), (html or "").encode(), *record_fields

    assert_same_rows(
        collect_tuples(resolved, "page_id", "payload", "record_type", "refers_to"),
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )
    assert set(
        collect_tuples(records.filter("record_type = 'revisit'"), "payload")
    ) == {(b"",)}
    urls = dict(collect_tuples(resolved, "page_id", "url"))
    assert (urls["3"], urls["4"]) == (
        "about:blank",
        "http://d/%20%0D%0AWARC-Type:%20revisit",
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    inner = record(b"inner", b"hello")
    # The last embedded record ends where its outer record does, so a real record follows it.
    blocks = [
        b"",
        inner * 5,
        gzip.compress(inner) * 5,
        b"WARC/1.0\r\n\x1f\x8b\x08",
        inner[:-4],
        b"z",
    ]
    records = [record(b"outer", block) for block in blocks]
    files = {
        "a.warc": records,
        "b.warc.gz": [gzip.compress(r, 0) for r in records],
        "c.warc": [],
    }
    expected = []
    for name, members in files.items():
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (sum(map(len, members[:n])), "outer", blocks[n])
            for n in range(len(members))
        ]
    actual = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert_same_rows(collect_tuples(actual, "offset", "url", "payload"), expected)


@pytest.mark.parametrize(
    ("content", "offset"),
    [
        (record(b"u", b"x") + record(b"u", b"y")[:-6], len(record(b"u", b"x"))),
        (b"junk" + record(b"u", b"x"), 0),
        (gzip.compress(record(b"u", b"x"))[:-3], 0),
        (gzip.compress(record(b"u", b"x") * 2), 0),
    ],
    ids=["truncated", "junk first", "truncated member", "one member for all"],
)
def test_corrupt_archive_error_reports_file_and_offset(
    spark, tmp_path, content, offset
):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match=f"bad.warc, byte {offset}:"):
        read_warc(spark, str(tmp_path)).count()


def test_accepts_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert (
        write_warc(
            create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
        )
        == 0
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path / "none"))).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.archived_pages(spark, sample),
        run_reference_sql(sample, "archived_pages"),
    )
