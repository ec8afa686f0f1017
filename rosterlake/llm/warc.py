"""Write web pages to WARC archives and read them back in parallel.

Tasks access files through ``pyarrow.fs``: a shared disk, HDFS, S3 or Google Cloud Storage.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlake.llm.warc_boundaries import (
    plan_splits,
    resolve_filesystem,
    iter_split_records,
)
from rosterlake.llm.warc_records import encode
from rosterlake.operators.joins import join_salted
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.workspace import store

# Below this size a revisit record saves no space over duplicating the payload.
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps the reader's output columns to WARC header fields.
_HEADER_FIELD_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [("path", pa.string()), ("offset", pa.int64())]
    + [(name, pa.string()) for name in _HEADER_FIELD_BY_COLUMN]
    + [("payload", pa.binary())]
)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    compress: bool = True,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id (nulls last) becomes the response record and the
    others become revisit records. Duplicate rows produce duplicate records. A null URL is written
    as ``about:blank``, and spaces and control characters in a URL are percent-encoded.

    Each task writes to a hidden temporary file and then renames it, so failed or retried tasks
    leave no partial or duplicate archives.

    Raises:
        FileExistsError: The directory at ``path`` is not empty.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()

    records = (
        pages.selectExpr("page_id", "url", "binary(ifnull(html, '')) AS payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    dedup_candidates = records.where(F.octet_length("payload") >= min_revisit_bytes)
    originals = store(
        dedup_candidates.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.expr(
                "min(struct(page_id IS NULL, page_id, record_id)).record_id AS original"
            ),
        )
        .where("copies > 1")
        .drop("copies")
    )
    records = join_salted(
        records, originals, ["digest"], "left", spread_by=["record_id"]
    )
    records = records.selectExpr(
        "page_id",
        "url",
        "digest",
        "record_id",
        "nullif(original, record_id) AS original",
        "octet_length(payload) AS size",
        "if(original <> record_id, binary(''), payload) AS payload",
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_file, folder.qualified_uri(), date, compress)
    return (
        records.mapInArrow(write, "records BIGINT").agg(F.sum("records")).first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the uncompressed or per-record gzipped archives at ``path``, one row per record.

    The columns are the file's ``path``, the record's ``offset``, the header values
    ``record_type``, ``record_id``, ``url``, ``date``, ``page_id``, ``declared_digest`` and
    ``refers_to_record``, and the ``payload``, which is empty for a revisit. Files are distributed
    across tasks in splits of ``split_bytes``; the split size never affects the result. A corrupt
    or truncated archive fails the job with an error that gives the file name and offset.
    """
    splits = plan_splits(spark, path, split_bytes)
    return splits.mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``columns`` into each revisit from its response, whose page id becomes ``refers_to``.

    These values are null if the response is missing from ``records``. The input is scanned twice.
    """
    responses = (
        records.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", *columns)).alias("response"))
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = join_salted(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    response_columns = {name: F.col("response")[name] for name in columns}
    resolved = revisits.withColumns(
        response_columns | {"refers_to": F.col("response.page_id")}
    )
    non_revisits = records.where(~is_revisit)
    return resolved.drop("response").unionByName(non_revisits, allowMissingColumns=True)


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    filesystem, directory = resolve_filesystem(folder)
    task = TaskContext.get()
    filename = f"part-{task.partitionId():05d}.warc{'.gz' if compress else ''}"
    temp_path = f"{directory}/_{task.taskAttemptId()}-{filename}"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in chain([first_row], rows):
            block = _HTTP_HEADER % row["size"] + row["payload"]
            file.write(encode(_build_header_fields(row, date), block, compress))
            count += 1
    filesystem.move(temp_path, f"{directory}/{filename}")
    yield pa.record_batch({"records": [count]})


def _build_header_fields(row: dict, date: str) -> dict[str, str | None]:
    def format_urn(digest: str | None) -> str | None:
        return digest and f"<{uuid.UUID(digest, version=3).urn}>"

    def escape_header_value(value: object) -> str:
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))

    return {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": format_urn(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": row["original"] and REVISIT_PROFILE,
        "WARC-Refers-To": format_urn(row["original"]),
        "Page-ID": (
            None if row["page_id"] is None else escape_header_value(row["page_id"])
        ),
        "Content-Type": "application/http; msgtype=response",
    }


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        rows = [
            {
                name: record.fields.get(field)
                for name, field in _HEADER_FIELD_BY_COLUMN.items()
            }
            | {"path": split["path"], "offset": offset, "payload": record.payload}
            for offset, record in iter_split_records(split)
        ]
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
