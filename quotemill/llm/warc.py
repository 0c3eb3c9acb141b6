"""Read and write WARC 1.1 archives as DataFrames of chunks, so no record has to fit in memory.

    record_id       the record's WARC-Record-ID
    chunk_no        zero-based chunk index; a record with no payload has one empty chunk
    is_last         whether this is the record's last chunk
    warc_head       WARC header block, repeated on every chunk
    http_head       HTTP header block (empty if absent), repeated on every chunk
    data            this chunk's payload bytes
    payload_bytes   cumulative payload length through this chunk
    payload_digest  cumulative SHA-1 in base32; on the last chunk it covers the whole payload

Tasks stream the files through Arrow's file systems: local or mounted folders, HDFS, S3 and GCS.
"""

import base64
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.batches import SLICE_BYTES, split_batches
from quotemill.llm.corpus import Corpus, key_of_largest_id, text_or_empty
from quotemill.operators.skew import salted_join
from quotemill.operators.tasks import (
    resolve_filesystem,
    register_pickle_by_value,
    whole_file,
)
from quotemill.sources import files, scratch

register_pickle_by_value(__name__)

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, warc_head string, http_head binary, "
    "data binary, payload_bytes long, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@scratch.scope()
def archive_pages(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write a record for every row to a new folder, with the page's id as `WARC-Page-ID`.

    Of equal payloads of at least `min_revisit_bytes`, the one with the largest id is a response
    and the others revisit it. A null id is less than any other and is left out of the header; of
    repeated rows exactly one is the response. Null html is an empty payload, and a missing url is
    `about:blank`. No pages give an empty folder.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    normalized_pages = pages.select(
        id_col, text_or_empty(url_col), text_or_empty(html_col)
    )
    corpus = Corpus.of(
        normalized_pages.toDF("page_id", "url", "html"), "page_id", "html"
    )
    records = corpus.annotate(_assign_record_ids(corpus.texts, min_revisit_bytes))
    write_chunks(_split_into_chunks(records, chunk_bytes), folder, in_order=True)


def write_chunks(
    chunks: DataFrame, folder: str, in_order: bool = False, level: int = 4
) -> None:
    """Write complete records to a new folder, one file per task and one gzip member per record.

    Set `in_order` to skip the shuffle if each record's chunks are already contiguous and ordered.
    """
    output_dir = files.make_new_folder(chunks.sparkSession, folder)

    def write_partition(batches):
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "data")
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            with whole_file(output_dir, name) as stream:
                _write_gzip_members(stream, chain([first_row], rows), level)
        return iter(())

    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    projected = chunks.select("chunk_no", "is_last", "warc_head", "http_head", "data")
    projected.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as chunks. A corrupt file fails the read."""
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    arrow_schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            file_system, path = resolve_filesystem(uri)
            with io.BufferedReader(
                file_system.open_input_stream(path), CHUNK_BYTES
            ) as stream:
                for row in _read_records(stream, chunk_bytes, uri):
                    rows.append(row)
                    buffered_bytes += (
                        len(row["warc_head"]) + len(row["http_head"]) + len(row["data"])
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return archives.select("_metadata.file_path").mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def header(name: str) -> Column:
    """Extract a WARC header value from `warc_head`, or null if it is missing or empty."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract("warc_head", pattern, 1), F.lit(""))


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving revisits to the response they reference.

    A revisit takes its payload length and digest from that response, and `refers_to` is the
    response's page ID. `digest_ok` indicates whether the computed digest matches the record's
    header. All four columns are null if the referenced response is missing.
    """
    records = scratch.materialize(
        chunks.where("is_last").select(
            header("WARC-Page-ID").try_cast("long").alias("page_id"),
            header("WARC-Type").alias("record_type"),
            header("WARC-Target-URI").alias("url"),
            header("WARC-Refers-To").alias("response_id"),
            header("WARC-Payload-Digest").alias("declared"),
            "record_id",
            F.struct("payload_bytes", "payload_digest").alias("own"),
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(F.max(F.struct("page_id", "own")).alias("original"))
    )
    is_revisit = F.col("record_type") == "revisit"
    payload = F.when(is_revisit, F.col("original.own")).otherwise(F.col("own"))
    return salted_join(
        records, responses, ["response_id"], ["record_id"], "left"
    ).select(
        "page_id",
        payload.payload_bytes.alias("payload_bytes"),
        payload.payload_digest.alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        (F.col("declared") == F.concat(F.lit("sha1:"), payload.payload_digest)).alias(
            "digest_ok"
        ),
    )


def _assign_record_ids(texts: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a `record_id`, and each revisit the `response_id` it references."""
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    small_payload_key = F.when(
        F.octet_length("text") < min_revisit_bytes, F.col("key").cast("string")
    )
    dedup_key = F.coalesce(small_payload_key.cast("binary"), digest).alias("payload")
    pages = scratch.materialize(texts.select("key", "id", dedup_key))
    groups = scratch.materialize(
        pages.groupBy("payload").agg(
            key_of_largest_id().alias("kept"), F.count("*").alias("count")
        )
    )
    run_id = uuid.uuid4().hex

    def build_record_id(key_col: str) -> Column:
        hex_digest = F.md5(F.concat_ws("/", F.lit(run_id), key_col))
        uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    return salted_join(pages, groups, ["payload"], ["key"], loads=groups).select(
        "key",
        build_record_id("key").alias("record_id"),
        F.when(F.col("key") != F.col("kept"), build_record_id("kept")).alias(
            "response_id"
        ),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    is_revisit = F.isnotnull("response_id")
    body = F.col("html").cast("binary")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(body)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.length(body)},
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _target_uri(F.col("url")),
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.col("response_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header) + F.length(stored_payload),
        },
    )

    def split_payload(payload: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(payload), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(payload, start, F.lit(chunk_bytes))
        )

    # Bind the payload to a lambda variable first, since a lambda copies a column on every access.
    formatted = records.withColumn("sha1", F.sha1(body)).select(
        warc_header.alias("warc_head"),
        http_header.cast("binary").alias("http_head"),
        F.transform(F.array(stored_payload), split_payload)[0].alias("parts"),
    )
    with_chunk_count = formatted.withColumn("chunks", F.size("parts"))
    chunks = with_chunk_count.select(
        "*", F.posexplode_outer("parts").alias("chunk_no", "data")
    )
    return chunks.withColumn("is_last", F.col("chunk_no") == F.col("chunks") - 1)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection; map empty URLs to `about:blank`."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.when(url == "", "about:blank").otherwise(url)


def _base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 base32, mapping every ten hex digits to eight characters."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _write_gzip_members(
    stream: pa.NativeFile, rows: Iterator[dict], level: int
) -> None:
    for first_row in rows:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        compressed = compressor.compress(
            first_row["warc_head"].encode() + first_row["http_head"]
        )
        for chunk_no, row in enumerate(chain([first_row], rows, [None])):
            if row is None or row["chunk_no"] != chunk_no:
                raise ValueError("a record's chunks are incomplete or out of order")
            compressed += compressor.compress(row["data"])
            if row["is_last"]:
                break
            stream.write(compressed)
            compressed = b""
        stream.write(compressed + compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_records(
    stream: io.BufferedReader, chunk_bytes: int, uri: str
) -> Iterator[dict]:
    while warc_header := _read_header(stream, _MAX_HEADER_BYTES).decode(
        errors="replace"
    ):
        if not warc_header.strip():
            continue
        lines = (line.partition(":") for line in warc_header.split("\n"))
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if (
            not warc_header.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{uri} holds something that is not a WARC record")
        size = int(fields["content-length"])
        http_header = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(stream, min(size, _MAX_HEADER_BYTES))
        size = size - len(http_header)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, size - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"{uri} ends inside a record")
            digest.update(data)
            bytes_read += read_size
            yield {
                "record_id": fields.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": bytes_read == size,
                "warc_head": warc_header,
                "http_head": http_header,
                "data": data,
                "payload_bytes": bytes_read,
                "payload_digest": base64.b32encode(digest.digest()).decode(),
            }
            if bytes_read == size:
                break


def _read_header(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to `max_bytes`."""
    buffer = bytearray()
    while line := stream.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)
