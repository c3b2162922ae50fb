"""Read and write Zstandard-compressed web archives (``.warc.zst``), each file handled by a single task.

I/O goes through Spark's built-in readers and writers, so archives can be stored on any file system Spark
supports, and an executor failure does not leave partially written archives.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from peerworth import files
from peerworth.llm.blocks import Batches
from peerworth.llm.tables import deduplicate_by_key
from peerworth.llm.warc_format import (
    DICTIONARY_MAGIC,
    MAX_RECORD_BYTES,
    decode_archive,
    encode_record,
    sha1_base32,
    encode_skippable_frame,
)
from peerworth.operators.frames import broadcast_if_small, union_all
from peerworth.scratch import materialize, scratch_scope

ARCHIVE_SUFFIX = ".warc.zst"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 2**16
_SAMPLE_PAGES = 500
_SAMPLE_BYTES = 8192


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    whole_file_bytes: int = 2**27,
) -> DataFrame:
    """Read the archives in ``folder``, of any size, as one row per record. Empty files yield no rows.

    Returns the ``archive``, the ``offset`` and ``length`` of the record's frame, its header ``fields`` keyed
    by lowercase name, ``http_headers``, ``payload`` and the payload's SHA-1 as ``payload_digest`` (null for
    revisit records, which have no payload). A frame that is corrupt, exceeds ``max_record_bytes``, or has an
    invalid version, mandatory field, length or digest yields a row with ``error`` set, and reading continues.

    Archives up to ``whole_file_bytes`` are loaded whole by Spark. Larger ones are streamed, with one chunk and
    one record in memory at a time, and yield the same rows. Streaming requires a file system PyArrow can open
    (a shared disk, HDFS, S3 or GCS); for any other, increase ``whole_file_bytes``, up to a maximum of 2 GB.
    """

    def decode_batches(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            content = (
                archive["content"] if "content" in archive else _chunks(archive["uri"])
            )
            for record in decode_archive(content, max_record_bytes):
                rows.append((archive["path"], *record))
                buffered_bytes += len(record.payload or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    is_small = col("_metadata.file_size") <= whole_file_bytes
    small_files = archives.where(is_small).select("path", "content")
    large_files = archives.where(~is_small).select(
        "path", col("_metadata.file_path").alias("uri")
    )
    return union_all(
        df.mapInArrow(decode_batches, from_arrow_schema(_RECORD_SCHEMA))
        for df in (small_files, large_files)
    )


def _chunks(uri: str) -> Iterator[bytes]:
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with fs.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _BATCH_BYTES), b"")


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the records written by ``write_archives``, failing on any corrupt record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (the page a revisit duplicates), and the record's ``archive``, ``offset`` and ``length``.
    """

    def extract_page_id(field: str) -> Column:
        return regexp_extract(
            col("fields")[field], r"^<urn:page:(-?\d+)>$", 1
        ).try_cast("long")

    corrupt_record_error = raise_error(
        format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    is_revisit = col("fields")["warc-type"] == "revisit"
    content_length = regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    header_digest = substring_index(col("fields")["warc-payload-digest"], ":", -1)
    return records.select(
        when(isnull("error"), extract_page_id("warc-record-id"))
        .otherwise(corrupt_record_error)
        .alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        col("fields")["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        "archive",
        "offset",
        "length",
    )


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest id gets the response record and the others get revisit
    records that refer to it. A null URL is written as ``about:blank``. Files roll over at about
    ``archive_bytes`` and start with a compression dictionary trained on a bounded sample. The dictionary is
    omitted if there are too few pages to train one.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_key(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages_with_refs = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    archives = pages_with_refs.mapInArrow(
        partial(_build_archives, _train_dictionary(pages, date), date, archive_bytes),
        "archive binary",
    )

    # The text writer outputs bytes unchanged. Use a skippable frame as the line separator so readers ignore it.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        folder, compression="none", lineSep=encode_skippable_frame(b"").decode("ascii")
    )
    for name in files.list_directory(spark, folder):
        if name.endswith(".txt"):
            files.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
            )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates another page's, with the canonical page id as ``refers_to``."""
    eligible = pages.where(length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    canonical_pages = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = digests.join(
        broadcast_if_small(materialize(canonical_pages.where("copies > 1"))), "digest"
    )
    return materialize(
        duplicates.where("page_id <> refers_to").select("page_id", "refers_to")
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    truncated_pages = pages.withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = (
        truncated_pages.orderBy(xxhash64("page_id"))
        .limit(_SAMPLE_PAGES)
        .toArrow()
        .to_pylist()
    )
    try:
        records = [_encode_page_record(date, **page) for page in sample]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _encode_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return encode_record(fields, http_headers.encode() + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{refers_to}>",
    }
    return encode_record(fields, http_headers.encode())


def _compress_records(
    dictionary: bytes, date: str, batches: Batches
) -> Iterator[bytes]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    for batch in batches:
        for page in batch.to_pylist():
            yield compressor.compress(_encode_page_record(date, **page))


def _build_archives(
    dictionary: bytes, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    dictionary_frame = (
        encode_skippable_frame(zstandard.compress(dictionary), DICTIONARY_MAGIC)
        if dictionary
        else b""
    )
    body = bytearray()
    for frame in _compress_records(dictionary, date, batches):
        body += frame
        if len(body) >= archive_bytes:
            yield pa.record_batch({"archive": [dictionary_frame + body]})
            body.clear()
    if body:
        yield pa.record_batch({"archive": [dictionary_frame + body]})
