"""Test WARC round trips and the handling of corrupt archives. All test data is synthetic."""

import io
from random import Random

import pyarrow as pa
import pytest
import zstandard

from peerworth.llm import warc_format
from peerworth.llm.warc import build_page_index, read_archives, write_archives
from peerworth.llm.warc_format import (
    DICTIONARY_MAGIC,
    decode_archive,
    encode_record,
    sha1_base32,
    encode_skippable_frame,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    index_by_id,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
VALID_RECORD = encode_record(HEADER_FIELDS, b"content")


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_round_trip_preserves_pages(spark, tmp_path, min_revisit_bytes):
    html = {
        n: f"<p>{generate_text(n % 150, 200)}</p>" for n in range(200)
    } | dict.fromkeys(range(200, 300), "<p>hot</p>")
    html |= {
        300: "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    } | make_edge_case_texts()
    urls = {1: None, 2: "http://example.org/a b\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, f"http://example.org/{page_id}"), text)
        for page_id, text in html.items()
    ]
    pages_df = with_clashing_columns(
        make_dataframe(spark, [*rows, rows[0], (None, None, "lost")], PAGE_SCHEMA)
    )
    write_archives(
        pages_df, str(tmp_path / "out"), min_revisit_bytes, archive_bytes=20_000
    )

    records_df = read_archives(spark, str(tmp_path / "out"))
    index = index_by_id(build_page_index(records_df), "page_id")
    payloads = {
        (row["archive"], row["offset"]): row["payload"]
        for row in records_df.toArrow().to_pylist()
    }
    assert index.keys() == html.keys()
    for page_id, row in index.items():
        payload = (html[page_id] or "").encode()
        canonical_id = max(
            other_id
            for other_id in html
            if (html[other_id] or "") == (html[page_id] or "")
        )
        refers_to = (
            canonical_id
            if canonical_id != page_id and len(payload) >= min_revisit_bytes
            else None
        )
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            sha1_base32(payload),
        )
        assert (row["record_type"], row["refers_to"]) == (
            "response" if refers_to is None else "revisit",
            refers_to,
        )
        assert payloads[row["archive"], row["offset"]] == (
            payload if refers_to is None else b""
        )

    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    assert len(archives) > 3 and all(
        data.startswith(b"\x5d\x2a\x4d\x18") for data in archives
    )
    dictionary_end = 8 + int.from_bytes(archives[0][4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(
            zstandard.decompress(archives[0][8:dictionary_end])
        )
    )
    stream = decompressor.stream_reader(
        io.BytesIO(archives[0][dictionary_end:]), read_across_frames=True
    )
    assert stream.read().startswith(b"WARC/1.1\r\n")


def test_single_page_is_archived_without_dictionary(spark, tmp_path):
    write_archives(
        make_dataframe(spark, [(1, None, None)], PAGE_SCHEMA), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").glob("*.warc.zst")
    (record,) = decode_archive(archive.read_bytes())
    assert (record.offset, record.payload, record.fields["warc-target-uri"]) == (
        0,
        b"",
        "about:blank",
    )


@pytest.mark.parametrize(
    ("frame_bytes", "problem"),
    [
        (zstandard.compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "version"),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Date", b"Date")),
            "lacks warc-date",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
            "no field name",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"Length: 7", b"Length: 8")),
            "Content-Length is 8",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"content", b"cOntent")),
            "warc-block-digest",
        ),
        (
            zstandard.compress(
                encode_record(HEADER_FIELDS | {"WARC-Payload-Digest": "sha256:00"}, b"")
            ),
            "warc-payload-digest",
        ),
        (zstandard.compress(VALID_RECORD[:-2]), "blank line"),
        (zstandard.compress(VALID_RECORD + VALID_RECORD), "Content-Length is 7"),
        (zstandard.compress(bytes(10_000)), "larger than"),
        (zstandard.compress(VALID_RECORD)[:-30], ""),
        (b"not a frame at all", ""),
    ],
)
def test_reports_corrupt_record_and_continues_decoding(frame_bytes, problem):
    valid_frame = zstandard.compress(VALID_RECORD)
    before, corrupt, after = decode_archive(
        valid_frame + frame_bytes + valid_frame, max_record_bytes=5000
    )
    assert problem in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(valid_frame),
        len(frame_bytes),
    )
    assert before.payload == after.payload == b"content"


def test_decodes_uncompressed_dictionary_skippable_frames_and_folded_headers():
    samples = [
        encode_record(HEADER_FIELDS, generate_text(n, 50).encode()) for n in range(300)
    ]
    dictionary = zstandard.train_dictionary(4096, samples, k=64, d=8)
    body = zstandard.ZstdCompressor(dict_data=dictionary).compress(
        encode_record(HEADER_FIELDS | {"Note": "a\r\n b"}, b"")
    )
    preamble = encode_skippable_frame(
        dictionary.as_bytes(), DICTIONARY_MAGIC
    ) + encode_skippable_frame(warc_format.FRAME_MAGIC)
    assert [record.fields["note"] for record in decode_archive(preamble + body)] == [
        "a b"
    ]
    assert [bool(record.error) for record in decode_archive(body)] == [True]
    assert "cut off" in next(decode_archive(preamble[:100])).error


@pytest.mark.parametrize("chunk_bytes", [1, 7, 5000])
@pytest.mark.parametrize("junk_bytes", [3, *range(4090, 4100), 10_000])
def test_decodes_across_arbitrary_chunk_boundaries(chunk_bytes, junk_bytes):
    valid_frame = zstandard.compress(VALID_RECORD)
    data = (
        encode_skippable_frame(b"note") + valid_frame + b"?" * junk_bytes + valid_frame
    )
    records = list(
        decode_archive(
            data[start : start + chunk_bytes]
            for start in range(0, len(data), chunk_bytes)
        )
    )
    assert [record.length for record in records] == [
        len(valid_frame),
        junk_bytes,
        len(valid_frame),
    ]
    assert [record.payload for record in records] == [b"content", None, b"content"]


def test_decodes_records_lazily():
    chunks = iter([zstandard.compress(VALID_RECORD)] * 1000)
    assert next(decode_archive(chunks)).payload == b"content"
    assert len(list(chunks)) > 900


def test_streamed_read_matches_whole_file_read(spark, tmp_path, configure):
    # Random bytes are stored uncompressed, so the files span multiple chunks and contain nested frames.
    payloads = [
        Random(n).randbytes(150_000) + zstandard.compress(VALID_RECORD)
        for n in range(30)
    ]
    body = b"".join(
        zstandard.compress(encode_record(HEADER_FIELDS, payload))
        for payload in payloads
    )
    archives = {
        "100% whole": body,
        "cut": body[:-9000],
        "empty": b"",
        "small": zstandard.compress(VALID_RECORD),
    }
    for name, data in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    whole_file_records = read_archives(spark, str(tmp_path)).toArrow()

    configure({"spark.sql.sources.binaryFile.maxLength": 1000})
    streamed_records = (
        read_archives(spark, str(tmp_path), whole_file_bytes=1000)
        .toArrow()
        .sort_by("offset")
    )
    assert_same_rows(
        streamed_records.drop_columns("payload"),
        whole_file_records.drop_columns("payload"),
    )
    assert [
        row["payload"]
        for row in streamed_records.to_pylist()
        if row["archive"].endswith("whole.warc.zst")
    ] == payloads


def test_build_page_index_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(VALID_RECORD)[:-5])
    with pytest.raises(Exception, match="cut.warc.zst at byte 0"):
        build_page_index(read_archives(spark, str(tmp_path))).collect()
