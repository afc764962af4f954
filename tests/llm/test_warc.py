import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest

from basketloom.llm import queries
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.kernels.warc_format import Archive, encode_record
from basketloom.llm.warc import (
    list_archives,
    build_page_index,
    read_archives,
    write_archives,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_in_ranges(data: bytes, split_bytes: int) -> list[bytes]:
    byte_ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block
        for byte_range in byte_ranges
        for record in Archive(pa.BufferReader(data), "test").records(*byte_range)
    ]


def stored(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level=0)


@pytest.mark.parametrize("split", [61, 1000, 8192, 70_000, 10**7])
def test_every_record_is_read_once_even_if_payloads_look_like_records(split):
    nested_records = b"".join(
        encode_record({"WARC-Type": "resource"}, random_text(80, n).encode(), 6)
        for n in range(20)
    )
    noise = random.Random(0).randbytes(150_000)
    blocks = [
        b"",
        nested_records,
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"not a record"),
        noise + nested_records,
        b"last but one",
        nested_records,
    ]
    assert read_in_ranges(b"".join(map(stored, blocks)), split) == blocks


def test_split_can_end_at_any_byte_offset():
    blocks = [b"one", b"", b"three"]
    assert all(
        read_in_ranges(b"".join(map(stored, blocks)), split_bytes) == blocks
        for split_bytes in range(1, 100)
    )


@pytest.mark.parametrize("split", [5000, 100_000, 10**7])
@pytest.mark.parametrize("place", [0, 101_000, 250_000, -5])
def test_corruption_is_detected_at_any_offset(split, place):
    # Deliberately corrupt one byte of the archive.
    data = bytearray(b"".join(stored(random_text(300, n).encode()) for n in range(120)))
    data[place] ^= 0xFF
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(bytes(data), split)


def test_edge_case_pages_round_trip(strained, tmp_path):
    # Synthetic pages; one URL attempts CRLF header injection.
    long_page = random_text(200_000, 1)
    rows = [
        (5, "http://example.org/a b", "é"),
        (2, "http://example.org/\r\nWARC-Type: x", "é"),
        (None, None, "é"),
    ]
    rows += [
        (3, None, None),
        (4, "", ""),
        (6, "u", long_page),
        (7, "u", "\r\n\r\nx"),
        (7, "u", "\r\n\r\nx"),
    ]
    files_df = write_archives(
        with_conflicting_columns(strained.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path / "an archive"),
    )
    records_df = read_archives(
        list_archives(strained, str(tmp_path / "an archive")), split_bytes=50_000
    )
    refers_to = {5: 2, None: 2, 4: 3}
    types_and_refs = [
        ("revisit", refers_to[page_id]) if page_id in refers_to else ("response", None)
        for page_id, _, _ in rows
    ]
    assert_rows_equal(
        build_page_index(records_df),
        [
            (page_id, *payload_length_and_digest(html), *type_and_ref)
            for (page_id, _, html), type_and_ref in zip(rows, types_and_refs)
        ],
    )
    assert (
        records_df.filter("headers['warc-page-id'] = '6'").first().payload
        == long_page.encode()
    )
    decompressed = b"".join(
        gzip.decompress(Path(path).read_bytes()) for path, _ in files_df.collect()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(rows)
        and b"URI: http://example.org/a%20b\r\n" in decompressed
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGES_SCHEMA,
    )
    index_df = build_page_index(
        read_archives(write_archives(pages_df, tmp_path.as_uri(), min_revisit_bytes=4))
    )
    assert_rows_equal(
        index_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_archived_pages_query_returns_every_page(spark, small_shop):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(
        read_corpus_table(spark, small_shop, "pages").collect()
    ):
        expected.append(
            (
                page_id,
                *payload_length_and_digest(html),
                "revisit" if html in first_id_by_html else "response",
                first_id_by_html.get(html),
            )
        )
        first_id_by_html.setdefault(html, page_id)
    assert_rows_equal(queries.archived_pages(spark, small_shop), expected)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        build_page_index(
            read_archives(
                write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
            )
        ).collect()
        == []
    )
    assert not list(tmp_path.iterdir())
