"""Test WARC archive round trips and coalesced byte-range reads."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from raillake.llm.queries import archived_pages
from raillake.llm.warc import read_pages, read_ranges, read_records, write_archive
from raillake.llm.warc_records import decode
from raillake.runtime import settings
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string, payload int, content string"
WARC_LIKE_CONTENT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (7, "http://a.example/7", WARC_LIKE_CONTENT),
    (3, "http://a.example/ü x\r\nWARC-Type: forged", WARC_LIKE_CONTENT),
    (7, "http://a.example/7", WARC_LIKE_CONTENT),
    (None, "http://a.example/none", WARC_LIKE_CONTENT),
    (1, None, None),
    (2, "", ""),
    (9, "http://a.example/long", "long " * 2_000_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_pages(spark, rows):
    return spark.createDataFrame([(*row, 0, "clash") for row in rows], SCHEMA).coalesce(
        2
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        crawled_at = datetime(2026, 6, 2, tzinfo=UTC)
        return archive_dir, write_archive(
            make_pages(spark, PAGES), archive_dir, crawled_at=crawled_at, file_bytes=1
        )


def test_pages_round_trip_with_duplicates_stored_as_revisits(archive):
    archive_dir, index_df = archive
    columns = "page_id", "record_type", "refers_to", "url", "payload", "payload_digest"
    actual = collect_sorted_tuples(read_pages(index_df, archive_dir), *columns)
    assert [row[:3] for row in actual] == [
        (None, "response", None),
        (1, "response", None),
        (2, "revisit", 1),
        (3, "response", None),
        (7, "revisit", 3),
        (7, "revisit", 3),
        (9, "response", None),
    ]
    expected = {
        page_id: (url, (html or "").encode(), digest(html))
        for page_id, url, html in PAGES
    }
    assert all(row[3:] == expected[row[0]] for row in actual)


def test_files_contain_valid_warc_records_at_indexed_offsets(archive):
    archive_dir, index_df = archive
    record_ids, referenced_ids = set(), set()
    for entry in collect_dicts(index_df):
        compressed = Path(archive_dir, "records", entry["file"]).read_bytes()
        assert gzip.decompress(compressed).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        header, _, block = gzip.decompress(
            compressed[entry["offset"] :][: entry["length"]]
        ).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            entry["record_type"],
            "2026-06-02T00:00:00Z",
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry['payload_digest']}"
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.add(fields.get("WARC-Refers-To"))
    assert referenced_ids - record_ids == {None} and len(referenced_ids) == 3
    assert index_df.select("file").distinct().count() > 2


def test_revisit_resolves_when_its_response_is_filtered_out(archive):
    archive_dir, index_df = archive
    revisit_df = index_df.filter("url like '%/7'").limit(1)
    assert collect_sorted_tuples(
        read_records(revisit_df, archive_dir), "payload", "refers_to"
    ) == [(None, 3)]
    assert collect_sorted_tuples(read_pages(revisit_df, archive_dir), "payload") == [
        (WARC_LIKE_CONTENT.encode(),)
    ]


def test_nearby_byte_ranges_are_coalesced():
    data, reads = bytes(range(200)), []
    file = SimpleNamespace(
        read_at=lambda size, offset: reads.append((offset, size))
        or data[offset : offset + size]
    )
    offsets = [0, 10, 10, 25, 100, 110, 150]
    lengths = [10, 10, 10, 5, 10, 40, 50]
    actual = list(read_ranges(file, offsets, lengths, max_gap=5, max_read=60))
    assert actual == [
        data[offset : offset + size] for offset, size in zip(offsets, lengths)
    ]
    assert reads == [(0, 30), (100, 50), (150, 50)]


def test_corrupted_payload_fails_digest_check(archive):
    archive_dir, index_df = archive
    entry = index_df.filter("page_id = 3").first()
    record = gzip.decompress(
        Path(archive_dir, "records", entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
    )
    # Deliberately corrupt the payload so that it no longer matches its digest.
    with pytest.raises(ValueError, match="digest"):
        decode(gzip.compress(record.replace("é".encode(), "è".encode())))


def test_write_archive_respects_min_revisit_bytes_and_handles_empty_input(
    spark, tmp_path
):
    index_df = write_archive(
        make_pages(spark, PAGES[:6]), f"{tmp_path}/small", min_revisit_bytes=1
    )
    assert collect_sorted_tuples(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(7,), (7,)]
    assert read_pages(
        write_archive(make_pages(spark, []), f"{tmp_path}/none"), f"{tmp_path}/none"
    ).isEmpty()


def test_archived_pages_query_returns_size_and_digest_of_every_page(spark, sample_dir):
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in read_raw_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(
        archived_pages(spark, sample_dir), "page_id", "payload_bytes", "payload_digest"
    ) == sorted(expected)
