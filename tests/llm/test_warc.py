import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from sensorfuse.llm.queries import archived_pages
from sensorfuse.llm.queries_sql import ARCHIVED_PAGES
from sensorfuse.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.comparing import assert_matches_sql, assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string, digest string, payload int"
DATE = "2024-03-01T00:00:00Z"


def make_third_party_record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record as another tool might write it."""
    fields = f"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\nContent-Length: {len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 50_000
    pages = [
        (5, duplicate_html),
        (3, duplicate_html),
        (3, duplicate_html),
        (9, duplicate_html),
        (None, duplicate_html),
        (1, "é" * 49),
        (2, "é" * 49),
        (4, None),
        (6, ""),
        (7, warc_like_html),
    ]
    rows = [
        (
            page_id,
            None if page_id == 4 else "http://x/a b\r\nWARC-Type: fake",
            html,
            "clash",
            0,
        )
        for page_id, html in pages
    ]
    archives_df = write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path / "whole"),
        DATE,
        archive_bytes=1500,
    )
    assert archives_df.count() > 1 and sum(
        row.records for row in archives_df.collect()
    ) == len(pages)
    output_dir = str(tmp_path / "seek able")
    assert {
        row.error for row in normalise_archives(archives_df, output_dir).collect()
    } == {None}
    records = read_records(read_index(spark, output_dir), span_bytes=500).collect()

    def make_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id != 3
        warc_type = "revisit" if is_revisit else "response"
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        return (
            page_id and str(page_id),
            warc_type,
            digest,
            "3" if is_revisit else None,
            str(len(payload)),
            b"" if is_revisit else payload,
        )

    field_names = ("page-id", "warc-type", "warc-payload-digest", "refers-to-page-id")
    actual = [
        (
            *map(row.fields.get, field_names),
            row.http_fields["content-length"],
            bytes(row.payload),
        )
        for row in records
    ]
    assert_same_rows(actual, [make_expected_row(*page) for page in pages])
    response_ids = {
        row.fields["warc-record-id"]
        for row in records
        if row.fields["warc-type"] == "response"
    }
    assert all(
        row.fields["warc-refers-to"] in response_ids
        for row in records
        if row.fields["warc-type"] == "revisit"
    )


def test_each_index_entry_points_to_gzip_member_with_one_unchanged_record(
    spark, tmp_path
):
    rng = random.Random(1)
    records = [
        make_third_party_record(record_id, rng.randbytes(size))
        for record_id, size in enumerate([0, 10, 3_000_000, 500])
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records))
    # Deliberately truncate the archive inside the third record.
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(b"".join(records))[:2_000_000]
    )
    results = normalise_archives(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    ).collect()
    assert len(results) == 4
    for result in results:
        path, is_truncated = (
            Path(result.archive.removeprefix("file://")),
            "cut" in Path(result.source).name,
        )
        entries = [
            json.loads(line) for line in Path(f"{path}.idx").read_text().splitlines()
        ]
        members = [
            path.read_bytes()[entry["offset"] :][: entry["length"]] for entry in entries
        ]
        assert (
            list(map(gzip.decompress, members)) == records[: 2 if is_truncated else 4]
        )
        assert entries[1]["record_id"] == "<urn:test:1>" and (
            result.records,
            bool(result.error),
        ) == (len(entries), is_truncated)
    filtered_index_df = read_index(spark, str(tmp_path / "out")).filter(
        "record_id = '<urn:test:3>'"
    )
    assert [
        bytes(row.payload) for row in read_records(filtered_index_df).collect()
    ] == [records[3][-504:-4]] * 3


def test_handles_empty_table_and_rejects_non_empty_output_dir(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "whole"), DATE
    )
    assert normalise_archives(archives_df, str(tmp_path / "out")).count() == 0
    assert read_records(read_index(spark, str(tmp_path / "out"))).count() == 0
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, str(tmp_path))


def test_fails_fast_on_spark_only_filesystem(spark, small_study, tmp_path, mount):
    with pytest.raises(ValueError, match="cannot stream archives"):
        archived_pages(spark, small_study, f"{mount}/archives")
    assert not any(tmp_path.iterdir())


def test_archived_pages_query_matches_sql(spark, small_study):
    assert_matches_sql(
        archived_pages(spark, small_study), small_study, ARCHIVED_PAGES, at_least=250
    )
