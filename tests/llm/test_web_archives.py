from __future__ import annotations

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from dockmark.llm.archive_reader import find_archives, read_archives, resolve_revisits
from dockmark.llm.archive_writer import write_archives
from dockmark.llm.zip_directory import list_members
from tests.llm.brute_force import sha256
from tests.llm.corpora import random_text, make_table
from tests.support import assert_same_rows, collect_tuples

CAPTURED_AT = datetime(2025, 4, 1, tzinfo=UTC)


def write_test_archives(spark, rows, folder, **options):
    pages_df = make_table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return write_archives(pages_df, str(folder), CAPTURED_AT, **options)


def extract_members(data: bytes) -> dict[str, bytes]:
    members = list_members(lambda size, offset: data[offset : offset + size], len(data))
    return {
        member.name: data[member.offset : member.offset + member.size]
        for member in members
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    pages = [
        (1, "http://a.test/", duplicate_html, None),
        (1, "http://a.test/", duplicate_html, None),
        (2, "http://b.test/a b\r\nWARC-Type: x", duplicate_html, 1),
        (2, None, duplicate_html, 1),
        (None, "", duplicate_html, None),
        *(
            (page_id, "http://c.test/", html, None)
            for page_id, html in enumerate(
                [small_html, small_html, None, "", warc_like_html], 3
            )
        ),
        (9, "http://d.test/ü", random_text(1, 400_000), None),
    ]
    records_df = read_archives(
        write_test_archives(
            spark,
            [page[:3] for page in pages],
            tmp_path / "odd [name]",
            package_bytes=500,
        )
    )
    assert_same_rows(
        collect_tuples(records_df.where("page_id = 7").select("payload")),
        [(warc_like_html.encode(),)],
    )
    expected = [
        (
            page_id,
            len(payload),
            sha256(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(collect_tuples(resolve_revisits(records_df).drop("url")), expected)


def test_packages_open_with_standard_tools_and_support_range_reads(spark, tmp_path):
    rows = [
        (page_id, f"http://site.test/{page_id}", random_text(page_id, 50))
        for page_id in range(60)
    ]
    manifest_df = write_test_archives(spark, rows, tmp_path / "crawl")
    for path, record_count in collect_tuples(manifest_df):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == record_count
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(package.read(resource['path']))}"
                )
    records_df = read_archives(manifest_df, range_bytes=1000).select(
        "page_id", "url", "payload"
    )
    assert_same_rows(
        collect_tuples(records_df),
        [(page_id, url, html.encode()) for page_id, url, html in rows],
    )


def test_reads_third_party_package(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: %d"
        % len(block)
    )
    record = header + b"\r\n\r\n" + block + b"\r\n\r\n"
    index_entry = json.dumps(
        {"filename": "plain.warc", "offset": "4", "length": str(len(record))}
    )
    with zipfile.ZipFile(tmp_path / "other crawl.wacz", "w") as package:
        package.writestr("archive/plain.warc", b"skip" + record)
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\ntest,a)/ 2025 {index_entry}\n".encode()),
        )
    records_df = read_archives(find_archives(spark, str(tmp_path)))
    assert collect_tuples(records_df.select("page_id", "record_type", "payload")) == [
        (None, "response", b"abcde")
    ]


def test_corrupt_package_error_includes_path(spark, tmp_path):
    # Synthetic test data, deliberately corrupt.
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(Exception, match="cut.wacz"):
        read_archives(find_archives(spark, str(tmp_path))).count()


@pytest.mark.parametrize(
    "zip64_limit", [zipfile.ZIP64_LIMIT, 10], ids=["classic", "ZIP64"]
)
def test_locates_members_when_zip_comment_contains_eocd_signature(
    monkeypatch, zip64_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "first": b"x" * 40,
        "año/second": b"tiny",
        "empty": b"",
        "last": b"y" * 99,
    }
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as package:
        package.comment = b"PK\x05\x06" + b"z" * 30
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in stream.getvalue()) == (zip64_limit == 10)
    assert extract_members(stream.getvalue()) == contents


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_tuples(
            resolve_revisits(
                read_archives(write_test_archives(spark, [], tmp_path / "none"))
            )
        )
        == []
    )
