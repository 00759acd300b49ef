"""Round-trip tests for WARC archives. The fake records and file corruption are synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from homesift.llm.warc import list_archives, read_archives, write_archives
from homesift.schemas import PAGES
from tests.helpers import create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import generate_prose, with_clashing_columns


def make_pages_df(spark, rows):
    return create_df(spark, PAGES, (dict(zip(PAGES, row)) for row in rows))


def make_warc_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def read_archive_folder(spark, folder, **options):
    return collect_rows(read_archives(list_archives(spark, str(folder)), **options))


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 257), (True, 257), (True, 1 << 20)]
)
def test_round_trips_payloads_containing_fake_records(
    spark, tmp_path, compress, split_bytes
):
    rng = Random(1)
    fake_record = make_warc_record(b"forged").decode()
    # The last fake record ends where its enclosing record does, so it leads to a real record boundary.
    payloads = [
        "WARC/1.1\r\n" * 50,
        fake_record,
        fake_record * 60,
        f"text\r\n\r\n{fake_record}"[:-4],
    ]
    payloads += [
        fake_record.replace("Length: 6", f"Length: {n}") for n in (10**15, -6, "")
    ]
    html_by_id = dict(
        enumerate(
            [*payloads, *(generate_prose(rng, rng.randrange(300)) for _ in range(20))]
        )
    )
    pages = make_pages_df(
        spark,
        ((n, f"https://site.example/{n}", html) for n, html in html_by_id.items()),
    )

    archives = write_archives(
        pages, f"{tmp_path}/a b", compress=compress, file_bytes=8000
    )
    actual = read_archive_folder(spark, tmp_path / "a b", split_bytes=split_bytes)
    assert archives.count() > 1
    assert sorted((row["page_id"], row["payload"].decode()) for row in actual) == list(
        html_by_id.items()
    )
    assert sorted((Path(row["path"]).name, row["offset"]) for row in actual) == [
        (path.name, offset)
        for path in sorted(tmp_path.glob("a b/pages-*"))
        for offset in plain.iter_record_offsets(path.read_bytes(), compress)
    ]


def test_reads_records_with_many_and_very_long_header_lines(spark, tmp_path):
    header_lines = (
        b"WARC-Concurrent-To: <urn:x>\r\n" * 1000
        + b"Note: "
        + b"x" * 17_000_000
        + b"\r\n"
    )
    large_record = make_warc_record(b"wordy").replace(
        b"Content-Length", header_lines + b"Content-Length"
    )
    (tmp_path / "wordy.warc").write_bytes(large_record + make_warc_record(b"plain"))
    assert sorted(row["payload"] for row in read_archive_folder(spark, tmp_path)) == [
        b"plain",
        b"wordy",
    ]


def test_reads_third_party_files_with_nested_archives(spark, tmp_path):
    nested = gzip.compress(make_warc_record(b"forged")) * 30
    blocks = [b"first", nested, b"", nested + b"\x1f\x8b\x08"]
    members = (
        gzip.compress(make_warc_record(block), compresslevel=0) for block in blocks
    )
    (tmp_path / "stored.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    actual = read_archive_folder(spark, tmp_path, split_bytes=700)
    assert [
        row["payload"] for row in sorted(actual, key=lambda row: row["offset"])
    ] == blocks


@pytest.mark.usefixtures("at_any_scale")
def test_large_duplicate_payloads_become_revisit_records_referring_to_max_id(
    spark, tmp_path
):
    html_by_id = dict.fromkeys(range(-9, 80), "é" * 500) | {
        90: "x" * 999,
        91: "x" * 999,
        92: "y" * 1000,
    }
    pages = make_pages_df(
        spark, ((n, f"u:{n}", html) for n, html in html_by_id.items())
    )
    write_archives(pages, str(tmp_path))
    columns = ("record_type", "refers_to", "payload_bytes", "payload_digest")
    actual = {
        row["page_id"]: tuple(map(row.get, columns))
        for row in read_archive_folder(spark, tmp_path)
    }
    assert actual == {
        n: (
            *(("revisit", 79) if n < 79 else ("response", None)),
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
        )
        for n, html in html_by_id.items()
    }

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")
    )
    assert content.count("é".encode() * 500) == 1
    [original_id] = set(re.findall(rb"WARC-Refers-To: (.*)\r", content))
    assert content.count(b"WARC-Record-ID: " + original_id) == 1


@pytest.mark.parametrize("damaged", [slice(-5, None), slice(700, 705)])
def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path, damaged):
    content = bytearray(make_warc_record(b"x" * 100) * 10)
    del content[damaged]
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="no whole WARC record"):
        read_archives(list_archives(spark, str(tmp_path)), split_bytes=400).collect()


def test_handles_edge_case_rows_and_clashing_columns(spark, tmp_path):
    long_html = "long " * 2_000_000
    rows = [(1, None, None), (2, "a\r\nb: é", ""), (None, "x", long_html)]
    rows += [(3, "u" * 100_000, long_html), (3, "", long_html), (3, "", long_html)]
    write_archives(with_clashing_columns(make_pages_df(spark, rows)), str(tmp_path))
    # An orphan file from a failed task is not listed in the manifest.
    Path(tmp_path, "pages-lost.warc.gz").write_bytes(b"torn")
    actual = read_archive_folder(spark, tmp_path)
    columns = ("page_id", "url", "payload_bytes", "refers_to")
    assert Counter(tuple(map(row.get, columns)) for row in actual) == {
        (1, "about:blank", 0, None): 1,
        (2, "a%0D%0Ab:%20%C3%A9", 0, None): 1,
        (None, "x", len(long_html), 3): 1,
        (3, "u" * 100_000, len(long_html), None): 1,
        (3, "about:blank", len(long_html), None): 2,
    }
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            read_archives(write_archives(make_pages_df(spark, []), str(tmp_path)))
        )
        == []
    )
