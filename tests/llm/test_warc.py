"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import gzip
import hashlib
import shutil
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, struct

from tests.llm.support import with_extra_columns, create_pages_df, generate_text, table
from tests.support import row_multiset, values
from tillhouse.llm import capture_index, warc
from tillhouse.session import changed_settings

CAPTURE_TIME = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)

PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/{n}", f"<p>{generate_text(10, n)}")
        for n in range(60)
    ),
    *((100 + n, "http://hot.example.com/", f"<p>version {n % 2}") for n in range(40)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://example.org/é ü\r\nWARC-Type: fake",
        "é🙂\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (203, "http://example.org/long", generate_text(100_000, 1)),
    (204, "http://example.org/twice", "the same row twice"),
    (204, "http://example.org/twice", "the same row twice"),
    (None, "http://example.net/unnamed", "<p>version 0"),
]
ORIGINAL_PAGE_IDS = {"<p>version 0": 138, "<p>version 1": 139, "": 201}


def write_test_archive(pages_df, archive_dir, **options):
    captures_df = warc.write_archive(
        pages_df, str(archive_dir), CAPTURE_TIME, **options
    )
    capture_index.write_index(captures_df, str(archive_dir), block_lines=5)
    return str(archive_dir)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = with_extra_columns(
        create_pages_df(spark, PAGES), "payload", "content", "original", "offset"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_test_archive(pages_df, archive_dir, file_bytes=10_000)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, archive):
    captures_df = capture_index.find_urls(create_pages_df(spark, PAGES), str(archive))
    expected = Counter()
    for page_id, _, page in PAGES:
        payload = (page or "").encode()
        original_id = ORIGINAL_PAGE_IDS.get(page or "", page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id,
            *type_and_ref,
            b32encode(hashlib.sha1(payload).digest()).decode(),
            payload,
        ] += 1
    assert (
        row_multiset(warc.read_records(captures_df, str(archive)).drop("url"))
        == expected
    )


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    records, files = [], list(archive.glob("warc/*"))
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *fields = raw_headers.decode("ascii").split("\r\n")
            headers = dict(field.split(": ", 1) for field in fields)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
            assert headers["WARC-Date"] == "2025-03-04T05:06:07Z"
            records.append((headers, remaining[:size]))
            remaining = remaining[size + 4 :]
    assert len(records) == len(PAGES) and len(files) > 2
    responses = {
        h["WARC-Record-ID"]: h for h, _ in records if h["WARC-Type"] == "response"
    }
    revisits = [(h, block) for h, block in records if h["WARC-Type"] == "revisit"]
    assert len(revisits) == 40
    for headers, block in revisits:
        response = responses[headers["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
        assert block.endswith(b"\r\n\r\n")


def test_lookup_reads_only_blocks_with_matching_key_range(spark, archive, tmp_path):
    copy_dir = shutil.copytree(archive, tmp_path / "copy")
    key = "org,example,site3)/10"
    num_intact = 0
    for _, _, blocks_file, block_index_file in values(
        spark.read.parquet(f"{copy_dir}/index/parts")
    ):
        content = bytearray((copy_dir / "index" / blocks_file).read_bytes())
        lines = gzip.decompress(content).splitlines()
        assert lines == sorted(lines)
        for min_key, max_key, offset, length in map(
            str.split, (copy_dir / "index" / block_index_file).open()
        ):
            if min_key <= key <= max_key:
                num_intact += 1
            else:
                # Deliberately corrupt this block so the lookup fails if it reads it.
                content[int(offset) : int(offset) + int(length)] = b"?" * int(length)
        (copy_dir / "index" / blocks_file).write_bytes(content)
    urls_df = table(spark, [("HTTP://www.site3.example.org:80/10#top",)], "url string")
    assert num_intact == 1 and values(
        capture_index.find_urls(urls_df, str(copy_dir)), "page_id"
    ) == [10]


def test_prefix_lookup_handles_hosts_subdomains_and_misses(spark, archive):
    def find_page_ids(*prefixes):
        prefixes_df = table(spark, [(prefix,) for prefix in prefixes], "prefix string")
        return sorted(
            values(capture_index.find_prefixes(prefixes_df, str(archive)), "page_id")
        )

    assert find_page_ids(
        "org,example,", None, "aaa", "zzz", "org,example,site9"
    ) == list(range(60))
    assert find_page_ids("org,example)", "com,") == [
        *range(100, 140),
        202,
        203,
        204,
        204,
    ]


def test_url_key_canonicalizes_urls_to_surt(spark):
    expected_keys = {
        "http://www.Blog.example.org/a?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "https://someone@example.org:443": "org,example)/",
        "example.org.:8080?q": "org,example:8080)/?q",
        "http://[::1]/a b\n": "[::1])/a%20b%20",
        "": ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(values(urls_df.select("url", capture_index.url_key(col("url")))))
        == expected_keys
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")],
    )
    captures_df = warc.write_archive(
        pages_df, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=5
    )
    assert values(captures_df.filter("record_type = 'revisit'"), "page_id") == [3]

    self_referencing_df = captures_df.withColumn(
        "original", struct("filename", "offset", "length")
    )
    with pytest.raises(PythonException, match="does not match its payload digest"):
        warc.read_records(self_referencing_df, str(tmp_path)).collect()


def test_archive_file_names_are_deterministic(spark, tmp_path):
    for attempt in ("first", "second"):
        warc.write_archive(
            create_pages_df(spark, PAGES[:9]), str(tmp_path / attempt), CAPTURE_TIME
        )
    first, second = (
        {f.name for f in tmp_path.glob(f"{a}/warc/*")} for a in ("first", "second")
    )
    assert first == second != set()


def test_empty_archive_can_be_searched_but_not_overwritten(spark, tmp_path):
    archive_dir = write_test_archive(create_pages_df(spark, []), tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_test_archive(create_pages_df(spark, PAGES[:1]), tmp_path)
    captures_df = capture_index.find_urls(
        create_pages_df(spark, PAGES[:1]), archive_dir
    )
    assert warc.read_records(captures_df, archive_dir).collect() == []
