"""CDXJ index for looking up the captures of a URL without scanning the archive.

Each capture is a CDXJ line: a URL key, a timestamp and its location as JSON. Keys start with the
reversed host, so a site and its subdomains sort together. The lines are globally sorted and stored
under `index`:

- `*.cdxj.gz` holds one task's lines in independently compressed blocks;
- `*.idx` is that file's sparse index (directory): each block's first and last key and byte range;
- `parts` is a Parquet manifest of those files and their key ranges, and completes the index.

A lookup binary-searches the directories and reads only the blocks that may contain its keys. A task
holds at most the manifest, one directory and one block in memory.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    trim,
)

from tillhouse.llm.frames import Batch, rows_to_batch, map_batches, sanitize_text
from tillhouse.llm.shared_files import RangeReader, AtomicTaskFile

_PARTS_SCHEMA = "first_key string, last_key string, blocks string, directory string"
_LOCATION_SCHEMA = "filename string, offset bigint, length bigint"
_ENTRY_SCHEMA = (
    f"page_id bigint, url string, digest string, record_type string, {_LOCATION_SCHEMA}"
)

# Matches the host, port, path and query of a URL, all of which are optional.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
_MAX_KEY_SENTINEL = "\U0010ffff"
_BATCH_ROWS = 10_000


def url_key(url: Column) -> Column:
    """The sort key of a URL: "http://blog.example.org/a?x=1" has "org,example,blog)/a?x=1".

    Scheme, user, "www.", default ports, the fragment, case and the order of parameters are ignored.
    """
    normalized = regexp_replace(lower(trim(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, r"^:(80|443)$", ""),
        regexp_replace(path, r"^/?", ")/"),
        regexp_replace(sorted_query, r"^(?=.)", "?"),
    )


def write_index(
    captures_df: DataFrame, archive_dir: str, block_lines: int = 1000
) -> None:
    """Index the captures returned by `write_archive`. Captures without a URL get the key ")/".

    The sort key includes the capture's location, so a hot URL is spread across many partitions.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        blocks = _iter_chunks(_iter_rows(batches), block_lines)
        if (first_block := next(blocks, None)) is None:
            return
        entries = []
        with AtomicTaskFile(f"{archive_dir}/index", ".cdxj.gz") as blocks_file:
            for block in chain([first_block], blocks):
                lines = "".join(f"{key} {rest}\n" for key, rest in block)
                byte_range = blocks_file.append(
                    gzip.compress(lines.encode(), 6, mtime=0)
                )
                entries.append((block[0][0], block[-1][0], *byte_range))
        with AtomicTaskFile(f"{archive_dir}/index", ".idx") as directory_file:
            directory_file.append(
                "".join("{} {} {} {}\n".format(*entry) for entry in entries).encode()
            )
        part = entries[0][0], entries[-1][1], blocks_file.name, directory_file.name
        yield rows_to_batch([part], "first_key", "last_key", "blocks", "directory")

    entry_json = to_json(
        struct(*(name for name in captures_df.columns if name != "date"))
    )
    lines_df = captures_df.select(
        url_key(col("url")).alias("key"),
        concat_ws(" ", translate("date", "-:TZ", ""), entry_json).alias("rest"),
    )
    sorted_df = lines_df.repartitionByRange("key", "rest").sortWithinPartitions(
        "key", "rest"
    )
    map_batches(sorted_df, write_partition, _PARTS_SCHEMA).write.parquet(
        f"{archive_dir}/index/parts"
    )


def find_urls(urls_df: DataFrame, archive_dir: str) -> DataFrame:
    """Return the captures whose key matches that of a value in the `url` column, each once."""
    key = url_key(sanitize_text("url"))
    return _find_key_ranges(
        urls_df.select(key.alias("low")).distinct().withColumn("high", col("low")),
        archive_dir,
    )


def find_prefixes(prefixes_df: DataFrame, archive_dir: str) -> DataFrame:
    """For each distinct value in the `prefix` column, return the captures whose key starts with it.

    "org,example)" matches an entire host, and "org,example," matches all of its subdomains.
    """
    ranges_df = prefixes_df.select(col("prefix").alias("low")).dropna().distinct()
    return _find_key_ranges(
        ranges_df.withColumn("high", concat("low", lit(_MAX_KEY_SENTINEL))), archive_dir
    )


def _find_key_ranges(ranges_df: DataFrame, archive_dir: str) -> DataFrame:
    """Return the captures with keys between `low` and `high`, as input for `read_records`."""
    spark = ranges_df.sparkSession
    part_rows = (
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{archive_dir}/index/parts").collect()
    )
    parts_broadcast = spark.sparkContext.broadcast(sorted(map(tuple, part_rows)))

    def find_parts(requests: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in requests:
            for _, _, blocks_file, directory_file in _find_overlapping_entries(
                parts_broadcast.value, low, high
            ):
                yield directory_file, blocks_file, low, high

    def find_blocks(requests: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(f"{archive_dir}/index") as reader:
            for directory_file, part_requests in groupby(requests, itemgetter(0)):
                entries = [
                    line.split(" ")
                    for line in _decode_lines(reader.read(directory_file))
                ]
                for _, blocks_file, low, high in part_requests:
                    for _, _, offset, length in _find_overlapping_entries(
                        entries, low, high
                    ):
                        yield blocks_file, int(offset), int(length), low, high

    def find_entries(requests: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(f"{archive_dir}/index") as reader:
            for block, block_requests in groupby(requests, itemgetter(0, 1, 2)):
                lines = (
                    line.split(" ", 2)
                    for line in _decode_lines(gzip.decompress(reader.read(*block)))
                )
                entries = [(key, key, entry) for key, _, entry in lines]
                for *_, low, high in block_requests:
                    yield from (
                        (entry,)
                        for _, _, entry in _find_overlapping_entries(entries, low, high)
                    )

    def map_partitions(requests_df: DataFrame, func, schema: str) -> DataFrame:
        column_names = [column.split()[0] for column in schema.split(",")]

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
            return (
                rows_to_batch(chunk, *column_names)
                for chunk in _iter_chunks(func(_iter_rows(batches)), _BATCH_ROWS)
            )

        return map_batches(requests_df, process_batches, schema)

    def cluster_by(requests_df: DataFrame, *keys: str) -> DataFrame:
        return requests_df.hint("rebalance", *keys).sortWithinPartitions(*keys)

    range_schema = "low string, high string"
    matches_df = map_partitions(
        ranges_df, find_parts, f"directory string, blocks string, {range_schema}"
    )
    matches_df = cluster_by(matches_df, "directory")
    matches_df = map_partitions(
        matches_df,
        find_blocks,
        f"blocks string, offset bigint, length bigint, {range_schema}",
    )
    matches_df = map_partitions(
        cluster_by(matches_df, "blocks", "offset"), find_entries, "entry string"
    )
    parsed_entry = from_json(
        "entry", f"{_ENTRY_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
    )
    return matches_df.select(parsed_entry.alias("entry")).select("entry.*")


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted `(first_key, last_key, ...)` entries for those overlapping a range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, start, key=itemgetter(0))]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _iter_chunks(items: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk
