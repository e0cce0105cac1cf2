from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    brute_force_components,
    add_typo,
    generate_text,
    reverse_some_words,
)
from tests.support import values
from tillhouse.llm import arrays, edits, line_dedup, overlap
from tillhouse.llm.edits import may_be_similar, is_similar, is_similar_batch
from tillhouse.llm.line_dedup import (
    LineMatchConfig,
    drop_repeated_lines,
    line_simhashes,
    normal_forms,
)
from tillhouse.session import changed_settings


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def reference_dedup(rows, config):
    """Deduplicate lines by comparing all pairs. Assumes that document IDs are unique."""
    normalized_lines = sorted(
        {
            normalized
            for _, text in rows
            for normalized in normal_forms(text)
            if normalized
        }
    )

    def is_match(a, b):
        return is_similar(a.decode(), b.decode(), config.min_similarity)

    components = brute_force_components(normalized_lines, is_match)
    seen = set()
    retained_lines = {}
    for doc_id, text in sorted(rows):
        retained_lines[doc_id] = []
        for line, normalized in zip(text.split("\n"), normal_forms(text)):
            if normalized not in seen:
                retained_lines[doc_id].append(line)
                seen |= components.get(normalized, set())
    return {doc_id: "\n".join(lines) for doc_id, lines in retained_lines.items()}


TEXT_SEGMENTS = st.lists(
    st.sampled_from(["a", "b", "é", generate_text(4, 1), generate_text(5, 2)]),
    max_size=9,
)


@settings(deadline=None, max_examples=300, database=None)
@given(TEXT_SEGMENTS.map("".join), TEXT_SEGMENTS.map("".join))
def test_similarity_threshold_matches_edit_distance_exactly(left, right):
    distance = reference_edit_distance(left, right)
    max_length = max(len(left), len(right), 1)
    assert is_similar(left, right, 1 - distance / max_length)
    assert not distance or not is_similar(left, right, 1 - (distance - 1) / max_length)


@settings(deadline=None, max_examples=100, database=None)
@given(TEXT_SEGMENTS.map("".join), TEXT_SEGMENTS.map("".join))
def test_similarity_prefilter_has_no_false_negatives(left, right):
    similarity = 1 - reference_edit_distance(left, right) / max(
        len(left), len(right), 1
    )
    passed = may_be_similar(
        [left, right, "x" * 200], [right, left, "y" * 200], similarity
    )
    assert passed.tolist() == [True, True, similarity == 0]


@settings(deadline=None, max_examples=100, database=None)
@given(
    TEXT_SEGMENTS.map("".join),
    st.lists(TEXT_SEGMENTS.map("".join), min_size=1, max_size=8),
)
def test_batch_similarity_matches_pairwise_similarity(query, candidates):
    similarity = 1 - reference_edit_distance(query, candidates[-1]) / max(
        len(query), len(candidates[-1]), 1
    )
    candidates = ["?" * 50, *candidates, query]
    expected = [is_similar(query, candidate, similarity) for candidate in candidates]
    assert is_similar_batch(query, candidates, similarity).tolist() == expected


def test_long_lines_are_compared_without_truncation():
    line = generate_text(8000, 1, 8000)
    unrelated_line = generate_text(8000, 2, 8000)
    assert is_similar(line, add_typo(add_typo(line, 1), 2), 0.99)
    assert not is_similar(line, line[:25_000] + unrelated_line[25_000:], 0.8)


def test_line_normalization():
    text = "  Copyright © 2019,  ＡＣＭＥ Inc.\r\n-----\n\nÉté"
    assert normal_forms(text) == [
        "copyright © 0000 acme inc".encode(),
        b"",
        b"",
        "été".encode(),
    ]


def test_simhash_is_independent_of_other_lines_in_batch():
    generated_lines = (generate_text(n * n, n, 10**4).encode() for n in range(1, 90, 8))
    lines = [b"a", b"ab ab ab ab", *generated_lines, b"z"]
    batch_hashes = line_simhashes(lines, 6).tolist()
    assert batch_hashes == [line_simhashes([line], 6)[0] for line in lines]
    assert batch_hashes[1] == line_simhashes([b"ab ab ab ab ab ab ab"], 6)[0]
    assert len(set(batch_hashes)) == len(lines)


@pytest.mark.parametrize("width", [1, 4, 6])
def test_simhash_is_bitwise_majority_of_distinct_shingles(width):
    # Synthetic input with zero bytes that look like padding, and enough shingles to overflow a 16-bit counter.
    random_bytes = np.random.default_rng(0).bytes(140_000)
    lines = [
        b"\0" * 9,
        b"a\0\0",
        random_bytes,
        b"ab" * 40_000,
        *(random_bytes[:n] for n in range(1, 40)),
    ]

    def reference_simhash(line):
        shingles = {
            int.from_bytes(line[n : n + width], "little") << 16
            for n in range(len(line))
        }
        hashes = arrays.splitmix64(np.fromiter(shingles, np.uint64))
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    assert line_simhashes(lines, width).tolist() == list(map(reference_simhash, lines))


@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 70_000])
def test_removing_duplicate_indices_leaves_distinct_values(count):
    hashes = arrays.splitmix64(
        np.random.default_rng(0).integers(0, count // 2 + 1, count, np.uint64)
    )
    duplicate_indices = arrays.repeats(hashes)
    assert sorted(np.delete(hashes, duplicate_indices)) == sorted(set(hashes))
    assert len(duplicate_indices) == count - len(set(hashes))


def test_most_typos_in_forty_word_lines_are_within_max_hamming_distance():
    lines = [generate_text(40, n, 40) for n in range(300)]
    config = LineMatchConfig()
    original_hashes = line_simhashes(
        [line.encode() for line in lines], config.shingle_bytes
    )
    typo_lines = [add_typo(line, n).encode() for n, line in enumerate(lines)]
    typo_hashes = line_simhashes(typo_lines, config.shingle_bytes)
    assert (
        np.bitwise_count(original_hashes ^ typo_hashes) <= config.max_distance
    ).mean() > 0.75


@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(), LineMatchConfig(4, 3, 0.99, shard_points=10, tile_bytes=6000)],
)
def test_deduplication_matches_brute_force_reference(spark, matching):
    footer = generate_text(60, 0, 60)
    first = generate_text(200, 1, 200)
    second = generate_text(200, 2, 200)
    rows = [
        (90 - n, f"{generate_text(50, 10 + n)}\n\n{add_typo(footer, n)}\nPage {n % 10}")
        for n in range(80)
    ]
    # Swapping the halves of a line barely changes its SimHash but gives a large edit distance.
    rows += [
        (1, f"{first} {second}"),
        (2, f"{second} {first}"),
        (3, f"{first} {second}".upper()),
    ]
    result_df = drop_repeated_lines(create_documents_df(spark, rows), matching)
    actual = dict(values(result_df, "doc_id", "text"))
    assert actual == reference_dedup(rows, matching)
    assert (actual[2], actual[3]) == (f"{second} {first}", "")
    assert sum(actual[doc_id].endswith("\n") for doc_id in range(11, 91)) > 30


def test_removes_similar_lines_regardless_of_simhash_distance(spark, monkeypatch):
    # Spread the routes over multiple shuffles, as would happen for a large corpus.
    monkeypatch.setattr(overlap, "_SHUFFLE_ROWS", 1000)
    lines = [
        generate_text(num_words, num_words + n, num_words)
        for num_words in (8, 20, 60, 300)
        for n in range(8)
    ]
    # Synthetic near-duplicates. The last two are exactly at the minimum similarity threshold.
    edited_lines = [
        *(reverse_some_words(line, 8) for line in lines),
        "horse",
        lines[-1][:400] + "x" * 100,
    ]
    original_lines = [*lines, "house", lines[-1][:400]]
    rows = [
        (1, "\n".join(original_lines)),
        (2, "\n".join(edited_lines)),
        (3, reverse_some_words(lines[20], 2)),
    ]
    actual = dict(
        values(drop_repeated_lines(create_documents_df(spark, rows)), "doc_id", "text")
    )
    assert actual == dict(rows) | {2: ""} == reference_dedup(rows, LineMatchConfig())


def make_lines_with_shared_passage(count):
    """Generate synthetic lines that share one passage but differ too much elsewhere to match."""
    return [
        f"{generate_text(20, 0)} {generate_text(20, n)}" for n in range(1, count + 1)
    ]


def build_sketch_table(lines):
    return pa.concat_tables(
        map(pa.table, overlap.compute_sketches(np.arange(len(lines)), lines, 0.8))
    )


def test_shared_passage_does_not_cause_quadratic_candidate_output(spark):
    sketches = build_sketch_table(make_lines_with_shared_passage(300))
    sketches_df = spark.createDataFrame(sketches, overlap.SKETCHES_SCHEMA)
    member_ids = values(
        overlap.find_overlapping_clusters(sketches_df, len(sketches), 0.8, 1000), "id"
    )
    assert len(set(member_ids)) == 300 and len(member_ids) <= 16 * len(sketches)


def test_lines_with_shared_passage_are_rejected_in_batch(monkeypatch):
    lines = make_lines_with_shared_passage(80)
    original_within = edits._within
    calls = []
    monkeypatch.setattr(
        edits, "_within", lambda *args: calls.append(args) or original_within(*args)
    )
    assert list(
        line_dedup._matches([*lines, add_typo(lines[7], 1)], LineMatchConfig())
    ) == [(80, 7)]
    assert len(calls) <= len(lines)


def test_short_lines_with_low_character_overlap_skip_alignment(monkeypatch):
    # Synthetic lines that share only their first word.
    suffixes = np.random.default_rng(0).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (100, 20)
    )
    lines = [f"announcements {''.join(suffix)}" for suffix in suffixes]
    aligned_lines = []

    def spy_may_be_similar(left_lines, *args):
        aligned_lines.extend(left_lines)
        return may_be_similar(left_lines, *args)

    monkeypatch.setattr(overlap, "may_be_similar", spy_may_be_similar)
    sketches = build_sketch_table([*lines, lines[7][:-6] + "012345"])
    tile = sketches.append_column("key", [[0] * 101]).append_column(
        "route", [[0] * 101]
    )
    assert sorted(overlap._cluster_tile(0.8, tile)["id"]) == [7, 100]
    assert 0 < len(aligned_lines) <= len(lines)


@settings(deadline=None, max_examples=100, database=None)
@given(TEXT_SEGMENTS.map("".join), TEXT_SEGMENTS.map("".join))
def test_char_count_filter_has_no_false_negatives(left, right):
    similarity = 1 - reference_edit_distance(left, right) / max(
        len(left), len(right), 1
    )
    strings = [left, "x" * 70_000, "y" * 70_000, right]
    classes = edits.character_classes("".join(strings))
    offsets = arrays.sizes_to_offsets(list(map(len, strings)))
    pairs = np.array([[0, 3, 1], [3, 0, 2]])
    passed = edits.passes_char_count_filter(classes, offsets, pairs, similarity)
    assert passed.tolist() == [True, True, similarity == 0]


def test_pairs_from_small_tiles_are_verified_in_batch(monkeypatch):
    lines = make_lines_with_shared_passage(200)
    original_within = edits._within
    calls = []
    pairs = [
        *zip(lines[:100], lines[100:]),
        *((line, reverse_some_words(line, 8)) for line in lines[:100]),
    ]
    expected = [
        (2 * n + 1, 2 * n) for n, pair in enumerate(pairs) if is_similar(*pair, 0.8)
    ]
    member_type = pa.struct({"id": pa.int64(), "form": pa.string()})
    tiles = pa.array(
        [list(enumerate(p, 2 * n)) for n, p in enumerate(pairs)], pa.list_(member_type)
    )
    monkeypatch.setattr(
        edits, "_within", lambda *args: calls.append(args) or original_within(*args)
    )
    (edges,) = line_dedup._link_matching_lines(
        LineMatchConfig(), iter([pa.record_batch({"forms": tiles})])
    )
    assert list(zip(edges["id"], edges["origin"])) == expected and len(expected) > 50
    assert len(calls) <= 5


@pytest.mark.parametrize("length", [10, 64, 65, 128, 320, 1600])
def test_batch_similarity_is_exact_at_band_boundaries(length):
    # Synthetic text with no repeated characters, so every shift adds its full length to the edit distance.
    line = "".join(map(chr, range(0x4E00, 0x4E00 + length)))
    max_edits = length // 5
    for excess, expected in ((0, True), (1, False)):
        shift = max_edits // 2 + excess
        num_edits = max_edits + excess
        shifted = [line[shift:] + "x" * shift, "x" * shift + line[:-shift]]
        candidates = [
            *shifted,
            line[num_edits:],
            line[:-num_edits],
            "x" * num_edits + line[num_edits:],
        ]
        assert is_similar_batch(line, candidates, 0.8).tolist() == [expected] * 5


def test_sketch_scans_are_shared_across_routes(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_SHUFFLE_ROWS", 1)
    lines = [
        generate_text(num_words, num_words + n, num_words)
        for num_words in (8, 20, 60, 300)
        for n in range(8)
    ]
    # The edited lines are synthetic near-duplicates.
    edited_lines = [reverse_some_words(line, 8) for line in lines]
    bytes_read = []
    original_map_batches = overlap.map_batches

    def spy_map_batches(df, *args):
        bytes_read.append(df.selectExpr("sum(length(sketch))").first()[0] or 0)
        return original_map_batches(df, *args)

    monkeypatch.setattr(overlap, "map_batches", spy_map_batches)
    rows = [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
    actual = dict(
        values(drop_repeated_lines(create_documents_df(spark, rows)), "doc_id", "text")
    )
    assert actual == dict(rows) | {2: ""}
    assert (
        1
        <= sum(bytes_read) / (128 * len(build_sketch_table([*lines, *edited_lines])))
        <= 6
    )


@pytest.mark.parametrize("crowds", [(2, 1000), (2, 2)])
def test_longer_bands_for_hot_keys_find_same_pairs(monkeypatch, crowds):
    monkeypatch.setattr(overlap, "_CROWDS", crowds)
    lines = [
        generate_text(num_words, 100 * num_words + n, num_words)
        for num_words in (8, 20, 60, 300)
        for n in range(8)
    ]
    sketches = build_sketch_table(
        [*lines, *(reverse_some_words(line, 8) for line in lines)]
    )
    actual = set()
    for route in range(16):
        tile = sketches.append_column("key", sketches[f"key{route}"])
        clusters = overlap._cluster_tile(
            0.8, tile.append_column("route", [[route] * len(tile)])
        )
        actual |= set(zip(clusters["cluster"], clusters["id"]))
    assert actual == {(n % len(lines), n) for n in range(2 * len(lines))}


def test_merges_overlapping_clusters_for_verification(spark):
    clusters = {1: [1, 2, 3], 2: [2, 3, 4], 3: [3, 5], 7: [7, 8]}
    rows = [
        (cluster, member) for cluster, members in clusters.items() for member in members
    ]
    merged_df = line_dedup._merge_clusters(
        spark.createDataFrame(rows, "cluster bigint, id bigint")
    )
    expected = [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (7, 7), (7, 8)]
    assert sorted(values(merged_df, "cluster", "id")) == expected


def test_sketches_are_batched_before_shuffle(spark, monkeypatch):
    sketches = build_sketch_table(make_lines_with_shared_passage(300))
    shuffle_row_counts = []
    original_map_groups = overlap.map_groups

    def spy_map_groups(df, *args):
        shuffle_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(overlap, "map_groups", spy_map_groups)
    sketches_df = spark.createDataFrame(sketches, overlap.SKETCHES_SCHEMA).coalesce(2)
    clusters_df = overlap.find_overlapping_clusters(
        sketches_df, len(sketches), 0.8, 1000
    )
    assert len(set(values(clusters_df, "id"))) == 300
    assert 0 < sum(shuffle_row_counts) <= 2 * 16


def test_oversized_sketch_shards_preserve_all_matches(spark):
    lines = [generate_text(30, n, 30) for n in range(6)]
    sketches = build_sketch_table(
        [add_typo(line, n) for line in lines for n in range(20)]
    )
    sketches_df = spark.createDataFrame(sketches, overlap.SKETCHES_SCHEMA)
    edges = set(
        values(overlap.find_overlapping_clusters(sketches_df, len(sketches), 0.8, 3))
    )
    components = brute_force_components(
        range(120), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == {
        n: set(range(n - n % 20, n - n % 20 + 20)) for n in range(120)
    }


@pytest.mark.parametrize("narrow_rows", [0, 1000])
def test_band_pairs_match_brute_force_within_window(monkeypatch, narrow_rows):
    monkeypatch.setattr(overlap, "_NARROW_ROWS", narrow_rows)
    sketches = np.random.default_rng(0).integers(0, 5, (200, 128), np.uint8)
    bands = overlap._bands(3, 0)
    row_indices = np.arange(200)
    pair_batches = overlap._band_pairs(
        sketches, bands, np.minimum(60, 200 - row_indices), row_indices
    )
    assert {pair for batch in pair_batches for pair in zip(*batch)} == {
        (a, b)
        for a in row_indices
        for b in row_indices[a + 1 : a + 60]
        if (sketches[a] == sketches[b])[bands].all(axis=1).any()
    }


@pytest.mark.parametrize("batch_rows", ["1", "3", "1000"])
def test_keeps_first_occurrence_regardless_of_arrow_batch_size(spark, batch_rows):
    duplicate_row = (5, "alpha\nkilo\nalpha\nzulu")
    rows = [
        (None, "kilo\nzulu"),
        duplicate_row,
        (9, "zulu\nalpha"),
        duplicate_row,
        (2, "kilo"),
        (7, ""),
        duplicate_row,
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = values(
            drop_repeated_lines(create_documents_df(spark, rows).coalesce(1)),
            "doc_id",
            "text",
        )
    expected = [(None, ""), (9, ""), (2, "kilo"), (7, ""), *[(5, "alpha\nzulu")] * 3]
    assert Counter(actual) == Counter(expected)


def test_handles_edge_case_rows(spark):
    repeated_lines = "\n".join(["Again and again."] * 20_000)
    rows = [
        *EDGE_CASE_DOCS,
        (60, f"ONE!\n---\nnew\n\n{repeated_lines}\n---"),
        (None, "The least id\nunnamed"),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "doc", "line", "fingerprint", "removed_lines"
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    actual = values(result_df, "doc_id", "text", "removed_lines")
    deduplicated_row = (60, "---\nnew\n\nAgain and again.\n---", 0, *range(5, 20_004))
    assert Counter(
        (doc_id, text, *removed) for doc_id, text, removed in actual
    ) == Counter([*EDGE_CASE_DOCS, deduplicated_row, (None, "unnamed", 0)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert (
        values(drop_repeated_lines(create_documents_df(spark, rows)), "doc_id", "text")
        == rows
    )
