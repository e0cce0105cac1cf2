import random
import re
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    brute_force_components,
    add_typo,
    generate_text,
    table,
)
from tests.support import values
from tillhouse.llm import hamming, simhash
from tillhouse.llm.neighbours import find_hamming_clusters, assign_tiles


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(distance):
    return lambda a, b: (a ^ b).bit_count() <= distance


def generate_nearby_fingerprints(seed, count, bits=64):
    """Generate fingerprints by flipping a few bits of a randomly chosen earlier one.

    This produces transitive chains, dense clusters and pairs just beyond the distance threshold.
    """
    rng = random.Random(seed)
    fingerprints = [random.Random(seed).getrandbits(64)]
    for _ in range(count):
        flipped_bits = rng.sample(range(bits), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("principle", [hamming.pigeonring, hamming.pigeonhole])
@pytest.mark.parametrize(
    "distance, segments",
    [(0, 1), (1, 2), (3, 6), (4, 5), (4, 6), (4, 7), (4, 8), (6, 9)],
)
def test_filter_accepts_exactly_the_differences_within_distance(
    principle, distance, segments
):
    segment_bit_counts = [
        Counter(segment_ids)
        for num_bits in range(distance + 2)
        for segment_ids in combinations_with_replacement(range(segments), num_bits)
    ]
    differences = np.array(
        [
            sum((1 << n) - 1 << 64 * s // segments for s, n in counts.items())
            for counts in segment_bit_counts
        ],
        np.uint64,
    )
    passed = np.zeros(len(differences), bool)
    for probe in principle(distance, segments):
        candidates = np.flatnonzero(differences & np.uint64(sum(probe.equal)) == 0)
        passed[candidates[probe.passing(differences[candidates])]] = True
    assert passed.tolist() == [
        counts.total() <= distance for counts in segment_bit_counts
    ]


def test_chains_prune_false_positives_before_full_distance_check():
    probe = hamming.pigeonring(4, 7)[0]
    random_differences = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    chains_only = hamming.Probe(probe.equal, probe.budgets[:-1])
    assert (
        len(chains_only.passing(random_differences & ~np.uint64(sum(probe.equal)))) < 20
    )


def test_key_length_grows_with_fingerprint_count():
    def min_key_bits(count):
        probes = hamming.select_cheapest_filter(hamming.pigeonring, 4, count)
        return min(sum(probe.equal).bit_count() for probe in probes)

    assert min_key_bits(10**4) < min_key_bits(10**7) < min_key_bits(3 * 10**10) == 32


def test_majority_bits_handles_short_long_and_empty_slices():
    hashes = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    hashes[1000:] = hashes[1000]
    offsets = np.array([0, 0, 1, 3, 258, 258, 1000, 3000, 3000])
    assert hamming.majority_bits(hashes, offsets).tolist() == [
        sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in doc_hashes.tolist()) > len(doc_hashes)
        )
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]


@pytest.mark.parametrize("bits", [64, 27])
def test_component_labels_match_brute_force_for_sparse_and_dense_buckets(bits):
    fingerprints = generate_nearby_fingerprints(bits, 900, bits)
    labels = hamming.label_connected_components(
        np.array(fingerprints, np.uint64), hamming.pigeonring(4, 6)
    )
    components = defaultdict(set)
    for fingerprint, label in zip(fingerprints, labels):
        components[label].add(fingerprint)
    assert {
        fp: components[label] for fp, label in zip(fingerprints, labels)
    } == brute_force_components(fingerprints, within_hamming_distance(4))


def test_tiles_for_skewed_key_are_bounded_and_cover_all_pairs(spark):
    df = table(
        spark, [(n, min(n // 2, 10)) for n in range(320)], "id bigint, kind bigint"
    )
    tiles = values(
        assign_tiles(df, "kind", lit(1), 100).groupBy("tile").agg(collect_list("id"))
    )
    assert max(len(ids) for _, ids in tiles) < 150
    assert {pair for _, ids in tiles for pair in combinations(sorted(ids), 2)} == {
        (a, b)
        for a, b in combinations(range(320), 2)
        if min(a // 2, 10) == min(b // 2, 10)
    }


def test_two_high_weight_rows_are_not_replicated(spark):
    df = table(spark, [(1, 0), (2, 0)], "id bigint, kind bigint")
    first, second = values(assign_tiles(df, "kind", lit(10_000), 100), "tile")
    assert first == second


def test_every_close_pair_shares_a_cluster_when_shards_are_tiled(spark):
    fingerprints = generate_nearby_fingerprints(
        1, 200, 30
    ) + generate_nearby_fingerprints(2, 200)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    points_df = table(spark, enumerate(signed), "id bigint, fingerprint bigint")
    actual = values(
        find_hamming_clusters(
            points_df, len(fingerprints), hamming.pigeonring(4, 6), shard_points=30
        )
    )
    components = brute_force_components(fingerprints, within_hamming_distance(4))
    clusters = defaultdict(set)
    for cluster_id, point_id, min_id in actual:
        clusters[point_id].add(cluster_id)
        assert fingerprints[min_id] in components[fingerprints[point_id]]
    for a, b in combinations(range(len(fingerprints)), 2):
        assert clusters[a] & clusters[b] or not within_hamming_distance(4)(
            fingerprints[a], fingerprints[b]
        )


@pytest.fixture(scope="module")
def corpus():
    """Return a (row, fingerprint, near-duplicate group) tuple for each test document."""
    original = generate_text(900, 1)
    rows = [
        *EDGE_CASE_DOCS,
        (60, generate_text(20_000, 2)),
        (None, original),
        *((400 - n, add_typo(original, n)) for n in range(40)),
        *((500 + n, "Copied  " + generate_text(30, 3)) for n in range(40)),
        (499, "COPIED\t" + generate_text(30, 3)),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    components = brute_force_components(
        set(fingerprints.values()), within_hamming_distance(4)
    )
    return [
        (
            row,
            fingerprints[row[1]],
            frozenset(
                r
                for r in rows
                if fingerprints[r[1]] in components[fingerprints[row[1]]]
            ),
        )
        for row in rows
    ]


def min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    assert max(len({text for _, text in group}) for _, _, group in corpus) > 30
    docs_df = with_extra_columns(
        create_documents_df(spark, [row for row, _, _ in corpus]),
        "fingerprint",
        "doc",
        "first",
    )
    actual = values(simhash.find_near_duplicate_groups(docs_df))
    assert Counter(
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in actual
    ) == Counter(
        (row[0], fingerprint, min_doc_id(group)) for row, fingerprint, group in corpus
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs_df = with_extra_columns(
        create_documents_df(spark, [row for row, _, _ in corpus]),
        "fingerprint",
        "doc",
        "stays",
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    group_by_row = {row: group for row, _, group in corpus}
    rows = values(deduped_df, "doc_id", "text")
    assert Counter(map(group_by_row.get, rows)) == Counter(set(group_by_row.values()))
    assert all(row[0] == min_doc_id(group_by_row[row]) for row in rows)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []
