from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    generate_text,
    table,
    unpacked,
)
from tests.support import row_multiset
from tillhouse.llm import packing
from tillhouse.llm.packing_plan import plan_packing, solve_repeats

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def expand_slots(patterns):
    slots = Counter()
    for pattern in patterns:
        slots.update(
            {length: n * pattern.repeats for length, n in pattern.copies.items()}
        )
    return slots


def validate_and_group_sequences(pieces, max_seq_len):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit `max_seq_len`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for seq_pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in seq_pieces), initial=0)
        assert [
            piece["offset"] for piece in seq_pieces
        ] == offsets and end <= max_seq_len
    return sequences


def test_solve_repeats_satisfies_kkt_conditions():
    combinations = np.array(
        [(6, 0, 0), (5, 1, 0), (4, 2, 0), (4, 1, 1), (3, 3, 0), (3, 2, 1), (2, 2, 2)]
    )
    packing_matrix = np.array(
        [np.bincount(row, minlength=7)[1:] for row in combinations]
    )
    for demand in np.random.default_rng(0).integers(0, 100, (50, 6)):
        repeats = solve_repeats(combinations, demand)
        neg_gradient = packing_matrix @ (demand - repeats @ packing_matrix)
        assert repeats.min() >= 0 and neg_gradient.max() < 1e-6
        assert np.allclose(neg_gradient[repeats > 0], 0, atol=1e-6)


def test_least_squares_finds_perfect_packing_missed_by_longest_first():
    histogram = {51: 600, 48: 300, 30: 300, 27: 600, 22: 900}
    patterns = plan_packing(histogram, 100)
    assert sum(p.repeats for p in patterns) == 900 and all(p.solved for p in patterns)


def test_large_corpus_yields_compact_plan_with_low_padding():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    patterns = plan_packing(histogram, 2048)
    num_sequences = sum(p.repeats for p in patterns)
    assert expand_slots(patterns) == histogram and len(patterns) < 3 * 2048
    assert lengths.sum() * 10**5 / (num_sequences * 2048) > 0.995
    assert sum(p.repeats for p in patterns if p.solved) > 0.8 * num_sequences


@settings(deadline=None, max_examples=200, database=None)
@given(st.data(), st.integers(1, 70), st.integers(1, 4), st.integers(1, 24))
def test_every_piece_gets_exactly_one_slot(data, max_seq_len, depth, num_classes):
    histogram = data.draw(
        st.dictionaries(st.integers(1, max_seq_len), st.integers(1, 10**11))
    )
    patterns = plan_packing(histogram, max_seq_len, depth, num_classes)
    assert expand_slots(patterns) == histogram
    assert all(
        sum(length * n for length, n in p.copies.items()) <= max_seq_len
        for p in patterns
    )


def test_packs_each_token_once_for_edge_case_and_long_texts(
    spark, tokenizer_file, plain_ids
):
    rows = [
        *EDGE_CASE_DOCS,
        (60, generate_text(8000, 1)),
        *((100 + n, generate_text(n, n)) for n in range(60)),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "start", "length", "ids"
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(docs_df, tokenizer_file, 1, 64), 64
    )
    pieces = packed_df.collect()
    encoded = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, *unpacked(p.ids)) for p in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    sequences = validate_and_group_sequences(pieces, 64)
    assert sum(p.length for p in pieces) > 0.99 * 64 * len(sequences)
    for row in packing.assemble_sequences(packed_df, 64, pad_id=300).collect():
        seq_pieces = sequences.pop(row.sequence_id)
        ids = unpacked(b"".join(p.ids for p in seq_pieces))
        assert unpacked(row.ids) == ids + [300] * (64 - len(ids))
        assert list(zip(row.doc_ids, row.lengths)) == [
            (p.doc_id, p.length) for p in seq_pieces
        ]
    assert not sequences


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 7 if n % 2 else 1 + n % 20) for n in range(3000)]
    pieces_df = with_extra_columns(
        table(spark, rows, PIECES_SCHEMA), "salt", "piece", "slot", "offset"
    )
    packed_df = packing.pack_pieces(pieces_df, 20)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert row_multiset(packed_df, "salt", "piece", "slot") == {("extra",) * 3: 3000}
    validate_and_group_sequences(packed_df.collect(), 20)
    assert row_multiset(packed_df) == row_multiset(
        packing.pack_pieces(pieces_df.repartition(5), 20)
    )


def test_partitions_per_length_scale_with_piece_and_token_counts():
    histogram = dict.fromkeys(range(1, 2049), 1000) | {1: 10**12, 2048: 10**10}
    partitions = packing.compute_partitions_per_length(histogram, 2048, 5000)
    num_pieces = sum(histogram.values())
    num_tokens = sum(size * n for size, n in histogram.items())
    for length, count in histogram.items():
        assert count / partitions[length] <= min(num_pieces, num_tokens / length) / 5000
    assert partitions[1:].sum() <= 2 * 5000 + 2048 and set(partitions[2:2048]) == {1}


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 20"):
        plan_packing({length: 1}, 20)


def test_empty_input_yields_no_sequences(spark, tokenizer_file):
    pieces_df = packing.tokenize_and_chunk(
        create_documents_df(spark, []), tokenizer_file, 1, 64
    )
    assert (
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 64), 64, 0).collect()
        == []
    )
