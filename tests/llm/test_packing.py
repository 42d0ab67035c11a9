import random
from collections import Counter, defaultdict
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from eventfold.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from eventfold.llm.packing import pack_documents
from eventfold.llm.queries import TOKENIZER, packed_pieces
from eventfold.llm.tokens import tokenizer_file
from tests.llm import plain
from tests.llm.corpus import documents, random_text, collect_sorted


@cache
def fewest_bins(sizes, capacity, room=0):
    """Return the minimum bin count by brute force over all item orderings."""
    bin_counts = []
    for i, size in enumerate(sizes):
        rest = sizes[:i] + sizes[i + 1 :]
        new_bin = size > room
        bin_counts.append(
            new_bin
            + fewest_bins(rest, capacity, (capacity if new_bin else room) - size)
        )
    return min(bin_counts, default=0)


def assert_valid(bins, sizes, capacity):
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def get_sequence_lengths(pieces_df):
    """Return the piece lengths per sequence, asserting that the pieces are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return list(lengths_by_sequence.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 60) | st.integers(12, 30), max_size=10))
def test_completed_search_is_optimal(sizes):
    bins = pack_bins(sizes, 60, 10**6)
    assert_valid(bins, sizes, 60)
    assert (
        bin_count_lower_bound(sizes, 60)
        <= len(bins)
        == fewest_bins(tuple(sorted(sizes)), 60)
    )


def test_search_outperforms_best_fit_and_uses_it_as_fallback():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(200)]
    sizes = [size for pair in pairs for size in (*pair, 1000 - sum(pair))]
    greedy_bins = best_fit_decreasing(sizes, 1000)
    assert pack_bins(sizes, 1000, 0) == greedy_bins
    for max_steps in (10, 1000, 100 * len(sizes)):
        assert_valid(bins := pack_bins(sizes, 1000, max_steps), sizes, 1000)
    # The sizes were generated by splitting 200 full bins, so the optimum is 200.
    assert len(bins) - 200 < (len(greedy_bins) - 200) / 4


def test_packs_all_pieces_into_minimum_number_of_sequences(spark, corpus):
    expected = []
    for doc_id, text in corpus.rows:
        ids = plain.token_ids(text, 1)
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(chunk), plain.checksum(chunk))
            )
    packed_df = packed_pieces(spark, corpus.folder)
    lengths = [row[3] for row in expected]
    assert collect_sorted(packed_df, *packed_df.columns[:5]) == expected
    assert_valid(bins := get_sequence_lengths(packed_df), lengths, 4096)
    assert len(bins) == bin_count_lower_bound(lengths, 4096)


def test_packs_multiple_shards_when_duplicate_rows_overflow_one(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rows = (
        [(i, random_text(i, i % 40)) for i in range(100)]
        + [(None, "again")] * 150
        + [(7, None)]
    )
    docs_df = documents(spark, rows)
    packed_df = pack_documents(
        docs_df, tokenizer_file(TOKENIZER), 1, capacity=32, shard_pieces=20
    )
    expected = Counter(
        (doc_id, start, plain.as_bytes(ids[start : start + 32]))
        for doc_id, ids in ((doc_id, plain.token_ids(text, 1)) for doc_id, text in rows)
        for start in range(0, len(ids), 32)
    )
    assert (
        Counter(collect_sorted(packed_df, "doc_id", "start", "token_ids")) == expected
    )
    assert_valid(
        get_sequence_lengths(packed_df),
        [len(ids) // 4 for *_, ids in expected.elements()],
        32,
    )
