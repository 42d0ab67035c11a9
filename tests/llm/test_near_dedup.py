import random

import numpy as np
import pyarrow as pa

from eventfold.llm import near_links
from eventfold.llm.minhash import MinHash, SequentialTest
from eventfold.llm.near_dedup import drop_near_duplicates, near_duplicates
from eventfold.llm.queries import NEAR_DEDUP_MINHASH, near_copy_groups
from eventfold.operators import salts
from tests.llm import plain
from tests.llm.corpus import documents, random_text, collect_sorted, random_words


def numbered_words(prefix, n_words):
    return " ".join(f"{prefix}-{i}" for i in range(n_words))


def test_groups_match_brute_force_reference(spark, corpus):
    expected = plain.near_duplicate_groups(corpus.rows)
    assert sum(not kept for *_, kept in expected) > 15
    assert collect_sorted(near_copy_groups(spark, corpus.folder)) == expected


def test_small_tiles_handle_large_groups_chains_and_threshold_boundary(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(near_links, "BLOCK_SHINGLES", 8000)
    monkeypatch.setattr(near_links, "_PAIRS_AT_ONCE", 5000)
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 50)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    variants = [random_words(1, 120)]
    for i in range(300):
        edited = list(rng.choice([variants[0], rng.choice(variants)]))
        for position in rng.sample(range(120), rng.randint(1, 5)):
            edited[position] = f"edit{i}"
        variants.append(edited)
    texts = [" ".join(words) for words in variants] + [random_text(2)] * 100
    texts += [
        " ".join(random_words(3, 400)[start : start + 100])
        for start in range(0, 300, 8)
    ]
    # A pair sharing 80 of 100 shingles meets the Jaccard threshold; one sharing 79 does not.
    texts += [
        numbered_words("on", 103),
        numbered_words("on", 83),
        numbered_words("off", 103),
        numbered_words("off", 82),
    ]
    rows = sorted(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    expected = plain.near_duplicate_groups(rows)
    assert (
        collect_sorted(near_duplicates(documents(spark, rows), NEAR_DEDUP_MINHASH))
        == expected
    )


def test_tiles_are_not_split_at_batch_boundaries():
    tiles = [[(-(2**63), 0)] * 3, [(2**63 - 1, 0)], [(2**63 - 1, 1)] * 7, [(5, 1)] * 2]
    buckets, tile_ids = zip(*[row for tile in tiles for row in tile], strict=True)
    rows = pa.record_batch({"bucket": buckets, "tile": tile_ids})
    for batch_size in (1, 2, 4, 20):
        batches = [
            rows[start : start + batch_size]
            for start in range(0, rows.num_rows, batch_size)
        ]
        tile_sizes = [
            n
            for _, bounds in near_links._tile_aligned_batches(batches)
            for n in np.diff(bounds)
        ]
        assert tile_sizes == [len(tile) for tile in tiles]


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)
    pairs = np.arange(1000).reshape(-1, 2)

    def count_retained_pairs(n_shared):
        texts = [
            numbered_words(pair, n_words)
            for pair in range(500)
            for n_words in (100, n_shared)
        ]
        signatures = minhash.sketch(pa.array(texts))[2]
        assert abs((signatures[::2] == signatures[1::2]).mean() - n_shared / 100) < 0.01
        return len(SequentialTest(minhash).survivors(signatures, pairs, band=0))

    assert (count_retained_pairs(80), count_retained_pairs(50)) == (500, 0)
    stricter_min_matches = MinHash(miss_probability=0.01).least_matches()
    assert all(
        stricter > default
        for stricter, default in zip(
            stricter_min_matches, minhash.least_matches(), strict=True
        )
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = random_text(1)
    text_b = random_text(2)
    text_c = random_text(3)
    rows = [(5, text_a), (5, text_a), (5, text_b), (6, text_b), (7, ""), (8, None)]
    rows += [(None, text_a), (None, text_c)]
    assert collect_sorted(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    ) == [
        *[(5, 5, True)] * 3,
        (6, 5, False),
        (7, 7, True),
        (8, 8, True),
        (None, 5, False),
        (None, None, True),
    ]
    deduplicated = collect_sorted(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert deduplicated == [
        *sorted([(5, text_a), (5, text_b)]),
        (7, ""),
        (8, None),
        (None, text_c),
    ]
