"""Verify candidate pairs from MinHash buckets in tiles of bounded size.

Bucket members are grouped into sides, and only members on different sides are compared. Members
outside the largest side by weight are *probes*. A tile pairs a block of probes with a block of all
members, which distributes a bucket of any size across tasks without materializing a row per pair.
Signatures are shuffled to every tile; texts are joined only for pairs that pass the Bayesian test.
Most tiles have only a few members, so each task processes many tiles per batch.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    expr,
    least,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventfold.llm.batches import Batches, chunks, from_binary, offsets, concat_ranges
from eventfold.llm.minhash import HASH_TYPE, MinHash, SequentialTest
from eventfold.operators.joins import join_on, salted_join

# Approximate block size in shingles. Each member adds a fixed overhead to its shingle count.
BLOCK_SHINGLES = 1 << 18
_MEMBER_SHINGLES = 256
_PAIRS_AT_ONCE = 1 << 18

_TILE = ["bucket", "tile"]
_MEMBER = ["node", "side", "label"]


def verified_links(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return label edges (`a`, `b`) connecting all near-duplicates on different sides of a bucket.

    `members` has `bucket`, `band`, `node`, `n_shingles`, `side` and a `label` that only connected
    nodes share. `candidates` has the `signature` and `text` of each `node`. `a` is the label from
    the lower-numbered side.
    """
    test = SequentialTest(minhash)

    def prune_batches(batches: Batches) -> Batches:
        for batch, bounds in _tile_aligned_batches(chunks(batches, "signature")):
            yield _prune_candidates(batch, bounds, test)

    def verify_batches(batches: Batches) -> Batches:
        for batch, bounds in _tile_aligned_batches(chunks(batches, "text")):
            rows = batch.select([*_MEMBER, "partners", "text"]).to_pylist()
            edges = [
                edge
                for i, j in pairwise(bounds)
                for edge in _verify_pairs(rows[i:j], minhash)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    schema = (
        ", ".join(f"{name} LONG" for name in _TILE + _MEMBER) + ", partners ARRAY<LONG>"
    )
    filtered = _partition_by_tile(_assign_tiles(members, candidates)).mapInArrow(
        prune_batches, schema
    )
    texts = candidates.select("node", col("text").cast("binary"))
    return _partition_by_tile(join_on(filtered, texts, ["node"])).mapInArrow(
        verify_batches, "a LONG, b LONG"
    )


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    def count_blocks(n_members: Column, weight: Column) -> Column:
        return least(n_members, ceil(weight / BLOCK_SHINGLES))

    side_stats = members.groupBy("bucket", "side").agg(
        F.sum(col("n_shingles") + _MEMBER_SHINGLES).alias("weight"),
        F.count("*").alias("size"),
    )
    largest = F.max(struct("weight", "size", "side"))
    size = F.sum("size")
    weight = F.sum("weight")
    grids = side_stats.groupBy("bucket").agg(
        largest["side"].alias("main_side"),
        count_blocks(size - largest["size"], weight - largest["weight"]).alias(
            "n_rows"
        ),
        count_blocks(size, weight).alias("n_columns"),
    )
    members_to_compare = salted_join(
        members, grids.filter("n_rows > 0"), ["bucket"], "inner"
    )
    with_signatures = join_on(
        members_to_compare, candidates.select("node", "signature"), ["node"]
    )

    n_rows = col("n_rows")
    n_columns = col("n_columns")
    is_probe = col("side") != col("main_side")
    row, column = (pmod(xxhash64("node"), count) for count in (n_rows, n_columns))
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile = explode(
        when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    return with_signatures.withColumn("tile", tile).select(
        *_TILE,
        *_MEMBER,
        "band",
        "signature",
        is_probe.alias("is_probe"),
        (is_probe & (expr("tile DIV n_columns") == row)).alias("in_row"),
        (col("tile") % n_columns == column).alias("in_column"),
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE).sortWithinPartitions(*_TILE)


def _tile_aligned_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so no tile spans batches, yielding each batch with its tile offsets."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        changes = np.diff(combined["bucket"].to_numpy()) | np.diff(
            combined["tile"].to_numpy()
        )
        bounds = np.concatenate([[0], np.flatnonzero(changes) + 1])
        if len(bounds) > 1:
            yield combined[: bounds[-1]], bounds
        buffer = [combined[bounds[-1] :]]
    for last_tile in buffer:
        yield last_tile, np.array([0, last_tile.num_rows])


def _iter_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (probe, candidate) row index pairs within each tile, in chunks of bounded size."""
    nodes, sides, is_probe, in_row, in_column = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "side", "is_probe", "in_row", "in_column")
    )
    probes = np.flatnonzero(in_row)
    candidates = np.flatnonzero(in_column)
    tiles = np.searchsorted(bounds, probes, "right") - 1
    candidate_offsets = candidates.searchsorted(bounds)
    starts = candidate_offsets[tiles]
    counts = np.diff(candidate_offsets)[tiles]
    split_points = np.flatnonzero(np.diff(counts.cumsum() // _PAIRS_AT_ONCE)) + 1
    for chunk in np.split(np.arange(len(probes)), split_points):
        left = np.repeat(probes[chunk], counts[chunk])
        right = candidates[concat_ranges(starts[chunk], counts[chunk])]
        # A pair of probes is generated in both orders, so keep only one.
        is_canonical = ~is_probe[right] | (nodes[left] < nodes[right])
        yield np.column_stack([left, right])[
            (sides[left] != sides[right]) & is_canonical
        ]


def _prune_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, test: SequentialTest
) -> pa.RecordBatch:
    """Return the members of pairs that pass the Bayesian test, with each probe's `partners`."""
    nodes = batch["node"].to_numpy()
    bands = batch["band"].to_numpy()
    signatures = from_binary(batch["signature"], HASH_TYPE)[0].reshape(len(nodes), -1)
    passed = [
        test.survivors(signatures, chunk, bands[chunk[:, 0]])
        for chunk in _iter_candidate_pairs(batch, bounds)
    ]
    pairs = np.concatenate(passed)

    partner_offsets = offsets(np.bincount(pairs[:, 0], minlength=len(nodes))).astype(
        np.int32
    )
    partners = pa.ListArray.from_arrays(partner_offsets, nodes[pairs[:, 1]])
    return (
        batch.select(_TILE + _MEMBER)
        .append_column("partners", partners)
        .take(np.unique(pairs))
    )


def _verify_pairs(tile: list[dict], minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    members = {member["node"]: member for member in tile}
    threshold = minhash.exact_threshold
    get_shingles = cache(lambda node: minhash.shingles(members[node]["text"]))
    parents = {member["label"]: member["label"] for member in tile}

    def find_root(node: int) -> int:
        label = members[node]["label"]
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    def are_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= threshold.numerator * union_size
        )

    # Iterate in sorted order so that task retries produce the same edges.
    for node in sorted(members):
        for partner in sorted(members[node]["partners"]):
            if find_root(node) != find_root(partner) and are_similar(
                get_shingles(node), get_shingles(partner)
            ):
                parents[find_root(node)] = find_root(partner)
                a, b = sorted(
                    [members[node], members[partner]], key=lambda member: member["side"]
                )
                yield a["label"], b["label"]
