"""Cluster near-duplicates using MinHash LSH candidates, Bayesian pruning and exact verification.

Cost scales with documents rather than pairs, even when one cluster is a third of the corpus:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is verified against one *leader*: the node that is most often the best-connected
   member of its buckets. This connects most of each cluster.
3. Remaining pairs that share a bucket but are not known to be connected are verified exhaustively.
   Only this step needs comparisons proportional to the remaining nodes times their bucket sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from eventfold.llm.batches import Batches, chunks, to_binary
from eventfold.llm.documents import (
    document_key,
    id_from_key,
    stash_extra_columns,
    settle,
    sanitized_text,
    restore_columns_with_results,
)
from eventfold.llm.minhash import HASH_TYPE, MinHash
from eventfold.llm.near_links import verified_links
from eventfold.operators.graphs import connected_components
from eventfold.operators.joins import join_on, salted_join
from eventfold.storage import temporary_folder
from eventfold.storage.paths import SharedPath

# Bytes of text per chunk, sized so the shingle hashes stay in the CPU cache while being permuted.
_SKETCH_BYTES = 1 << 20


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component of near-duplicates, and
    `kept` is true when it equals `doc_id`. Texts with no words never match. Rows with duplicate ids
    are compared as usual and are all returned. Null ids sort last.
    """
    doc_id = id_from_key(col("key"))
    component_id = id_from_key(col("first"))
    return _assign_representatives(docs, minhash).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` cluster.

    Ties are broken by text hash. Rows with the same id and text hash are deduplicated.
    """
    representatives = (
        _assign_representatives(docs, minhash)
        .filter(col("key") == col("first"))
        .select("key")
    )
    unique_docs = (
        stash_extra_columns(docs)
        .withColumn("key", document_key())
        .dropDuplicates(["key"])
    )
    return restore_columns_with_results(
        docs, unique_docs.join(representatives.distinct(), "key"), {}
    )


def _assign_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `key`, `n_shingles` and the smallest key in its cluster (`first`)."""
    texts = stash_extra_columns(docs).select(
        document_key(), sanitized_text().alias("text")
    )
    with temporary_folder(docs.sparkSession, "near-copies") as temp_dir:
        sketches = settle(_compute_sketches(texts, minhash), temp_dir)
        non_empty = sketches.filter("n_shingles > 0")
        sketch_aggs = [
            any_value(name).alias(name) for name in ("n_shingles", "signature")
        ]
        nodes = non_empty.groupBy("fingerprint").agg(
            F.min("key").alias("key"), *sketch_aggs
        )
        nodes = settle(
            nodes.withColumn("node", monotonically_increasing_id()), temp_dir
        )

        components = connected_components(
            _build_edges(nodes, texts, minhash, temp_dir), temp_dir
        )
        linked_nodes = settle(
            nodes.select("node", "key").join(components, "node"), temp_dir
        )
        representatives = linked_nodes.groupBy("component").agg(
            F.min("key").alias("first")
        )
        representatives = salted_join(
            linked_nodes.drop("key"), representatives, ["component"], "inner"
        )
        fingerprint_lookup = nodes.join(representatives, "node", "left").select(
            "fingerprint", coalesce("first", "key").alias("first")
        )
        clustered = salted_join(non_empty, fingerprint_lookup, ["fingerprint"], "inner")
        empty = sketches.filter("n_shingles = 0").withColumn("first", col("key"))
        return settle(clustered.unionByName(empty).select("key", "n_shingles", "first"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text", _SKETCH_BYTES):
            sizes, fingerprints, signatures = minhash.sketch(chunk["text"])
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": sizes,
                    "fingerprint": fingerprints,
                    "signature": to_binary(
                        signatures, np.full(len(sizes), minhash.n_hashes)
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles LONG, fingerprint BINARY, signature BINARY"
    return texts.mapInArrow(sketch_batches, schema)


def _build_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, temp_dir: SharedPath
) -> DataFrame:
    """Build edges that yield the same components as verifying every pair in every bucket."""
    members = settle(_shared_buckets(nodes, minhash), temp_dir)
    candidate_nodes = nodes.select("node", "key", "signature").join(
        members, "node", "left_semi"
    )
    candidates = (
        join_on(texts, candidate_nodes, ["key"]).drop("key").dropDuplicates(["node"])
    )
    candidates = settle(candidates, temp_dir)

    star_buckets = settle(_build_star_buckets(members), temp_dir)
    leader_edges = settle(verified_links(star_buckets, candidates, minhash), temp_dir)

    label = coalesce("leader", "node")
    labeled_members = members.join(
        leader_edges.toDF("leader", "node"), "node", "left"
    ).select(
        "bucket",
        "band",
        "node",
        "n_shingles",
        label.alias("side"),
        label.alias("label"),
    )
    remaining_edges = verified_links(
        settle(labeled_members, temp_dir), candidates, minhash
    )
    return leader_edges.union(settle(remaining_edges, temp_dir))


def _shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members of LSH buckets with two or more nodes. `reach` sums a node's bucket sizes."""
    band_bytes = minhash.band_hashes * np.dtype(HASH_TYPE).itemsize
    buckets = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(minhash.n_bands)
    ]
    banded = nodes.select(
        "node", "n_shingles", posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_sizes = banded.groupBy("bucket").count().filter("count > 1")
    total_size = F.sum("count").over(Window.partitionBy("node"))
    return (
        salted_join(banded, bucket_sizes, ["bucket"], "inner")
        .withColumn("reach", total_size)
        .drop("count")
    )


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per leader, with the leader on side 0 and its followers on side 1."""
    leader = F.max(struct("reach", "node", "n_shingles")).alias("leader")
    votes = salted_join(
        members, members.groupBy("bucket").agg(leader), ["bucket"], "inner"
    )
    followers = (
        votes.filter(col("node") != col("leader.node"))
        .groupBy("node", "n_shingles")
        .agg(mode("leader", deterministic=True).alias("leader"))
    )
    endpoints = array(
        struct("leader.node", "leader.n_shingles"), struct("node", "n_shingles")
    )
    star_members = followers.select(
        col("leader.node").alias("bucket"), posexplode(endpoints).alias("side", "end")
    )
    return star_members.distinct().select(
        "bucket",
        lit(0).alias("band"),
        "end.*",
        col("side").cast("long"),
        col("end.node").alias("label"),
    )
