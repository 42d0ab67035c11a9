"""Exact top-k BM25 search for a batch of queries over a full corpus.

The first pass computes corpus statistics and uses them to weight the query terms. In the second,
each task indexes its documents one shard at a time and runs the queries against the shard, reading
them in blocks from shared storage. Scores use global statistics, so merging the per-shard top k
gives the global top k. Neither documents nor postings are shuffled, and nothing is broadcast.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    log1p,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from eventfold.llm.batches import (
    Batches,
    TokenizedTexts,
    chunks,
    from_binary,
    offsets,
    resolve_filesystem,
    split_words,
    to_binary,
)
from eventfold.llm.documents import (
    document_key,
    id_from_key,
    stash_extra_columns,
    settle,
    extract_terms,
    sanitized_text,
)
from eventfold.llm.wand import ShardIndex
from eventfold.operators.joins import salted_join
from eventfold.storage import temporary_folder

SHARD_BYTES = 12 << 20
_QUERIES_PER_BLOCK = 4096
# Scores are summed in fixed point, as integer multiples of this unit.
_SCORE_UNIT = 2.0**-32
# A query's hits are merged in two stages; the first uses this many groups of partitions.
_MERGE_GROUPS = 1024
# Fields are ordered so that an ascending sort puts the best hit first.
_HIT_FIELDS = "negated_score: DOUBLE, lacks_id: BOOLEAN, id: LONG"
_COUNTS = ("n_holders", "n_uses")


def search_bm25(
    docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top k documents for each row of `queries` (`query_id`, `text`).

    The result has `query_id`, `rank` (1-based), `doc_id` and `score`. Terms are runs of letters and
    digits, with ASCII letters lowercased. Each distinct query term counts once, with IDF weight
    ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are broken by ascending id, nulls last.

    Only documents that share a term with the query are returned, so an empty query has no results.
    Every row of `docs` is a document, including empty and duplicate rows. Queries are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = stash_extra_columns(docs).select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    with temporary_folder(docs.sparkSession, "search") as temp_dir:
        term_stats = settle(_term_statistics(texts), temp_dir)
        n_docs = texts.count()
        n_terms = term_stats.agg(F.sum("n_uses")).first()[0]
        avg_doc_len = n_terms / n_docs if n_terms else 1.0
        weighted = _weight_query_terms(queries, term_stats, n_docs)
        uri = (temp_dir / "queries").uri
        weighted.write.parquet(uri)

        def search_partition(batches: Batches) -> Batches:
            for shard in chunks(batches, "text", SHARD_BYTES):
                words = _split_terms(shard["text"])
                doc_ids = shard["doc_id"]
                index = ShardIndex(
                    words, pc.rank(doc_ids).to_numpy(), k1, b, avg_doc_len
                )
                for block in _query_blocks(uri):
                    yield _search_block(block, index, words.distinct, doc_ids, k)

        key_type = weighted.schema["key"].dataType.simpleString()
        hits = texts.mapInArrow(
            search_partition, f"key {key_type}, hits ARRAY<STRUCT<{_HIT_FIELDS}>>"
        )
        return settle(_merge_top_k(hits, k))


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split an Arrow array of texts into the same terms as `extract_terms`."""
    byte_map = bytes(
        c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
    ).lower()
    data, lengths = from_binary(texts, "u1")
    normalized = np.frombuffer(data.tobytes().translate(byte_map), np.uint8)
    return split_words(to_binary(normalized, lengths).view(pa.string()))


def _term_statistics(texts: DataFrame) -> DataFrame:
    def count_terms(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text"):
            words = _split_terms(chunk["text"])
            term_doc_keys = np.sort(words.codes.astype(np.int64) << 32 | words.owners())
            doc_freqs = np.bincount(
                term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] >> 32
            )
            term_counts = np.bincount(words.codes)
            yield pa.record_batch(
                [words.distinct, doc_freqs, term_counts], ["term", *_COUNTS]
            )

    counts = texts.select("text").mapInArrow(
        count_terms, "term STRING, n_holders LONG, n_uses LONG"
    )
    return counts.groupBy("term").agg(*[F.sum(name).alias(name) for name in _COUNTS])


def _weight_query_terms(
    queries: DataFrame, term_stats: DataFrame, n_docs: int
) -> DataFrame:
    """Return the IDF-weighted `terms` for each query `key`, dropping terms not in the corpus."""
    texts = (
        stash_extra_columns(queries, "query_id")
        .select(document_key("query_id"), "text")
        .distinct()
    )
    query_terms = texts.select(
        "key", explode(array_distinct(extract_terms(sanitized_text()))).alias("term")
    )
    idf = log1p((n_docs - col("n_holders") + 0.5) / (col("n_holders") + 0.5))
    weighted_term = struct("term", (idf / _SCORE_UNIT).alias("weight"))
    matched_terms = salted_join(
        query_terms, term_stats.drop("n_uses"), ["term"], "inner"
    )
    return matched_terms.groupBy("key").agg(collect_list(weighted_term).alias("terms"))


def _query_blocks(uri: str) -> Batches:
    fs, path = resolve_filesystem(uri)
    for file_info in fs.get_file_info(FileSelector(path)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=fs) as query_file:
                yield from query_file.iter_batches(
                    _QUERIES_PER_BLOCK, use_threads=False
                )


def _search_block(
    block: pa.RecordBatch,
    index: ShardIndex,
    vocabulary: pa.Array,
    doc_ids: pa.Array,
    k: int,
) -> pa.RecordBatch:
    query_terms = block["terms"].flatten()
    term_ids = (
        pc.index_in(query_terms.field("term"), vocabulary).fill_null(-1).to_numpy()
    )
    matched_idx = np.flatnonzero(term_ids >= 0)
    term_ids, weights = (
        term_ids[matched_idx],
        query_terms.field("weight").to_numpy()[matched_idx],
    )
    bounds = np.searchsorted(
        matched_idx, offsets(block["terms"].value_lengths().to_numpy())
    )
    results = [
        index.search(term_ids[i:j], weights[i:j], k) for i, j in pairwise(bounds)
    ]

    ids = doc_ids.take(np.concatenate([result.rows for result in results]))
    scores = np.concatenate([result.scores for result in results]) * _SCORE_UNIT
    hits = pa.StructArray.from_arrays(
        [-scores, ids.is_null(), ids.fill_null(0)], ["negated_score", "lacks_id", "id"]
    )
    hit_offsets = offsets([len(result.rows) for result in results]).astype(np.int32)
    return pa.record_batch(
        {"key": block["key"], "hits": pa.ListArray.from_arrays(hit_offsets, hits)}
    )


def _merge_top_k(shard_hits: DataFrame, k: int) -> DataFrame:
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    merged = (
        shard_hits.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key", "group")
        .agg(top_k)
        .groupBy("key")
        .agg(top_k)
    )
    return merged.select("key", posexplode("hits").alias("place", "hit")).select(
        id_from_key(col("key")).alias("query_id"),
        (col("place") + 1).alias("rank"),
        id_from_key(col("hit")).alias("doc_id"),
        (-col("hit.negated_score")).alias("score"),
    )
