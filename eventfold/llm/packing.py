"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, pmod, xxhash64

from eventfold.llm.batches import (
    Batches,
    chunks,
    offsets,
    share,
    concat_ranges,
    to_binary,
)
from eventfold.llm.bin_completion import pack_bins
from eventfold.llm.documents import stash_extra_columns, sanitized_text
from eventfold.llm.tokens import Encoder

# Each shard gets its own task up to this limit; beyond it, shards are assigned round-robin.
MAX_TASKS = 100_000

_PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY"
_SEQUENCES_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    shard_pieces: int = 8192,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and bin-pack the pieces into sequences.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` within the document,
    `length`, `token_ids` (little-endian uint32), `sequence_id` and `offset` within the sequence.
    The rows of each sequence are contiguous and ordered.

    A single shuffle hash-partitions the pieces into shards of up to roughly `shard_pieces`, so each
    shard reflects the corpus's length distribution. Shards are packed by bin completion, with the
    search bounded by `steps_per_piece`. The result is never worse than best-fit decreasing and
    always includes every piece.

    An empty text yields a piece with only the EOS token. Duplicate rows and null ids are packed
    as usual.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = stash_extra_columns(docs).select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    encoder = share(docs.sparkSession, Encoder(tokenizer_path, eos_token_id))
    # Each token covers at least one byte, so byte length is an upper bound on the token count.
    max_pieces = texts.agg(F.sum(ceil((octet_length("text") + 1) / capacity))).first()[
        0
    ]
    n_shards = -(-(max_pieces or 1) // shard_pieces)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text"):
            yield _split_into_pieces(
                chunk["doc_id"], *encoder.value.encode(chunk["text"]), capacity
            )

    def pack_shards(batches: Batches) -> Batches:
        for shard, slices in groupby(_split_by_shard(batches), itemgetter(0)):
            next_id = shard * _SEQUENCES_PER_SHARD
            # Pack oversized shards in multiple batches. Only heavily duplicated rows cause them.
            for batch in _rebatch(map(itemgetter(1), slices), 2 * shard_pieces):
                packed = _pack_pieces(batch, capacity, steps_per_piece, next_id)
                next_id = packed["sequence_id"][-1].as_py() + 1
                yield packed

    shard = pmod(xxhash64("doc_id", "piece", "token_ids"), lit(n_shards))
    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("shard", shard)
        .repartitionById(min(n_shards, MAX_TASKS), col("shard").cast("int"))
        .sortWithinPartitions("shard", "doc_id", "piece", "token_ids")
        .mapInArrow(pack_shards, f"{_PIECE_SCHEMA}, sequence_id LONG, offset LONG")
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "token_ids": to_binary(token_ids.astype("<u4"), lengths),
        }
    )


def _split_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        for begin, end in pairwise([*starts, len(shards)]):
            yield int(shards[begin]), batch[begin:end].drop_columns("shard")


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    buffer, remaining = [], batch_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = batch_size
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < batch_size:
        yield pa.concat_batches(buffer)


def _pack_pieces(
    pieces: pa.RecordBatch, capacity: int, steps_per_piece: int, first_id: int
) -> pa.RecordBatch:
    lengths = pieces["length"].to_numpy()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths.tolist()):
        rows_by_length[length].append(row)
    bins = pack_bins(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    order = [rows_by_length[length].pop() for sizes in bins for length in sizes]
    counts = np.array([len(sizes) for sizes in bins])
    starts = offsets(lengths[order])[:-1]
    return (
        pieces.take(order)
        .append_column(
            "sequence_id", np.repeat(first_id + np.arange(len(bins)), counts)
        )
        .append_column(
            "offset", starts - np.repeat(starts[offsets(counts)[:-1]], counts)
        )
    )
