"""Compact binary storage for a tokenized corpus, sorted by document id.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte each.
The output directory contains:

- `ranks/`: Parquet rows of `rank`, `token_id` and `count`, one per vocabulary id;
- `part-<number>.svb`: the documents, in ascending order of file name;
- `manifest/`: Parquet rows of `file`, `n_documents`, `n_tokens`, `n_bytes` and `start`, the number
  of tokens in preceding files. It is written last, so its presence marks the output as complete.

A file is a sequence of frames, all little-endian: `SVB1`, then the numbers of documents, tokens and
data bytes (uint64 each); the document ids (int64), token counts (int64) and null flags (uint8);
then the control bytes and data bytes of the ranks, as described in `varbyte`.
"""

import struct
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from eventfold.llm.batches import (
    Batches,
    chunks,
    from_binary,
    offsets,
    resolve_filesystem,
    share,
    to_binary,
)
from eventfold.llm.documents import (
    document_key,
    id_from_key,
    stash_extra_columns,
    settle,
    sanitized_text,
)
from eventfold.llm.tokens import Encoder
from eventfold.llm.varbyte import decode_varbyte, encode_varbyte
from eventfold.storage import temporary_folder
from eventfold.storage.paths import SharedPath

FRAME_BYTES = 1 << 20
_MAGIC = b"SVB1"
_HEADER = "<4sQQQ"


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each text, append `eos_id` and write to `output_dir`, which must not exist yet.

    The texts are shuffled once and tokenized once. Roughly one file is written per
    `spark.sql.files.maxPartitionBytes` of token ids. An empty text is stored as just `eos_id`.
    Duplicate rows are preserved; ties on document id are broken by text hash, and nulls sort last.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, output_dir)
    if target.exists():
        raise FileExistsError(target.uri)
    encoder = Encoder(tokenizer_path, eos_id)
    with temporary_folder(spark, "tokens") as temp_dir:
        encoded = settle(_encode_in_order(docs, encoder), temp_dir)
        _rank_ids(encoded, encoder).write.parquet(str(target / "ranks"))
        rank_by_id = np.argsort(_ids_by_rank(target)).astype(np.uint32)
        file_stats = _write_files(encoded, encoder.id_type, rank_by_id, target.uri)
        # This unpartitioned window processes only one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("file"))
        manifest = file_stats.withColumn("start", running_total - col("n_tokens"))
        manifest.write.parquet(str(target / "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token stream offset), `n_tokens` and `token_ids`.

    `token_ids` holds the original tokenizer ids as little-endian unsigned 32-bit integers.
    """
    source = SharedPath(spark, input_dir)
    uri = source.uri
    ids_by_rank = _ids_by_rank(source)

    def read_partition(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                for doc_ids, lengths, ranks in read_frames(stream):
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + offsets(lengths)[:-1],
                            "n_tokens": lengths,
                            "token_ids": to_binary(ids_by_rank.take(ranks), lengths),
                        }
                    )
                    start += len(ranks)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} has other tokens than the manifest lists"
                )

    manifest = spark.read.parquet(str(source / "manifest"))
    schema = "doc_id LONG, start LONG, n_tokens LONG, token_ids BINARY"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token ranks of each frame in an open file."""

    def read_array(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    while header := stream.read(struct.calcsize(_HEADER)):
        if len(header) < struct.calcsize(_HEADER) or not header.startswith(_MAGIC):
            raise ValueError("not a frame of a token file")
        _, n_docs, n_tokens, n_bytes = struct.unpack(_HEADER, header)
        doc_ids, lengths, is_null = (
            read_array(dtype, n_docs) for dtype in ("<i8", "<i8", "?")
        )
        control = read_array("u1", (n_tokens + 3) // 4)
        data = read_array("u1", n_bytes)
        yield pa.array(doc_ids, mask=is_null), lengths, decode_varbyte(
            control, data, n_tokens
        )


def _frame(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = encode_varbyte(ranks)
    header = struct.pack(_HEADER, _MAGIC, len(doc_ids), len(ranks), len(data))
    doc_metadata = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<i8"),
    ]
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return b"".join([header, *doc_metadata, is_null, control, data])


def _encode_in_order(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Sort and tokenize documents. `position` is increasing, and consecutive within a partition."""
    shared_encoder = share(docs.sparkSession, encoder)

    def encode_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text"):
            ids = to_binary(*shared_encoder.value.encode(chunk["text"]))
            yield chunk.select(["position", "doc_id"]).append_column("ids", ids)

    ordered = (
        stash_extra_columns(docs)
        .select(document_key(), sanitized_text().alias("text"))
        .orderBy("key")
    )
    position = monotonically_increasing_id().alias("position")
    numbered = ordered.select(position, id_from_key(col("key")).alias("doc_id"), "text")
    return numbered.mapInArrow(
        encode_partition, "position LONG, doc_id LONG, ids BINARY"
    )


def _rank_ids(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    """Rank all vocabulary ids by descending frequency, breaking ties by ascending id."""
    vocab_size = encoder.n_ids
    id_type = encoder.id_type

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chunks(batches, "ids"):
            counts += np.bincount(
                from_binary(chunk["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_tokens, "token_id LONG, count LONG"
    )
    zeros = encoded.sparkSession.range(vocab_size, numPartitions=1).withColumn(
        "count", lit(0)
    )
    counts = (
        partial_counts.union(zeros)
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
    )
    rank = row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
    return counts.select(rank.alias("rank"), "token_id", "count")


def _ids_by_rank(directory: SharedPath) -> np.ndarray:
    ranks = directory.spark.read.parquet(str(directory / "ranks")).toArrow()
    return ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _write_files(
    encoded: DataFrame, id_type: str, rank_by_id: np.ndarray, uri: str
) -> DataFrame:
    """Write one file per contiguous run of positions in a partition and return a row per file.

    Files are committed by rename. Task retries are idempotent: same bytes, same file name.
    """

    def write_partition(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(uri)
        for run_start, run in groupby(_contiguous_runs(batches), itemgetter(0)):
            file_name = f"part-{run_start:019d}.svb"
            temp_path = f"{path}/_draft-{uuid4().hex}"
            entry = {"file": file_name, "n_documents": 0, "n_tokens": 0, "n_bytes": 0}
            with fs.open_output_stream(temp_path) as stream:
                for _, batch in run:
                    ids, lengths = from_binary(batch["ids"], id_type)
                    entry["n_documents"] += len(lengths)
                    entry["n_tokens"] += len(ids)
                    frame = _frame(batch["doc_id"], lengths, rank_by_id.take(ids))
                    entry["n_bytes"] += stream.write(frame)
            fs.move(temp_path, f"{path}/{file_name}")
            yield pa.RecordBatch.from_pylist([entry])

    return encoded.mapInArrow(
        write_partition, "file STRING, n_documents LONG, n_tokens LONG, n_bytes LONG"
    )


def _contiguous_runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield frame-sized batches of consecutive positions, keyed by their run's start position."""
    run_start = next_position = None
    for chunk in chunks(batches, "ids", FRAME_BYTES):
        positions = chunk["position"].to_numpy()
        gaps = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, end in pairwise([0, *gaps, len(positions)]):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, chunk[start:end]
