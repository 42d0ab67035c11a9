"""Score documents by their probability under a subword model trained on the corpus.

The corpus is read twice. The first pass counts words, so the lattice is evaluated per distinct word
rather than per occurrence. The second pass looks up common words in a broadcast table of bounded
size and shuffles only the rare words to join them with the rest of the vocabulary.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from eventfold.llm.batches import (
    Batches,
    TokenizedTexts,
    chunks,
    offsets,
    share,
    split_words,
)
from eventfold.llm.documents import settle, sanitized_text
from eventfold.llm.lattice import END, Lattice, Pieces
from eventfold.storage import temporary_folder

# A word is common if its fraction of all tokens is at least its row's fraction of this byte budget.
# The fractions sum to 1, so the broadcast table fits the budget and no hot keys reach the join.
COMMON_WORDS_BYTES = 64 << 20
_ROW_BYTES = 32
_LATTICE_BYTES = 1 << 20
# Strength of the prior from the vocabulary's scores, as a total pseudocount of training pieces.
_PRIOR_PIECES = 1000

_PER_TOKEN = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame, held_out: Column, vocabulary_path: str, n_passes: int = 2
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    Tokens are ASCII-lowercased words plus one end-of-text token. The result has `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and two log10
    probabilities: `base_score` from word counts with add-0.5 smoothing, and `score` from the
    subword lattice. The pieces are loaded from a SentencePiece file and stay fixed. Their weights
    are initialized from its scores and fitted with `n_passes` of expectation-maximization.

    Empty text has only the end-of-text token. Rows are treated independently in training and
    scoring, regardless of ID, and a null `held_out` counts as false. If there are no training
    rows, the initial weights are used.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitized_text().alias("text"),
    )
    pieces = Pieces.from_sentencepiece(vocabulary_path)
    pieces_bc = share(spark, pieces)
    with temporary_folder(spark, "scoring") as tmp_dir:
        counts = settle(_count_words(texts_df), tmp_dir)
        totals_df = counts.agg(
            F.sum("n_all"), F.sum("n_train"), count_if(col("n_train") > 0)
        )
        n_all, n_train, n_distinct = (total or 0 for total in totals_df.first())

        weights = pieces.prior
        for _ in range(n_passes):
            piece_counts = (
                _expected_counts(counts, pieces_bc, weights)
                + _PRIOR_PIECES * pieces.prior
            )
            weights = piece_counts / piece_counts.sum()

        smoothed_prob = (col("n_train") + 0.5) / (n_train + 0.5 * (n_distinct + 1))
        row_bytes = octet_length("word") + _ROW_BYTES
        vocab_df = _with_lattice_scores(counts, pieces_bc, weights).select(
            "word",
            (col("n_train") > 0).cast("double").alias("n_known"),
            log10(smoothed_prob).alias("base_score"),
            "score",
            (col("n_all") >= n_all * (row_bytes / COMMON_WORDS_BYTES)).alias(
                "is_common"
            ),
        )
        vocab_df = settle(vocab_df, tmp_dir)
        partial_df = _sum_common_words(texts_df, vocab_df.filter("is_common").toArrow())
        partial_df = settle(
            partial_df.withColumn("row", monotonically_increasing_id()), tmp_dir
        )
        rare_sums_df = (
            partial_df.select("row", explode("rare_words").alias("word"))
            .join(vocab_df.filter("NOT is_common"), "word")
            .groupBy("row")
            .agg(*[F.sum(name).alias(f"rare_{name}") for name in _PER_TOKEN])
        )
        sums = {
            name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _PER_TOKEN
        }
        scored_df = partial_df.join(rare_sums_df, "row", "left").withColumns(sums)
        return settle(
            scored_df.select(
                *["doc_id", "held_out", "n_tokens", col("n_known").cast("long")],
                *[
                    lit(n_train).cast("long").alias("train_tokens"),
                    "base_score",
                    "score",
                ],
            )
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.codes, offsets(words.lengths)[1:], len(words.distinct)),
        words.lengths + 1,
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text"):
            tokens = _tokenize(chunk["text"])
            held_out_by_text = chunk["held_out"].to_numpy(zero_copy_only=False)
            is_held_out = np.repeat(held_out_by_text, tokens.lengths)
            n_all = np.bincount(tokens.codes)
            n_train = n_all - np.bincount(
                tokens.codes[is_held_out], minlength=len(n_all)
            )
            yield pa.record_batch(
                {"word": tokens.distinct, "n_all": n_all, "n_train": n_train}
            )

    counts = texts_df.mapInArrow(
        count_partition, "word STRING, n_all LONG, n_train LONG"
    )
    return counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ("n_all", "n_train")]
    )


def _expected_counts(
    counts: DataFrame, pieces_bc: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts in the training text (E-step), collecting one row per piece."""
    log_weights = np.log(weights)

    def run_e_step(batches: Batches) -> Batches:
        expected = np.zeros(len(log_weights))
        for chunk in chunks(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(pieces_bc.value, chunk["word"])
            expected += lattice.expected_counts(
                log_weights, chunk["n_train"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "used": expected[expected > 0]}
        )

    train_df = counts.filter("n_train > 0").select("word", "n_train")
    totals_df = (
        train_df.mapInArrow(run_e_step, "piece LONG, used DOUBLE")
        .groupBy("piece")
        .sum("used")
    )
    piece_ids, piece_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    return np.bincount(piece_ids, piece_counts, len(weights))


def _with_lattice_scores(
    counts: DataFrame, pieces_bc: Broadcast, weights: np.ndarray
) -> DataFrame:
    log_weights = np.log(weights)

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, "word", _LATTICE_BYTES):
            log_probs = Lattice(pieces_bc.value, chunk["word"]).log_probabilities(
                log_weights
            )
            yield chunk.append_column("score", log_probs / math.log(10))

    return counts.mapInArrow(
        score_partition, "word STRING, n_all LONG, n_train LONG, score DOUBLE"
    )


def _sum_common_words(texts_df: DataFrame, common_words: pa.Table) -> DataFrame:
    """Return each row's partial sums over common words, plus the `rare_words` not yet scored."""
    lookup_bc = share(texts_df.sparkSession, common_words.combine_chunks())

    def sum_partition(batches: Batches) -> Batches:
        lookup = lookup_bc.value
        values = {name: np.append(lookup[name].to_numpy(), 0.0) for name in _PER_TOKEN}
        for chunk in chunks(batches, "text"):
            tokens = _tokenize(chunk["text"])
            # Map rare words to the zero appended after the last common word.
            indices = pc.index_in(tokens.distinct, lookup["word"]).fill_null(
                len(lookup)
            )
            indices = indices.to_numpy()[tokens.codes]
            rare_idx = np.flatnonzero(indices == len(lookup))
            bounds = np.searchsorted(rare_idx, offsets(tokens.lengths)).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                bounds, tokens.distinct.take(tokens.codes[rare_idx])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": tokens.lengths,
                    **{
                        name: tokens.sum_by_text(values[name][indices])
                        for name in _PER_TOKEN
                    },
                    "rare_words": rare_words,
                }
            )

    sums_ddl = ", ".join(f"{name} DOUBLE" for name in _PER_TOKEN)
    schema = f"doc_id LONG, held_out BOOLEAN, n_tokens LONG, {sums_ddl}, rare_words ARRAY<STRING>"
    return texts_df.mapInArrow(sum_partition, schema)
