import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from eventfold.llm import lm_scoring
from eventfold.llm.lattice import END, Lattice, Pieces
from eventfold.llm.lm_scoring import score_documents
from eventfold.llm.queries import SUBWORD_VOCABULARY
from eventfold.llm.tokens import tokenizer_file
from tests.llm import plain
from tests.llm.corpus import documents, random_text, collect_sorted

PIECES = Pieces(
    {b" a": 3, b"a": 5, b"b": 4, b"ab": 2, b"ba": 1, b"aba": 2, "é".encode(): 1}
)
WORDS = ["ababa", END, "b", "aéz", "aaaaaab"]


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def score_rows(spark, rows, held_out, **options):
    vocabulary = tokenizer_file(SUBWORD_VOCABULARY)
    return collect_sorted(
        score_documents(documents(spark, rows), held_out, vocabulary, **options)
    )


def test_forward_backward_matches_brute_force_enumeration():
    expected_log_probs = []
    expected_counts = Counter()
    for frequency, word in enumerate(WORDS, 1):
        paths = list(segmentations(f" {word}".encode() if word else b"\n"))
        path_probs = [PIECES.prior[path].prod() for path in paths]
        expected_log_probs.append(math.log(sum(path_probs)))
        for path, path_prob in zip(paths, path_probs, strict=True):
            for piece_id in path:
                expected_counts[piece_id] += frequency * path_prob / sum(path_probs)
    lattice = Lattice(PIECES, pa.array(WORDS))
    log_weights = np.log(PIECES.prior)
    assert lattice.log_probabilities(log_weights) == pytest.approx(expected_log_probs)
    counts = lattice.expected_counts(log_weights, np.arange(len(WORDS)) + 1)
    assert counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(counts))]
    )


def test_unigram_vocabulary_scores_are_used_unchanged(tmp_path):
    def serialize_piece(piece, probability, piece_type=1):
        """Serialize a piece as a SentencePiece protobuf record. Type 2 is the unknown piece."""
        text = piece.encode()
        score = struct.pack("<f", math.log(probability))
        fields = b"\x0a%c%b\x15%b\x18%c" % (len(text), text, score, piece_type)
        return b"\x0a%c%b" % (len(fields), fields)

    piece_probs = {
        "▁ab": 0.3,
        "▁a": 0.2,
        "▁": 0.1,
        "a": 0.15,
        "b": 0.2,
        "ab": 0.05,
        "z": 1e-12,
    }
    records = [
        serialize_piece("<unk>", 1, piece_type=2),
        *(serialize_piece(*item) for item in piece_probs.items()),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(records))
    pieces = Pieces.from_sentencepiece(tmp_path / "unigram.model")
    (log_prob,) = Lattice(pieces, pa.array(["ab"])).log_probabilities(
        np.log(pieces.prior)
    )
    assert math.exp(log_prob) == pytest.approx(
        0.3 + 0.2 * 0.2 + 0.1 * 0.05 + 0.1 * 0.15 * 0.2
    )


def test_very_long_word_does_not_underflow():
    (log_prob,) = Lattice(PIECES, pa.array(["z" * 70_000])).log_probabilities(
        np.log(PIECES.prior)
    )
    assert log_prob == pytest.approx(70_001 * math.log(PIECES.prior[ord("z")]))


def test_score_is_sum_of_word_log_probabilities_without_training_rows(spark):
    rows = [(1, "The cat"), (1, "The cat"), (2, None), (None, random_text(1))]
    pieces = Pieces.from_sentencepiece(tokenizer_file(SUBWORD_VOCABULARY))
    for (doc_id, text), row in zip(
        rows, score_rows(spark, rows, lit(True)), strict=True
    ):
        tokens = [*plain.words(plain.lower(text)), END]
        log_prob = (
            Lattice(pieces, pa.array(tokens))
            .log_probabilities(np.log(pieces.prior))
            .sum()
        )
        assert row == (
            doc_id,
            True,
            len(tokens),
            0,
            0,
            0.0,
            pytest.approx(log_prob / math.log(10)),
        )


def test_training_favors_held_out_prose_over_junk_for_any_common_word_limit(
    spark, monkeypatch
):
    rows = [(i, random_text(i, 200)) for i in range(40)] + [
        (40, "xq### zzj$$$ 7f3a%%% " * 50)
    ]
    held_out = when(col("doc_id") >= 39, True)
    *_, prose_before, junk_before = score_rows(spark, rows, held_out, n_passes=0)
    after_training = score_rows(spark, rows, held_out)
    assert (
        after_training[-2][-1] > 0.7 * prose_before[-1]
        and after_training[-1][-1] < junk_before[-1]
    )
    for table_bytes in (1, 10_000):
        monkeypatch.setattr(lm_scoring, "COMMON_WORDS_BYTES", table_bytes)
        assert score_rows(spark, rows, held_out) == [
            pytest.approx(row) for row in after_training
        ]
