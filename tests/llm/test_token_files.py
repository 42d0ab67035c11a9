from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventfold.llm import tokens
from eventfold.llm.queries import TOKENIZER, token_file_index
from eventfold.llm.token_files import read_frames, read_token_files, write_token_files
from eventfold.llm.tokens import Encoder, tokenizer_file
from eventfold.llm.varbyte import decode_varbyte, encode_varbyte
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_sorted

_FRAGMENTS = st.sampled_from(
    [*"ab AZ.,!'s1\n\té İΣ\u0301\u00a0#)", "<|endoftext|>", "'ll"]
)
TEXTS = st.lists(
    st.text(max_size=8) | st.lists(_FRAGMENTS).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(TOKENIZER), 2)


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)[:-1])]


def test_varbyte_separates_control_and_data_bytes():
    control, data = encode_varbyte(np.array([1, 0x0100, 0x030201, 0xFFFFFFFF, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex() == "01" + "0001" + "010203" + "ffffffff" + "ff000000"


@settings(database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(values):
    control, data = encode_varbyte(np.array(values, np.uint32))
    assert decode_varbyte(control, data, len(values)).tolist() == values


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [plain.token_ids(text, 2) for text in texts]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 100)
    encoder = Encoder(tokenizer_file(name), 70_000)
    for text in EDGE_CASE_TEXTS[1:]:
        assert encode_texts(encoder, [text]) == [plain.token_ids(text, 70_000, name)]


def test_token_files_contain_all_documents_in_order(spark, corpus):
    expected, start = [], 0
    for doc_id, text in corpus.rows:
        ids = plain.token_ids(text, 2)
        expected.append((doc_id, start, len(ids), plain.checksum(ids)))
        start += len(ids)
    assert collect_sorted(token_file_index(spark, corpus.folder)) == expected


def test_files_use_global_frequency_ranks_and_are_readable_without_spark(
    spark, corpus, tmp_path
):
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, corpus.rows), output_dir, tokenizer_file(TOKENIZER), 2
    )
    expected_ids = [i for _, text in corpus.rows for i in plain.token_ids(text, 2)]
    counts = Counter(expected_ids)
    rank_to_id = sorted(counts, key=lambda i: (-counts[i], i))
    files = sorted(output_dir.glob("*.svb"))
    stored_ids = []
    for file in files:
        with file.open("rb") as stream:
            stored_ids += [
                rank_to_id[rank]
                for _, _, ranks in read_frames(stream)
                for rank in ranks
            ]
    assert len(files) > 1 and stored_ids == expected_ids
    assert sum(file.stat().st_size for file in files) < 1.7 * len(expected_ids)

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), output_dir, tokenizer_file(TOKENIZER), 2
        )
    files[0].write_bytes(b"")
    with pytest.raises(Exception, match="manifest lists"):
        read_token_files(spark, output_dir).collect()


def test_preserves_duplicate_rows_and_sorts_null_ids_last(spark, tmp_path):
    rows = [(None, "last"), (5, random_text(1)), (-1, None), (5, random_text(1))]
    write_token_files(
        documents(spark, rows), tmp_path / "out", tokenizer_file(TOKENIZER), 2
    )
    actual = collect_sorted(
        read_token_files(spark, tmp_path / "out"), "start", "doc_id", "token_ids"
    )
    expected = [
        (rows[i][0], plain.as_bytes(plain.token_ids(rows[i][1], 2)))
        for i in (2, 1, 3, 0)
    ]
    assert [row[1:] for row in actual] == expected
