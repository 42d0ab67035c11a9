import numpy as np
import pyarrow as pa
import pytest

from eventfold.llm import search
from eventfold.llm.batches import split_words
from eventfold.llm.queries import most_similar_documents
from eventfold.llm.search import search_bm25
from eventfold.llm.wand import ShardIndex
from tests.llm import plain
from tests.llm.corpus import documents, random_text, collect_sorted


def assert_same_hits(hits_df, expected):
    actual = collect_sorted(hits_df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def test_hits_match_exhaustive_scoring(spark, corpus):
    queries = [row for row in corpus.rows if row[0] % 100 == 0]
    expected = plain.bm25_top_k(corpus.rows, queries, 10)
    assert len(expected) == 20
    assert_same_hits(most_similar_documents(spark, corpus.folder), expected)


def test_merges_shard_results_exactly_and_breaks_ties_by_id(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 30_000)
    duplicates = [(doc_id, random_text(9)) for doc_id in (None, 5003, 5001, 5001, 5002)]
    rows = sorted(corpus.rows + duplicates, key=lambda row: (row[0] or 0) * 7919 % 1009)
    queries = [*corpus.rows[:40], (5001, random_text(9)), (6000, "wordthatnonehas")]
    queries_df = documents(spark, queries + queries[-3:]).withColumnRenamed(
        "doc_id", "query_id"
    )
    hits_df = search_bm25(documents(spark, rows), queries_df, k=5)
    assert_same_hits(hits_df, plain.bm25_top_k(rows, queries, 5))


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = np.random.RandomState(0)
    samples = [rng.zipf(1.2, rng.randint(5, 300)) % 9000 for _ in range(3000)]
    texts = [" ".join(map(str, word_ids)) for word_ids in samples]
    words = split_words(pa.array(texts))
    index = ShardIndex(words, np.arange(len(texts)), 1.2, 0.75, words.lengths.mean())
    idf = 2.0**32 * np.log1p(len(texts) / np.bincount(words.codes))
    n_scored = 0
    for row in range(30):
        terms = np.unique(words.codes[words.owners() == row])
        pruned, exhaustive = (
            index.search(terms, idf[terms], k) for k in (10, len(texts) + 1)
        )
        assert pruned.rows.tolist() == exhaustive.rows[:10].tolist()
        n_scored += pruned.n_scored
    assert n_scored < 0.2 * 30 * len(texts)
