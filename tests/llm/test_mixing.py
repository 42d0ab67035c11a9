import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from eventfold.llm import mixing
from eventfold.llm.mixing import TemperedTarget, mix_to_targets, with_keyword_topics
from eventfold.llm.queries import mixture_draws
from eventfold.operators import salts
from tests.helpers import executed_plan
from tests.llm.corpus import documents, collect_sorted

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "fr": 2},
    "topic": TemperedTarget(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus where one source has half the rows and language depends on source."""
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choice(["web", "web", "web", "books", None, "spam"])
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        rows.append((doc_id, "word " * rng.randint(0, 20), lang, source))
    return documents(spark, rows).withColumn("topic", least(col("doc_id") % 4, lit(2)))


def tokens_by(mixed, column, weight):
    return dict(mixed.groupBy(column).agg(F.sum(col("n_tokens") * weight)).collect())


def test_mixture_matches_all_three_target_marginals(skewed):
    mixed = mix_to_targets(skewed, TARGETS, token_share=0.3)
    token_budget = 0.3 * mixed.agg(F.sum("n_tokens")).first()[0]
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, shares in target_shares.items():
        quotas = {value: share * token_budget for value, share in shares.items()}
        assert tokens_by(mixed, column, col("probability")) == pytest.approx(
            quotas, rel=0.002
        )
        assert tokens_by(mixed, column, col("kept").cast("int")) == pytest.approx(
            quotas, rel=0.12
        )


def test_sample_is_independent_of_partitioning_and_join_strategy(skewed, monkeypatch):
    def sample_doc_ids(docs):
        return collect_sorted(
            mix_to_targets(docs, {"source": TemperedTarget(0.5)}).filter("kept"),
            "doc_id",
        )

    broadcast_sample = sample_doc_ids(skewed)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 0)
    assert sample_doc_ids(skewed.repartition(5)) == broadcast_sample


def test_values_with_many_cells_get_same_probabilities_without_window_functions(
    skewed, monkeypatch
):
    def compute_probabilities():
        mixed = mix_to_targets(skewed, TARGETS, token_share=0.3, max_sweeps=3)
        return dict(collect_sorted(mixed, "doc_id", "probability"))

    window_probabilities = compute_probabilities()
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 2)
    monkeypatch.setattr(mixing, "_CELLS_PER_FILE", 8)
    monkeypatch.delattr(mixing, "Window")
    assert compute_probabilities() == pytest.approx(window_probabilities)


def test_value_below_token_quota_keeps_all_its_documents(spark, caplog):
    rows = [(i, "ab", "en", "large") for i in range(99)] + [
        (None, "a", "en", "small")
    ] * 2
    rows += [(100, None, "en", "small")]
    mixed = mix_to_targets(
        documents(spark, rows), {"source": TemperedTarget(0)}, 0.5, tokens="n_chars"
    )
    assert collect_sorted(
        mixed.filter("source = 'small'"), "n_tokens", "probability", "kept"
    ) == [
        (0, 1.0, True),
        (1, 1.0, True),
        (1, 1.0, True),
    ]
    assert mixed.filter("source = 'large'").first().probability == pytest.approx(
        50 / 198
    )
    assert "misses its targets" in caplog.text


def test_documents_with_same_dominant_keyword_share_a_topic(spark):
    texts = [
        "a a a volcano glacier volcano",
        "harbour volcano " * 2 + "volcano",
        "glacier",
        "a",
    ]
    topics = with_keyword_topics(documents(spark, list(enumerate(texts))), 1000)
    first, second, third, fourth = (
        topic for _, topic in collect_sorted(topics, "doc_id", "topic")
    )
    assert first == second != third and fourth is None


def test_sampling_plan_has_no_shuffle_or_python_udf(spark, corpus):
    draws = mixture_draws(spark, corpus.folder)
    assert draws.count() == len(corpus.rows)
    plan = executed_plan(draws)
    assert not any(node in plan for node in ("ShuffleQueryStage", "Python", "Arrow"))
