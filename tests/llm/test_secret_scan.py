"""Tests for secret scanning. All credentials are synthetic test data from a seeded RNG."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit, when

from eventfold.llm.secret_features import common_words, with_features
from eventfold.llm.secret_scan import (
    SecretModel,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.helpers import executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, collect_sorted


def make_synthetic_files(seed, n_files):
    """Generate document rows where even IDs contain a secret and odd IDs a false positive."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_files):
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        key = "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        phrase = "_".join(
            rng.sample(["your", "secret", "value", "here", "insert", "token"], 4)
        )
        path = rng.choice(["src/app.py", "config.yaml", None])
        secrets = [(f'token = "{key}"', path), (f"API_KEY={key}", path)]
        false_positives = [
            (f'commit = "{key}"', path),
            (f'token = "{phrase}"', path),
            (f'token = "{key}"', "tests/fixtures/login.py"),
        ]
        line, path = rng.choice(false_positives if doc_id % 2 else secrets)
        rows.append(
            (doc_id, f"{random_text(doc_id, 3)[:15]} {line} and so on", None, path)
        )
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    candidates_df = find_candidates(
        documents(spark, make_synthetic_files(0, 800)), "source"
    )
    return candidates_df.withColumn(
        "is_secret", when(col("doc_id") > 9, col("doc_id") % 2 == 0)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_secret_model(labelled, max_rows=600, n_trees=15, max_depth=6)


def test_detects_held_out_secrets_and_filters_false_positives(spark, model):
    findings_df = scan_secrets(documents(spark, make_synthetic_files(1, 400)), model)
    misclassified = {
        doc_id for (doc_id,) in collect_sorted(findings_df, "doc_id")
    } ^ set(range(0, 400, 2))
    assert len(misclassified) <= 4
    plan = executed_plan(findings_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "UDF"))


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert SecretModel.load(spark, str(tmp_path / "model.json")) == model


def test_candidates_are_deduplicated_and_include_offset_and_context(spark):
    text = (
        "😀 a_rather_long_key_name = 'hunter22' db://me:s3cret!x@host pwd: letmein1\n"
    )
    text += "Z" * 50_000
    rows = [(None, text), (None, text), (1, None), (2, "nothing to see: here")]
    candidates_df = find_candidates(documents(spark, rows), "source")
    actual = collect_sorted(candidates_df, "start", "value", "before", "after")
    values = [
        "a_rather_long_key_name",
        "hunter22",
        "s3cret!x",
        "letmein1",
        "Z" * 50_000,
    ]
    spans = [(text.index(value), text.index(value) + len(value)) for value in values]
    assert actual == [
        (i, text[i:j], text[max(i - 40, 0) : i], text[j : j + 40]) for i, j in spans
    ]


def test_dictionary_coverage_is_fraction_of_characters_in_corpus_words(spark):
    texts = ["The river, the RIVER and 4x4.", "river bank x_y", "Bank of the river"]
    dictionary = common_words(documents(spark, list(enumerate(texts))), 3)
    assert dictionary == ["river", "bank", "the"]
    values = ["RiverBank", "thermo1234", "qqqq", None]
    candidates_df = spark.createDataFrame(
        [(value, None, None, None) for value in values],
        "value STRING, path STRING, before STRING, after STRING",
    )
    coverage_df = with_features(candidates_df, dictionary).select(
        "value", "features.dictionary_coverage"
    )
    assert dict(coverage_df.collect()) == dict(
        zip(values, [1.0, 0.3, 0.0, 0.0], strict=True)
    )


def test_scan_handles_edge_case_rows_and_column_name_collisions(spark, model):
    colliding_cols = dict.fromkeys(
        "key path value values features probability".split(), lit(1)
    )
    _, text, _, path = make_synthetic_files(2, 1)[0]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *[(None, text, None, path)] * 2])
    findings = collect_sorted(scan_secrets(docs_df.withColumns(colliding_cols), model))
    assert findings == collect_sorted(scan_secrets(docs_df, model))
    assert [row[0] for row in findings].count(None) == 1
    assert scan_secrets(documents(spark, []), model).isEmpty()


def test_training_requires_both_classes(labelled):
    with pytest.raises(ValueError, match="both"):
        train_secret_model(labelled.filter("is_secret"))
