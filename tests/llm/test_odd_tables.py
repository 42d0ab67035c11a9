"""Test the operators and pipeline stages with empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from eventfold.llm.licenses import scan_licenses
from eventfold.llm.line_dedup import drop_repeated_lines
from eventfold.llm.lm_scoring import score_documents
from eventfold.llm.mixing import mix_to_targets, with_keyword_topics
from eventfold.llm.near_dedup import drop_near_duplicates
from eventfold.llm.quality import assess_quality
from eventfold.llm.queries import SUBWORD_VOCABULARY, TOKENIZER
from eventfold.llm.search import search_bm25
from eventfold.llm.token_files import read_token_files, write_token_files
from eventfold.llm.tokens import tokenizer_file
from eventfold.session import map_concurrently
from eventfold.storage import new_folder
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, random_text

ROWS = [
    (1, random_text(1), "en", "web"),
    (1, random_text(1), "en", "web"),
    (2, f"{random_text(1)}\n{random_text(2)} The MIT License.", None, "web"),
    (3, "", "fr", None),
    (4, None, None, None),
    (None, random_text(3), "fr", "books"),
]
INTERNAL_COLUMN_NAMES = (
    "key row node first count counts lines line position dropped words word matches labels score "
    "kept kept_text clean_text n_words n_dropped n_tokens topic tokens weight probability shard "
    "start length offset held_out fingerprint _cell _salt _aside_1 _aside_7 _right_0 KEPT_"
).split() + ["with.dot"]


def round_trip(docs):
    folder = str(new_folder(docs.sparkSession, "tokens"))
    write_token_files(docs, folder, tokenizer_file(TOKENIZER), 2)
    return read_token_files(docs.sparkSession, folder)


def score(docs):
    return score_documents(docs, col("doc_id") == 2, tokenizer_file(SUBWORD_VOCABULARY))


def search_itself(docs):
    return search_bm25(docs, docs.withColumnRenamed("doc_id", "query_id"))


def mix(docs):
    return mix_to_targets(with_keyword_topics(docs))


OPERATORS = [
    round_trip,
    assess_quality,
    scan_licenses,
    drop_near_duplicates,
    score,
    mix,
]
STEPS = {
    **{
        step.__name__: step for step in [*OPERATORS, drop_repeated_lines, search_itself]
    },
    **{
        name: lambda docs, f=stage: f(docs.sparkSession, docs, "")
        for name, stage in STAGES
    },
}


@pytest.mark.parametrize("name", STEPS)
def test_step_ignores_extra_columns_and_handles_empty_input(spark, name):
    docs = documents(spark, ROWS)
    docs_with_extras = docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("extra"))
    )
    inputs = [docs, docs_with_extras, documents(spark, [])]
    results = map_concurrently(spark, lambda df: STEPS[name](df).toArrow(), inputs)
    baseline, with_extras, empty = results
    assert (
        baseline.num_rows > 0
        and empty.num_rows == 0
        and empty.schema.types == baseline.schema.types
    )
    assert_same_rows(with_extras.select(baseline.column_names), baseline)
    for passthrough_column in with_extras.drop_columns(baseline.column_names).columns:
        assert set(passthrough_column.to_pylist()) == {"extra"}
