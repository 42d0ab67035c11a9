"""Check that the columns expressible in SQL match their reference SQL results."""

import pytest

from eventfold.llm import queries
from eventfold.twins import get_reference_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_sql

CASES = {
    queries.quality_verdicts: "_counts",
    queries.license_labels: "_counts",
    queries.document_likelihoods: "_counts",
    queries.deduplicated_lines: "",
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    expected = run_sql(corpus.folder, get_reference_sql(query, CASES[query]))
    actual = query(spark, corpus.folder).toArrow()
    assert expected.num_rows == len(corpus.rows)
    assert_same_rows(actual.select(range(expected.num_columns)), expected)
