from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, arrow_documents


class Corpus(NamedTuple):
    folder: str
    rows: list[tuple[int, str | None]]


@pytest.fixture(scope="session")
def corpus(test_data, tmp_path_factory):
    """Write the smallest generated corpus plus the edge-case documents, in pseudorandom order."""
    generated = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
    rows = [
        (row["doc_id"] + 1000, row["text"], row["lang"], row["source"])
        for row in generated
    ]
    rows = sorted(rows + EDGE_CASE_ROWS, key=lambda row: row[0] * 7919 % 1009)
    folder = tmp_path_factory.mktemp("corpus")
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            arrow_documents(rows[part::3]), folder / f"documents.parquet/{part}.parquet"
        )
    return Corpus(str(folder), sorted(row[:2] for row in rows))
