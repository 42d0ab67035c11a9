import pyarrow.parquet as pq
import pytest

from eventfold.llm.__main__ import main


def test_writes_full_query_result(spark, corpus, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data",
            corpus.folder,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    written_ids = pq.read_table(tmp_path / "verdicts")["doc_id"].to_pylist()
    assert sorted(written_ids) == [doc_id for doc_id, _ in corpus.rows]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "packed_pieces Where each piece" in " ".join(capsys.readouterr().out.split())
