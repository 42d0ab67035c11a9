import hashlib

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from eventfold.llm.documents import read_documents
from eventfold.llm.queries import deduplicated_lines, quality_verdicts
from eventfold.twins import get_reference_sql
from tests.llm import plain
from tests.llm.corpus import SCHEMA, run_sql, collect_sorted


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, tmp_path):
    docs_df = read_documents(spark, corpus.folder)
    outputs = {}
    for name, stage in STAGES[:-1]:
        path = tmp_path / name / "documents.parquet"
        stage(spark, docs_df, corpus.folder).write.parquet(str(path))
        docs_df, arrow_table = spark.read.parquet(str(path)), pq.read_table(path)
        assert (arrow_table.column_names, arrow_table.schema.types) == (
            SCHEMA.names,
            SCHEMA.types,
        )
        assert all(
            row["n_chars"] == len(row["text"]) for row in arrow_table.to_pylist()
        )
        outputs[name] = dict(collect_sorted(docs_df, "doc_id", "text"))

    passed_df = quality_verdicts(spark, corpus.folder).filter("kept")
    assert [(doc_id,) for doc_id in outputs["quality_rules"]] == collect_sorted(
        passed_df, "doc_id"
    )

    digests = run_sql(
        tmp_path / "quality_rules", get_reference_sql(deduplicated_lines)
    ).to_pylist()
    assert {row["doc_id"]: row["kept_sha256"] for row in digests} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in outputs["line_dedup"].items()
    }

    groups = plain.near_duplicate_groups(outputs["line_dedup"].items(), width=5)
    assert outputs["near_dedup"] == {
        i: outputs["line_dedup"][i] for i, *_, keep in groups if keep
    }

    assert outputs["mixing"].items() < outputs["near_dedup"].items()
    assert len(outputs["mixing"]) > 0.4 * len(outputs["near_dedup"])

    packed = dict.fromkeys(outputs["mixing"], b"")
    for doc_id, _, ids in collect_sorted(
        run(spark, corpus.folder), "doc_id", "piece", "token_ids"
    ):
        packed[doc_id] += ids
    encoded = {i: plain.token_ids(text, 1) for i, text in outputs["mixing"].items()}
    assert packed == {i: plain.as_bytes(ids) for i, ids in encoded.items()}
