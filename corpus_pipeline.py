"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return the columns of `documents` and drop any others. Nulls, empty texts and duplicate rows
are handled as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from eventfold.llm.documents import (
    DOCUMENT_COLUMNS,
    read_documents,
    stash_extra_columns,
    settle,
)
from eventfold.llm.line_dedup import drop_repeated_lines
from eventfold.llm.mixing import mix_to_targets, with_keyword_topics
from eventfold.llm.near_dedup import drop_near_duplicates
from eventfold.llm.packing import pack_documents
from eventfold.llm.quality import assess_quality
from eventfold.llm.queries import PACKED_END_ID, TOKENIZER
from eventfold.llm.tokens import tokenizer_file
from eventfold.storage import temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents and individual lines that fail the quality rules."""
    passed = assess_quality(_select_document_columns(docs)).filter("kept")
    return _update_text(passed, "clean_text", "n_removed_lines")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller ID. No documents are dropped."""
    return _update_text(
        drop_repeated_lines(_select_document_columns(docs)), "kept_text", "n_dropped"
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using five-word shingles, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(_select_document_columns(docs))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return _select_document_columns(
        mix_to_targets(with_keyword_topics(_select_document_columns(docs))).filter(
            "kept"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's token IDs, checksum and position."""
    chunks = pack_documents(docs, tokenizer_file(TOKENIZER), PACKED_END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", draw_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for _, stage in upstream_stages:
            docs = settle(stage(spark, docs, sf_dir), temp_dir)
        return settle(final_stage(spark, docs, sf_dir))


def _select_document_columns(df: DataFrame) -> DataFrame:
    return stash_extra_columns(df, *DOCUMENT_COLUMNS).select(*DOCUMENT_COLUMNS)


def _update_text(df: DataFrame, new_text_col: str, removed_count_col: str) -> DataFrame:
    """Update `text` and `n_chars` only for documents that had lines removed."""
    is_changed = col(removed_count_col) > 0
    changes = {"text": col(new_text_col), "n_chars": length(new_text_col).cast("long")}
    updated = {
        c: when(is_changed, expr).otherwise(col(c)) for c, expr in changes.items()
    }
    return _select_document_columns(df.withColumns(updated))
