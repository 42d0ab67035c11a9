"""Ready-made corpus queries. Each takes a session and a folder that holds `documents.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from eventfold.llm.documents import read_documents
from eventfold.llm.license_templates import FAMILY_NAMES
from eventfold.llm.licenses import scan_licenses
from eventfold.llm.line_dedup import drop_repeated_lines
from eventfold.llm.lm_scoring import score_documents
from eventfold.llm.minhash import MinHash
from eventfold.llm.mixing import mix_to_targets, with_keyword_topics
from eventfold.llm.near_dedup import near_duplicates
from eventfold.llm.packing import pack_documents
from eventfold.llm.quality import assess_quality
from eventfold.llm.search import search_bm25
from eventfold.llm.token_files import read_token_files, write_token_files
from eventfold.llm.tokens import tokenizer_file
from eventfold.storage import new_folder

TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
STORED_END_ID = 2
PACKED_END_ID = 1
NEAR_DEDUP_MINHASH = MinHash(shingle_words=4, threshold=0.8)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = str(new_folder(spark, "token-files"))
    docs = read_documents(spark, sf_dir)
    write_token_files(docs, output_dir, tokenizer_file(TOKENIZER), STORED_END_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and filter result."""
    return assess_quality(read_documents(spark, sf_dir)).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "n_removed_lines", "lost_share"],
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's labels and its match positions for four common license families."""
    families = [template.name for template in FAMILY_NAMES]
    matches = F.filter("matches", lambda match: match.template.isin(families))
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(matches).cast("long").alias("n_base"),
        array_min(matches["start"]).cast("long").alias("first_word"),
        array_max(matches["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicates(read_documents(spark, sf_dir), NEAR_DEDUP_MINHASH)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 1
    docs = read_documents(spark, sf_dir)
    return score_documents(docs, is_holdout, tokenizer_file(SUBWORD_VOCABULARY))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each piece's position."""
    docs = read_documents(spark, sf_dir)
    pieces = pack_documents(docs, tokenizer_file(TOKENIZER), PACKED_END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def mixture_draws(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalance by source, language and topic, returning sampling probabilities and outcomes."""
    mixed = mix_to_targets(with_keyword_topics(read_documents(spark, sf_dir)))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of its remaining text."""
    deduplicated = drop_repeated_lines(read_documents(spark, sf_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def most_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 100th document as a query."""
    docs = read_documents(spark, sf_dir)
    queries = docs.select(col("doc_id").alias("query_id"), "text").filter(
        "query_id % 100 = 0"
    )
    return search_bm25(docs, queries, k=10)
