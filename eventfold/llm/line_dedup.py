"""Line-level deduplication across documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from eventfold.llm.documents import (
    WHITE_SPACE,
    with_columns_no_inline,
    document_key,
    id_from_key,
    lower_ascii,
    stash_extra_columns,
    settle,
    sanitized_text,
    restore_columns_with_results,
)
from eventfold.operators.joins import join_on, salted_join
from eventfold.storage import temporary_folder

# Use 128 bits because 64-bit line hashes would collide in a large corpus.
_LINE_HASH = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame,
    max_documents: int = 1,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents, adding `n_lines`, `n_dropped` and `kept_text`.

    Lines are compared after trimming and ASCII lowercasing. A line of at least `min_chars` is
    dropped if it appears in more than `max_documents` documents. With `keep_first`, it is retained
    in the lowest `doc_id` that contains it. Lines are shuffled only as hashes, and the full text
    is shuffled at most once.

    Rows with the same ID count as one document, but all of them are returned. The same applies to
    null IDs, which sort last. Null or empty text counts as one empty line.
    """
    with temporary_folder(docs.sparkSession, "lines") as tmp_dir:
        lines_df = settle(_hashed_lines(docs, min_chars), tmp_dir)
        doc_id = id_from_key(col("key"))
        repeated_hashes_df = (
            lines_df.select(*_LINE_HASH, doc_id.alias("doc_id"))
            .distinct()
            .groupBy(*_LINE_HASH)
            .agg(count("*").alias("n_documents"), F.min("doc_id").alias("first_id"))
            .filter(col("n_documents") > max_documents)
        )
        duplicates_df = salted_join(lines_df, repeated_hashes_df, _LINE_HASH, "inner")
        if keep_first:
            duplicates_df = duplicates_df.filter(~doc_id.eqNullSafe(col("first_id")))
        to_drop_df = settle(
            duplicates_df.groupBy("key").agg(collect_set("position").alias("dropped"))
        )

    keyed_df = stash_extra_columns(docs).withColumn("key", document_key())
    joined_df = with_columns_no_inline(
        join_on(keyed_df, to_drop_df, ["key"], "left"),
        lines=split(sanitized_text(), "\n"),
    )
    dropped_positions = coalesce("dropped", array())
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    results = {
        "n_lines": size("lines").cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
        "kept_text": array_join(
            transform(kept_positions, lambda i: get("lines", i)), "\n"
        ),
    }
    return restore_columns_with_results(docs, joined_df, results)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts_df = stash_extra_columns(docs).select(
        document_key(), sanitized_text().alias("text")
    )
    lines_df = texts_df.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    eligible_df = lines_df.filter(length(trimmed) >= min_chars)
    hashes = [
        xxhash64(lit(seed), "normal").alias(name)
        for seed, name in enumerate(_LINE_HASH)
    ]
    return eligible_df.withColumn("normal", lower_ascii(trimmed)).select(
        "key", "position", *hashes
    )
