"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from eventfold.storage import materialize
from eventfold.storage.paths import SharedPath

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]+"
_TERM_DELIMITERS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD), 0)


def extract_terms(text: Column) -> Column:
    """Lowercase ASCII letters and split into terms on non-alphanumeric ASCII characters."""
    spaces = " " * len(_TERM_DELIMITERS)
    normalized = translate(
        text, ascii_uppercase + _TERM_DELIMITERS, ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def constant_array(values: Sequence[object], separator: str = " ") -> Column:
    """Build a constant string array, passing the values to Spark as a single literal."""
    return array_remove(split(lit(separator.join(map(str, values))), separator), "")


def document_key(id_column: str = "doc_id") -> Column:
    """Build a composite `key` that sorts by ID, nulls last.

    A hash of the text distinguishes rows with duplicate or null IDs.
    """
    doc_id = col(id_column).cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    ).alias("key")


def id_from_key(key: Column) -> Column:
    """Extract the original, possibly null, ID from a `document_key`."""
    return when(~key["lacks_id"], key["id"])


def stash_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Rename all but `doc_id`, `text` and `required_cols` to avoid column name collisions."""
    preserved = {"doc_id", "text", *required_cols}
    names = [
        name if name in preserved else f"_aside_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def restore_columns_with_results(
    docs: DataFrame, df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Restore the original columns of `docs` and append the result columns.

    `df` must be derived from `stash_extra_columns(docs)`.
    """
    input_cols = [
        (i, name) for i, name in enumerate(docs.columns) if name.lower() not in results
    ]
    available = set(df.columns)
    source_cols = [
        f"_aside_{i}" if f"_aside_{i}" in available else name for i, name in input_cols
    ]
    # Restore the names in a separate step so a result cannot resolve one as a lateral column alias.
    result_df = df.select(
        *source_cols, *[expr.alias("_result") for expr in results.values()]
    )
    return result_df.toDF(*[name for _, name in input_cols], *results)


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, preventing Spark from inlining them into later filters or lambdas."""
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def settle(df: DataFrame, parent_dir: SharedPath | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return materialize(df, parent_dir)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, parent_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")
