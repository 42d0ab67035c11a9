"""Secret classifier features, extracted from a finding's `value`, `path`, `before` and `after`."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
)

from eventfold.llm.documents import (
    with_columns_no_inline,
    stash_extra_columns,
    sanitized_text,
)

_SHORTEST_WORD, _LONGEST_WORD = 3, 8

# Words common in identifiers and placeholders, included regardless of the corpus.
CODE_WORDS = (
    "access",
    "account",
    "admin",
    "api",
    "auth",
    "builder",
    "change",
    "client",
    "config",
    "data",
    "default",
    "dummy",
    "env",
    "example",
    "factory",
    "fake",
    "file",
    "get",
    "handler",
    "here",
    "holder",
    "index",
    "insert",
    "key",
    "lib",
    "local",
    "main",
    "manager",
    "name",
    "none",
    "null",
    "password",
    "path",
    "place",
    "redacted",
    "replace",
    "request",
    "sample",
    "secret",
    "service",
    "set",
    "settings",
    "share",
    "src",
    "string",
    "test",
    "todo",
    "token",
    "user",
    "usr",
    "value",
    "your",
)

# Patterns for the surrounding text, keyed by the type of value they suggest.
_CONTEXT_PATTERNS = {
    "credential": "secret|token|passw|pwd|credential|bearer|auth|private|key",
    "identifier": r"sha\d|md5|hash|digest|checksum|commit|revision|etag|uuid|integrity|(\b|_)id\b",
    "example": "example|sample|dummy|fake|placeholder|replace|public",
}
# Path patterns, keyed by file category.
_PATH_PATTERNS = {
    "test": r"test|spec|fixture|mock|example|sample|docs?/|readme",
    "settings": r"\.env|config|settings|credential|secret|deploy|\.(ya?ml|ini|properties|tf)$",
    "generated": r"lock|\.sum$|checksum|vendor|node_modules|\.min\.|\.(log|svg|map)$",
}


def common_words(docs: DataFrame, n_words: int = 4000) -> list[str]:
    """Return the short words of ASCII letters with the highest document frequency."""
    pattern = (
        rf"(?<![^\s(])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![^\s.,;:!?)])"
    )
    joined = array_join(regexp_extract_all(sanitized_text(), lit(pattern), 0), " ")
    doc_words = stash_extra_columns(docs).select(
        explode(array_distinct(split(_lower(joined), " ")))
    )
    doc_freqs = doc_words.toDF("word").groupBy("word").count().filter(col("word") != "")
    return [word for word, _ in doc_freqs.orderBy(desc("count"), "word").take(n_words)]


def with_features(findings: DataFrame, dictionary: Iterable[str]) -> DataFrame:
    """Add a numeric `features` struct. A null value, path or context is treated as empty."""
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / greatest(length(value), lit(1))

    def matches(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    identifier = regexp_extract(before, r"([\w.-]+)\W*$", 1)
    n_bytes = greatest(length("_letters"), lit(1))
    features = {
        "length": length(value),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "signs": match_rate("[^A-Za-z0-9]"),
        "hex_digits": match_rate("[0-9A-Fa-f]"),
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "vowel_consonant_changes": match_rate("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "doubled_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": _covered_bytes(dictionary) / n_bytes,
        **{
            f"{kind}_path": matches(path, pattern)
            for kind, pattern in _PATH_PATTERNS.items()
        },
        **{
            f"{kind}_{location}": matches(text, pattern)
            for location, text in {
                "name": identifier,
                "before": before,
                "after": after,
            }.items()
            for kind, pattern in _CONTEXT_PATTERNS.items()
        },
        "is_assigned": matches(before, r"""[:=]\s*["']?$"""),
        "is_quoted": matches(before, r"""["']$""") & matches(after, r"""^["']"""),
        "is_before_host": after.startswith("@"),
    }
    feature_struct = struct(
        *[expr.cast("double").alias(key) for key, expr in features.items()]
    )
    # Use binary because `substring` on a string is linear in the start offset.
    value_bytes = _lower(value).cast("binary")
    return with_columns_no_inline(
        findings, _letters=value_bytes, features=feature_struct
    ).drop("_letters")


def _lower(text: Column) -> Column:
    """Lowercase ASCII letters. Avoids `lower`, which loads Unicode case tables on each executor."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def _covered_bytes(dictionary: Iterable[str]) -> Column:
    """Count the bytes of `_letters` that are covered by a dictionary word."""
    words = sorted(
        {*CODE_WORDS, *(word for word in dictionary if re.fullmatch("[a-z]+", word))}
    )
    word_literals = ", ".join(f"'{word}'" for word in words)
    longest_match_lengths = F.expr(
        f"""transform(sequence(1, length(_letters) + 1), start -> coalesce(array_max(filter(
              sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
              n -> start + n <= length(_letters) + 1
                   AND cast(substring(_letters, start, n) AS STRING) IN ({word_literals}))), 0))"""
    )

    def make_state(remaining: Column, covered: Column) -> Column:
        return struct(remaining.alias("ahead"), covered.alias("covered"))

    def merge(acc: Column, match_length: Column) -> Column:
        remaining = greatest(acc["ahead"] - 1, match_length)
        return make_state(remaining, acc["covered"] + (remaining > 0).cast("int"))

    return aggregate(longest_match_lengths, make_state(lit(0), lit(0)), merge)[
        "covered"
    ]
