"""Line-level quality filtering: remove non-prose lines, then score documents by the share removed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    col,
    floor,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from eventfold.llm.batches import TokenizedTexts, chunks, split_words
from eventfold.llm.documents import (
    WHITE_SPACE,
    with_columns_no_inline,
    stash_extra_columns,
    sanitized_text,
    restore_columns_with_results,
)

# A predicate on a trimmed, non-blank line that is true if the line should be removed.
LineRule = Callable[[Column], Column]

_SYMBOL = r"[#*$%&|<>]"
_NOISE_PUNCTUATION = r"[#*$%&<>!?~^]"
_SENTENCE_END = r"""[.!?…。！？؟।]|[:"”»]$"""
_MENU_SEPARATOR = r"[|»›·•]| [>/] "
# Navigation link labels, matched against the whole line.
_LINK_LABELS = (
    "home",
    "menu",
    "search",
    "back",
    "back to top",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "skip to content",
    "sign in",
    "sign up",
    "log in",
    "share",
    "contact us",
    "about us",
    r"page \d+ of \d+",
)
# Site-wide boilerplate phrases. Copyright notices are not listed, as the license scan needs them.
_NOTICES = (
    "uses cookies",
    "use cookies",
    "use of cookies",
    "accept all cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "share this",
    "items in cart",
    "add to cart",
    "click here",
    "lorem ipsum",
)
_MAX_MENU_ITEM_CHARS = 30
_MAX_NOTICE_CHARS = 200
_MIN_NOISE_PUNCTUATION_COUNT = 4
_MAX_NOISE_PUNCTUATION_RATIO = 0.1


def is_navigation(line: Column) -> Column:
    """Match menus or breadcrumbs made of short items, and standalone link labels."""
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
    is_menu = (n_separators >= 2) & (
        length(line) <= _MAX_MENU_ITEM_CHARS * (n_separators + 1)
    )
    is_label = line.rlike(
        rf"(?i)^[^\p{{L}}]*+(?:{'|'.join(_LINK_LABELS)})[^\p{{L}}]*+$"
    )
    return is_menu | ((length(line) <= _MAX_MENU_ITEM_CHARS) & is_label)


def is_boilerplate(line: Column) -> Column:
    """Match short lines containing a boilerplate phrase. Longer lines are treated as prose."""
    return (length(line) <= _MAX_NOTICE_CHARS) & line.rlike(
        rf"(?i)\b(?:{'|'.join(_NOTICES)})\b"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Match lines with no sentence terminator in the second half, or over 10% noise like `!!`."""
    second_half = substring(line, floor(length(line) / 2).cast("int") + 1, length(line))
    n_noise = regexp_count(line, lit(_NOISE_PUNCTUATION))
    is_noisy = (n_noise >= _MIN_NOISE_PUNCTUATION_COUNT) & (
        n_noise > _MAX_NOISE_PUNCTUATION_RATIO * length(line)
    )
    return ~second_half.rlike(_SENTENCE_END) | is_noisy


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Line filters and document-level quality thresholds."""

    line_rules: Mapping[str, LineRule] = field(default_factory=LINE_RULES.copy)
    max_lost_share: float = 0.25
    min_words: int = 50
    max_repeated_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, cleaned text and a `kept` flag to each document, without a shuffle.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in trigrams that occur more than once in the text;
    - `base_failed`: whether the uncleaned text has too few words or too many repeated words;
    - `kept`: whether the text passes the base checks and loses at most `max_lost_share`;
    - `n_removed_lines`, `lost_share` (by characters), `failed_rules` and `clean_text`.

    Blank lines are preserved. Rows are evaluated independently, regardless of id. A null or empty
    text has zero counts and an empty `clean_text`, and fails the minimum word count.
    """

    def evaluate_line(line: Column) -> Column:
        trimmed = btrim(line, lit(WHITE_SPACE))
        failed_rule = when(trimmed == "", lit(None).cast("string"))
        for name, rule in rules.line_rules.items():
            failed_rule = failed_rule.when(rule(trimmed), name)
        return struct(
            line.alias("line"),
            (trimmed != "").alias("has_word"),
            failed_rule.alias("fault"),
        )

    def filter_lines(condition: Callable[[Column], Column]) -> Column:
        return F.filter("lines", condition)["line"]

    count_words_udf = arrow_udf(
        _count_words, ", ".join(f"{name} LONG" for name in _WORD_COUNTS)
    )
    annotated = with_columns_no_inline(
        stash_extra_columns(docs),
        counts=count_words_udf(sanitized_text()),
        lines=transform(split(sanitized_text(), "\n"), evaluate_line),
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    non_blank_lines = filter_lines(lambda line: line.has_word)
    failed_rules = array_compact(col("lines.fault"))
    lost_chars = length(
        array_join(filter_lines(lambda line: line.fault.isNotNull()), "")
    )
    lost_share = lost_chars / greatest(
        length(sanitized_text()) - size("lines") + 1, lit(1)
    )
    results = {
        "n_words": n_words,
        "word_chars": col("counts.word_chars"),
        "n_symbols": col("counts.n_symbols"),
        "n_dup_lines": (
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("long"),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_removed_lines": size(failed_rules).cast("long"),
        "lost_share": lost_share,
        "failed_rules": sort_array(array_distinct(failed_rules)),
        "clean_text": array_join(filter_lines(lambda line: line.fault.isNull()), "\n"),
    }
    return restore_columns_with_results(docs, annotated, results)


_WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


def _count_words(texts: pa.Array) -> pa.Array:
    chunk_counts = []
    for chunk in chunks([pa.record_batch({"text": texts})], "text", 2 << 20):
        words = split_words(chunk["text"])
        n_chars = pc.utf8_length(words.distinct).to_numpy()
        n_symbols = pc.count_substring_regex(words.distinct, _SYMBOL).to_numpy()
        word_metrics = [
            n_chars[words.codes],
            n_symbols[words.codes],
            _in_repeated_window(words),
        ]
        sums = [words.sum_by_text(values).astype(np.int64) for values in word_metrics]
        chunk_counts.append(
            pa.StructArray.from_arrays([words.lengths, *sums], _WORD_COUNTS)
        )
    return pa.concat_arrays(chunk_counts)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    text_indices = words.owners()
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    prefixes = text_indices[starts] * vocab_size + codes[starts]
    suffixes = codes[starts + 1] * vocab_size + codes[starts + 2]
    order = np.lexsort((suffixes, prefixes))
    same_as_next = np.flatnonzero(
        (np.diff(prefixes[order]) == 0) & (np.diff(suffixes[order]) == 0)
    )
    repeated_starts = starts[order[np.concatenate([same_as_next, same_as_next + 1])]]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
