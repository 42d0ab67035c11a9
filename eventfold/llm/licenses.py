"""Detect license names and notices using a positional index of their rarest words.

One pass over the corpus computes the inverse document frequency (IDF) of every template word. Each
template is then indexed by its *anchors*: the rarest words of its first key phrase, with their
offsets. For each document, the scan looks up the anchors it contains, intersects their positions
relative to the phrase start, and verifies the remaining candidates. Anchors are required words, so
the index has no false negatives. Matching uses only row-level DataFrame functions, and documents
are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from eventfold.llm.documents import (
    with_columns_no_inline,
    constant_array,
    stash_extra_columns,
    extract_terms,
    sanitized_text,
    restore_columns_with_results,
)
from eventfold.llm.license_templates import TEMPLATES, Template


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_anchors: int = 3,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add `n_words`, license `matches`, their sorted distinct `labels` and the top `score` (or 0).

    Each match has a `start` (the zero-based word offset of its first key phrase), `template`,
    `label` and `score`. All key phrases must match exactly, with later ones falling in a window of
    the template's length plus some slack. The window must cover at least `min_coverage` of the
    template's words, weighted by IDF. The score is that coverage times the template's confidence.

    Rows are scanned independently, regardless of ID. Null or empty text has no matches.
    """
    if not templates or n_anchors < 1:
        raise ValueError("a scan needs a template and an anchor")
    df = stash_extra_columns(docs)
    idf = _compute_idf(
        df, sorted({word for template in templates for word in template.words})
    )
    postings = defaultdict(list)
    for template in templates:
        ranked_words = sorted(
            enumerate(template.key_phrases[0]), key=lambda pair: -idf[pair[1]]
        )
        postings[ranked_words[0][1]].append(
            _entry(template, ranked_words[:n_anchors], idf)
        )
    index_keys = constant_array(list(postings))
    index = map_from_arrays(index_keys, array(*map(array, postings.values())))

    index_hits = transform(
        array_intersect("words", index_keys), lambda word: index[word]
    )
    entries = flatten(index_hits)
    matches = flatten(
        transform(entries, lambda entry: _find_template_matches(entry, min_coverage))
    )
    scanned_df = with_columns_no_inline(
        df, words=extract_terms(sanitized_text()), matches=sort_array(matches)
    )
    results = {
        "n_words": size("words").cast("long"),
        "matches": col("matches"),
        "labels": sort_array(array_distinct("matches.label")),
        "score": coalesce(array_max("matches.score"), lit(0.0)),
    }
    return restore_columns_with_results(docs, scanned_df, results)


def _compute_idf(df: DataFrame, words: list[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count all documents."""
    terms = array_append(
        array_intersect(extract_terms(sanitized_text()), constant_array(words)), ""
    )
    doc_freqs = dict(
        df.select(explode(terms).alias("word")).groupBy("word").count().collect()
    )
    n_documents = doc_freqs.get("", 0)
    return {
        word: math.log((n_documents + 2) / (doc_freqs.get(word, 0) + 1)) + 1
        for word in words
    }


def _entry(
    template: Template, anchors: list[tuple[int, str]], idf: Mapping[str, float]
) -> Column:
    first_phrase, *later_phrases = template.key_phrases
    words = sorted(set(template.words))
    slack = len(template.words) - sum(map(len, template.key_phrases))
    fields = {
        "name": lit(template.name),
        "label": lit(template.label),
        "confidence": lit(float(template.confidence)),
        "anchors": constant_array([word for _, word in anchors]),
        "offsets": constant_array([offset for offset, _ in anchors]).cast("array<int>"),
        "first_phrase": constant_array(first_phrase),
        "later_phrases": constant_array(
            [f" {' '.join(phrase)} " for phrase in later_phrases], ","
        ),
        "words": constant_array(words),
        "weights": constant_array([idf[word] for word in words]).cast("array<double>"),
        "reach_back": lit(template.n_leading_words + slack),
        "reach_on": lit(len(template.words) - template.n_leading_words + slack),
    }
    return struct(*[expr.alias(name) for name, expr in fields.items()])


def _find_template_matches(entry: Column, min_coverage: float) -> Column:
    """Return all matches of one template in the `words` column."""

    def find_candidate_starts(anchor: Column, offset: Column) -> Column:
        starts = sequence(lit(0), size("words") - 1)
        return F.filter(starts, lambda start: get("words", start + offset) == anchor)

    def matches_first_phrase(start: Column) -> Column:
        return (
            F.slice("words", start + 1, size(entry.first_phrase)) == entry.first_phrase
        )

    def attach_window(start: Column) -> Column:
        window_start = greatest(start - entry.reach_back, lit(0))
        window = F.slice(
            "words", window_start + 1, start + entry.reach_on - window_start
        )
        return struct(start.alias("start"), window.alias("window"))

    def has_later_phrases(candidate: Column) -> Column:
        window_text = concat(lit(" "), array_join(candidate.window, " "), lit(" "))
        return forall(entry.later_phrases, lambda phrase: window_text.contains(phrase))

    def build_match(candidate: Column) -> Column:
        matched_weights = zip_with(
            entry.words,
            entry.weights,
            lambda word, weight: weight
            * array_contains(candidate.window, word).cast("int"),
        )
        return struct(
            candidate.start.alias("start"),
            entry["name"].alias("template"),
            entry.label.alias("label"),
            (
                _array_sum(matched_weights)
                / _array_sum(entry.weights)
                * entry.confidence
            ).alias("score"),
        )

    postings = zip_with(entry.anchors, entry.offsets, find_candidate_starts)
    candidate_starts = aggregate(
        postings,
        lit(None).cast("array<int>"),
        lambda acc, starts: array_intersect(coalesce(acc, starts), starts),
    )
    candidates = transform(
        F.filter(candidate_starts, matches_first_phrase), attach_window
    )
    candidates = F.filter(candidates, has_later_phrases)
    min_score = min_coverage * entry.confidence
    return F.filter(
        transform(candidates, build_match), lambda match: match.score >= min_score
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
