"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into *cells*, one per combination of values. Iterative proportional
fitting (raking; Deming and Stephan, 1940) then scales the cell weights to each column's targets in
turn until they converge. Only DataFrame functions are used, and the documents are not shuffled.
Skewed values with many cells, such as one language across millions of sites, are salted.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from eventfold.functions.names import column
from eventfold.llm.documents import (
    with_columns_no_inline,
    stash_extra_columns,
    settle,
    sanitized_text,
    restore_columns_with_results,
    extract_words,
)
from eventfold.operators.joins import salted_join
from eventfold.operators.salts import Salts
from eventfold.session import map_concurrently
from eventfold.storage import temporary_folder

log = logging.getLogger(__name__)

# Each cell holds just three numbers. Above this limit, use a salted shuffle join instead.
MAX_BROADCAST_CELLS = 1_000_000
_SWEEPS_PER_WRITE = 3
_CELLS_PER_FILE = 1_000_000
_LONG_WORD = r"[^\x20\x09-\x0D]{7,}"


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to `tokens ** exponent`: 1 preserves shares, 0 equalizes them."""

    exponent: float


# Weights need not sum to 1. Unlisted values get zero weight; the `None` key matches null.
Target = Mapping[str | None, float] | TemperedTarget

BALANCED = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.7),
}


@dataclass(frozen=True)
class _Margin:
    """A raking dimension: its column name, target distribution and salts for skewed values."""

    name: str
    target: Target
    salts: Salts


_Materializer = Callable[[DataFrame], DataFrame]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED,
    token_share: float = 0.6,
    tokens: str | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, the calibrated sampling `probability` and a `kept` flag to each row.

    In expectation, kept rows contain `token_share` of all tokens, distributed according to each
    column in `targets`. Tokens are counted as words unless `tokens` names a count column. Sampling
    is without replacement, so a value with too few tokens for its target is kept in full and a
    warning is logged.

    Null is treated as a regular value. Rows with empty text or a null count have zero tokens but
    are still sampled with their cell's probability. Sampling hashes the seed, id and text, so
    reruns and duplicate rows get the same result.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one target, and a token_share above 0 and at most 1"
        )
    token_count = column(tokens) if tokens else size(extract_words(sanitized_text()))
    values = [column(name).cast("string") for name in targets]
    keyed_docs = stash_extra_columns(
        docs, *targets, *filter(None, [tokens])
    ).withColumns(
        {
            "_n_tokens": greatest(token_count.cast("long"), lit(0)),
            "_cell": xxhash64(*values, *[value.isNull() for value in values]),
        }
    )
    spark = docs.sparkSession
    names = [f"value_{i}" for i in range(len(targets))]
    with temporary_folder(spark, "mixing") as temp_dir:
        group_cols = [
            value.alias(name) for value, name in zip(values, names, strict=True)
        ]
        cells = keyed_docs.groupBy("_cell", *group_cols).agg(
            F.sum("_n_tokens").alias("tokens")
        )
        cells = settle(cells, temp_dir)
        salts = map_concurrently(spark, lambda name: Salts(cells, [name]), names)
        margins = list(map(_Margin, names, targets.values(), salts))
        n_cells, n_tokens = cells.agg(count("*"), F.sum("tokens")).first()
        cells_with_quotas = _with_quotas(cells, margins, token_share * (n_tokens or 0))
        initial_cells = cells_with_quotas.withColumn("weight", lit(float(token_share)))
        n_files = n_cells // _CELLS_PER_FILE + 1

        def materialize(df: DataFrame) -> DataFrame:
            return settle(df.repartition(n_files), temp_dir)

        fitted_cells = _rake(initial_cells, margins, tolerance, max_sweeps, materialize)
        probabilities = settle(
            fitted_cells.select("_cell", _probability().alias("_probability"))
        )

    if n_cells <= MAX_BROADCAST_CELLS:
        calibrated = keyed_docs.join(broadcast(probabilities), "_cell", "left")
    else:
        calibrated = salted_join(keyed_docs, probabilities, ["_cell"], "left")
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", sanitized_text()), 11)
        / 2.0**53
    )
    results = {
        "n_tokens": col("_n_tokens"),
        "probability": col("_probability"),
        "kept": draw < col("_probability"),
    }
    return restore_columns_with_results(docs, calibrated, results)


def with_keyword_topics(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add a proxy `topic` to an unlabeled corpus by hash-bucketing the most frequent long word.

    Documents with the same keyword share a topic. Frequency ties go to the word with the smallest
    hash, and a text with no long words gets a null topic.
    """

    def make_state(
        prev_hash: Column, run_length: Column, mode: Column, max_run: Column
    ) -> Column:
        fields = {"last": prev_hash, "run": run_length, "best": mode, "most": max_run}
        return struct(*[field.alias(name) for name, field in fields.items()])

    def update_state(acc: Column, word_hash: Column) -> Column:
        run_length = when(word_hash == acc["last"], acc["run"] + 1).otherwise(1)
        mode = when(run_length > acc["most"], word_hash).otherwise(acc["best"])
        return make_state(
            word_hash, run_length, mode, greatest(run_length, acc["most"])
        )

    long_words = regexp_extract_all(sanitized_text(), lit(_LONG_WORD), 0)
    hashes = sort_array(transform(long_words, lambda word: xxhash64(word)))
    null_hash = lit(None).cast("long")
    keyword = aggregate(
        hashes, make_state(null_hash, lit(0), null_hash, lit(0)), update_state
    )["best"]
    annotated = with_columns_no_inline(
        stash_extra_columns(docs), topic=pmod(keyword, lit(n_topics)).cast("int")
    )
    return restore_columns_with_results(docs, annotated, {"topic": col("topic")})


def _with_quotas(
    cells: DataFrame, margins: list[_Margin], token_budget: float
) -> DataFrame:
    """Add `<margin>_quota`, the target number of sampled tokens for the cell's margin value."""
    result = cells
    for margin in margins:
        name = margin.name
        weight = _target_weight(col(name), F.sum("tokens"), margin.target)
        weights = cells.groupBy(name).agg(weight.alias("share"))
        scale = token_budget / (weights.agg(F.sum("share")).first()[0] or 1.0)
        quotas = weights.select(name, (col("share") * scale).alias(f"{name}_quota"))
        result = salted_join(result, quotas, [name], "inner", margin.salts)
    return result


def _target_weight(value: Column, tokens: Column, target: Target) -> Column:
    weight = when(tokens == 0, 0.0)
    if isinstance(target, TemperedTarget):
        return weight.otherwise(F.pow(tokens, target.exponent))
    for category, share in target.items():
        if share < 0:
            raise ValueError(f"the target of {category} is negative")
        weight = weight.when(
            value.eqNullSafe(lit(category).cast("string")), float(share)
        )
    return weight.otherwise(0.0)


def _probability() -> Column:
    return least("weight", lit(1.0))


def _expected_sampled_tokens() -> Column:
    return col("tokens") * _probability()


def _rake(
    cells: DataFrame,
    margins: list[_Margin],
    tolerance: float,
    max_sweeps: int,
    materialize: _Materializer,
) -> DataFrame:
    """Fit weights until the relative error or change in sampled tokens is within `tolerance`."""
    n_sampled = error = 0.0
    for _ in range(0, max_sweeps, _SWEEPS_PER_WRITE):
        cells = cells.withColumn("before", _expected_sampled_tokens())
        for _ in range(_SWEEPS_PER_WRITE):
            cells = _sweep(cells, margins, materialize)
        cells = materialize(cells)
        sums = map(
            F.sum,
            [
                _expected_sampled_tokens(),
                col("missed"),
                F.abs(_expected_sampled_tokens() - col("before")),
            ],
        )
        n_sampled, error, delta = (total or 0.0 for total in cells.agg(*sums).first())
        if min(error, delta) <= tolerance * n_sampled:
            break
    if error > tolerance * n_sampled:
        log.warning(
            "the sample misses its targets by %.0f of %.0f tokens", error, n_sampled
        )
    return cells


def _sweep(
    cells: DataFrame, margins: list[_Margin], materialize: _Materializer
) -> DataFrame:
    """Scale the weights to each margin in turn, summing absolute token adjustments in `missed`."""
    cells = cells.withColumn("missed", lit(0.0))
    factor = col("factor")
    updates = {
        "weight": col("weight") * factor,
        "missed": col("missed") + _expected_sampled_tokens() * F.abs(factor - 1),
    }
    for margin in margins:
        ratio = coalesce(try_divide(f"{margin.name}_quota", "total"), lit(1.0))
        cells = _with_totals(cells, margin, materialize).withColumn("factor", ratio)
        cells = cells.withColumns(updates).drop("total", "factor")
    return cells


def _with_totals(
    cells: DataFrame, margin: _Margin, materialize: _Materializer
) -> DataFrame:
    """Add `total`, the expected sampled tokens per margin value, using a window unless skewed."""
    if not margin.salts.are_needed:
        return cells.withColumn(
            "total",
            F.sum(_expected_sampled_tokens()).over(Window.partitionBy(margin.name)),
        )
    cells = materialize(cells)
    totals = cells.groupBy(margin.name).agg(
        F.sum(_expected_sampled_tokens()).alias("total")
    )
    return salted_join(cells, totals, [margin.name], "inner", margin.salts)
