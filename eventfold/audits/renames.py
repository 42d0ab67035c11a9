"""Detect unknown parameter keys that are likely renames of known keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
)

from eventfold.functions.frames import literal_rows
from eventfold.functions.params import SLOTS, explode_params, has_value
from eventfold.operators.joins import join_on
from eventfold.plans import Spec
from eventfold.storage import materialize, temporary_folder

PAIR = ["param_key", "known_key"]
VERSION = ["id", "version"]
EVIDENCE = ["name_similarity", "value_overlap", "version_shift"]

# Equal normalized names alone reach this score. Fuzzy matches also need value overlap and a version
# shift, because related keys, such as experiment flags, have similar names and values.
NAME_WEIGHT = 0.6

# A key counts as dropped if a version never sends it but its traffic predicts this many entries.
MIN_EXPECTED_ENTRIES = 5


def rename_suggestions(
    log: DataFrame, spec: Spec, min_score: float = NAME_WEIGHT
) -> DataFrame:
    """Return the best `known_key` match, if any, for each unknown key, with supporting metrics.

    All metrics range from 0 to 1. `name_similarity` ignores case and punctuation. `value_overlap`
    is the fraction of the key's entries whose value also occurs under the known key.
    `version_shift` is the fraction from app versions that have dropped the known key, so a key
    renamed in a release scores 1.
    """
    keys = explode_params(log, "app_info.id", "app_info.version", slots=())
    is_known = col("param_key").isin(spec.known_keys)
    n = count("*").alias("n")
    with temporary_folder(log.sparkSession, "renames") as temp_dir:
        versions = materialize(keys.groupBy("param_key", *VERSION).agg(n), temp_dir)
        totals = (
            versions.filter(~is_known)
            .groupBy("param_key")
            .agg(F.sum("n").alias("n_entries"))
        )
        # Name similarity is an upper bound on the score, so filter early to shuffle fewer values.
        pairs = _score_name_similarity(totals, spec).filter(
            col("name_similarity") >= min_score
        )
        pairs = materialize(pairs, temp_dir)
        candidate_keys = pairs.select(
            explode(array(*PAIR)).alias("param_key")
        ).distinct()
        candidate_entries = join_on(
            explode_params(log), candidate_keys, ["param_key"], "left_semi"
        )
        value_counts = materialize(
            candidate_entries.groupBy("param_key", *SLOTS).agg(n), temp_dir
        )
        metrics = join_on(
            pairs, _count_shared_values(value_counts, is_known), PAIR, "left"
        )
        metrics = join_on(
            metrics, _count_shifted_entries(pairs, versions), PAIR, "left"
        )
        return materialize(_best_per_key(metrics.fillna(0), min_score))


def _best_per_key(metrics: DataFrame, min_score: float) -> DataFrame:
    usage_score = (1 - NAME_WEIGHT) * col("value_overlap") * col("version_shift")
    suggestion = struct("known_key", "n_entries", *EVIDENCE, "score")
    sort_key = struct(
        -col("name_similarity"), -col("value_overlap"), levenshtein(*PAIR), "known_key"
    )
    return (
        metrics.withColumn("value_overlap", col("n_shared") / col("n_entries"))
        .withColumn("version_shift", col("n_shifted") / col("n_entries"))
        .withColumn("score", col("name_similarity") * (NAME_WEIGHT + usage_score))
        .filter(col("score") >= min_score)
        .groupBy("param_key")
        .agg(min_by(suggestion, sort_key).alias("best"))
        .select("param_key", "best.*")
    )


def _score_name_similarity(unknown_df: DataFrame, spec: Spec) -> DataFrame:
    """Score each unknown key against every known key; the configured key list is small."""
    known_df = literal_rows(
        unknown_df.sparkSession, [(spec.known_keys,)], "keys ARRAY<STRING>"
    )
    normalized_keys = [lower(regexp_replace(key, r"[^\p{L}\p{N}]", "")) for key in PAIR]
    max_length = greatest(*map(length, normalized_keys), lit(1))
    return (
        unknown_df.withColumn("known", known_df.scalar())
        .select("param_key", "n_entries", explode("known").alias("known_key"))
        .withColumn("name_similarity", 1 - levenshtein(*normalized_keys) / max_length)
    )


def _count_shared_values(value_counts: DataFrame, is_known: Column) -> DataFrame:
    values = value_counts.filter(has_value(struct(*SLOTS)))
    unknown = values.filter(~is_known)
    known = (
        values.filter(is_known)
        .select(col("param_key").alias("known_key"), *SLOTS)
        .distinct()
    )
    return (
        join_on(unknown, known, SLOTS).groupBy(*PAIR).agg(F.sum("n").alias("n_shared"))
    )


def _count_shifted_entries(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    """Count, per pair, the unknown key's entries from versions that have dropped the known key."""
    version_totals = versions.groupBy(*VERSION).agg(F.sum("n").alias("n_version"))
    known_counts = versions.withColumnRenamed("param_key", "known_key")
    key_totals = known_counts.groupBy("known_key").agg(F.sum("n").alias("n_known"))
    expected_entries = (
        col("n_known") / versions.agg(F.sum("n")).scalar() * col("n_version")
    )
    return (
        join_on(pairs.select(*PAIR), versions, ["param_key"])
        .transform(join_on, known_counts, ["known_key", *VERSION], "left_anti")
        .transform(join_on, key_totals, ["known_key"])
        .transform(join_on, version_totals, VERSION)
        .filter(expected_entries >= MIN_EXPECTED_ENTRIES)
        .groupBy(*PAIR)
        .agg(F.sum("n").alias("n_shifted"))
    )
