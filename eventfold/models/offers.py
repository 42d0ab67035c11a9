"""Item-to-item recommendations based on consecutive purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    row_number,
    sequence,
    struct,
)

from eventfold.functions.params import INT_SLOT, param
from eventfold.operators.events import filter_events
from eventfold.operators.joins import join_on, salted_join
from eventfold.operators.sequences import compute_transitions
from eventfold.plans.spec import USER
from eventfold.storage import materialize, temporary_folder

# Weight of each owned item relative to the next item the user bought.
RECENCY_DECAY = 0.9

# Weight of the popularity prior, as a pseudo-count of purchases adjacent to a seed item.
PRIOR_PURCHASES = 10


def get_purchase_history(log: DataFrame, cutoff: date) -> DataFrame:
    """Return the user, timestamp and `item_id` of each purchase up to the cutoff."""
    purchases = filter_events(log, "purchase").filter(col("event_date") <= cutoff)
    item_id = param("itemId", INT_SLOT).alias("item_id")
    return purchases.select(USER, "event_timestamp", item_id).dropna()


def recommend(history: DataFrame, n_offers: int = 5) -> DataFrame:
    """Return each buyer's top `n_offers` items, excluding those they already own.

    Every owned item is a seed (the `cue` column). A candidate's score is its probability of being
    bought directly before or after a seed, weighted by the seed's recency and maximised over seeds.
    Only consecutive purchases are paired, never a whole basket. For a buyer who owns n items,
    searching the top n + `n_offers` of each seed's neighbours and of the best sellers gives the
    exact result.
    """
    with temporary_folder(history.sparkSession, "offers") as temp_dir:
        history = materialize(history, temp_dir)
        owned_items = history.groupBy(USER, "item_id").agg(
            F.max("event_timestamp").alias("bought_at")
        )
        owned_items = materialize(owned_items, temp_dir)
        prior_weight = PRIOR_PURCHASES * count("*") / max(owned_items.count(), 1)
        priors = owned_items.groupBy("item_id").agg(prior_weight.alias("weight"))
        neighbours = materialize(_get_item_neighbours(history), temp_dir)
        seed_items = materialize(
            _get_seed_items(owned_items, neighbours, n_offers), temp_dir
        )

        ranked_neighbours = (
            salted_join(neighbours, priors, ["item_id"], "inner")
            .withColumn("weight", col("n") + col("weight"))
            .withColumn("place", _place("cue", "weight"))
        )
        buyers = seed_items.groupBy(USER, "depth").agg(
            F.max("strength").alias("strength")
        )
        return materialize(
            _score_top_items(seed_items, ranked_neighbours, ["cue"])
            .unionByName(_score_top_items(buyers, _rank_by_popularity(priors), []))
            .groupBy(USER, "item_id")
            .agg(F.max("score").alias("score"))
            .join(owned_items, [USER, "item_id"], "left_anti")
            .select(USER, _place(USER, "score").alias("offer_rank"), "item_id", "score")
            .filter(col("offer_rank") <= n_offers)
        )


def _place(partition_col: str, value: str) -> Column:
    return row_number().over(
        Window.partitionBy(partition_col).orderBy(desc(value), "item_id")
    )


def _get_seed_items(
    owned_items: DataFrame, neighbours: DataFrame, n_offers: int
) -> DataFrame:
    """Return each owned item with its weight (`strength`) and its buyer's rank limit (`depth`)."""
    totals = neighbours.groupBy(col("cue").alias("item_id")).agg(
        F.sum("n").alias("n_cue")
    )
    recency_weight = F.pow(lit(RECENCY_DECAY), _place(USER, "bought_at") - 1)
    return salted_join(owned_items, totals, ["item_id"], "left").select(
        USER,
        col("item_id").alias("cue"),
        (recency_weight / (coalesce("n_cue", lit(0)) + PRIOR_PURCHASES)).alias(
            "strength"
        ),
        (count("*").over(Window.partitionBy(USER)) + n_offers).alias("depth"),
    )


def _rank_by_popularity(priors: DataFrame) -> DataFrame:
    """Add each item's global rank (`place`). Only distinct weights go to a single partition."""
    rank_offset = F.sum("count").over(Window.orderBy(desc("weight"))) - col("count")
    offsets = (
        priors.groupBy("weight").count().select("weight", rank_offset.alias("n_ahead"))
    )
    rank = col("n_ahead") + _place("weight", "weight")
    return join_on(priors, offsets, ["weight"]).withColumn("place", rank)


def _score_top_items(
    queries: DataFrame, ranked_items: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Score the top `depth` ranked items for each query row (a seed item or a buyer).

    Ranks are bucketed into tiers of doubling size, so only large baskets join to the deeper tiers.
    """

    def rank_tier(rank_col: str) -> Column:
        return length(F.bin(rank_col))

    query_tiers = queries.withColumn(
        "tier", explode(sequence(lit(1), rank_tier("depth")))
    )
    candidates = salted_join(
        query_tiers,
        ranked_items.withColumn("tier", rank_tier("place")),
        [*join_keys, "tier"],
        "inner",
    )
    score = (col("strength") * col("weight")).alias("score")
    return candidates.filter(col("place") <= col("depth")).select(
        USER, "item_id", score
    )


def _get_item_neighbours(history: DataFrame) -> DataFrame:
    symmetric_pairs = [
        struct(col(seed_col).alias("cue"), col(item_col).alias("item_id"))
        for seed_col, item_col in (("label", "next_label"), ("next_label", "label"))
    ]
    return (
        compute_transitions(history, [USER], "item_id")
        .filter(col("label") != col("next_label"))
        .select(inline(array(*symmetric_pairs)), "n_steps")
        .groupBy("cue", "item_id")
        .agg(F.sum("n_steps").alias("n"))
    )
