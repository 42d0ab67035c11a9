"""Path analysis of event and screen transitions within each user-day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, nullif

from eventfold.functions.aggregates import total
from eventfold.functions.frames import union_by_name
from eventfold.functions.params import STRING_SLOT, param
from eventfold.functions.times import SECOND
from eventfold.operators.events import filter_events, user_events
from eventfold.operators.page_rank import page_rank
from eventfold.operators.sequences import compute_transitions
from eventfold.plans.spec import USER_DAY
from eventfold.storage import materialize


def transitions(log: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each event type transition per app.

    A null `to_event` marks the end of a user's day.
    """
    from_event_window = Window.partitionBy("id", "from_event")
    mean_gap = F.sum(col("gap").cast("double")) / F.sum("n_steps") / SECOND
    return (
        compute_transitions(user_events(log), USER_DAY, "event_name")
        .groupBy(
            "id", col("label").alias("from_event"), col("next_label").alias("to_event")
        )
        .agg(F.sum("n_steps").alias("n_transitions"), mean_gap.alias("avg_gap_secs"))
        .withColumn(
            "share",
            col("n_transitions") / F.sum("n_transitions").over(from_event_window),
        )
        .select(
            "id", "from_event", "to_event", "n_transitions", "share", "avg_gap_secs"
        )
    )


def rank_screens(log: DataFrame) -> DataFrame:
    """Compute inbound and outbound transition counts and PageRank for each app's screens."""
    screen_opens = (
        filter_events(user_events(log), "screen_open")
        .withColumn("screen", param("screen", STRING_SLOT))
        .filter(isnotnull("screen"))
    )
    edges = materialize(
        compute_transitions(screen_opens, USER_DAY, "screen")
        .withColumns({"source": col("label"), "target": nullif("next_label", "label")})
        .groupBy("id", "source", "target")
        .agg(F.sum("n_steps").alias("weight"))
    )
    screen_transitions = edges.filter(isnotnull("target"))
    metric_dfs = [
        screen_transitions.select("id", "target", "weight").toDF(
            "id", "screen", "moves_in"
        ),
        screen_transitions.select("id", "source", "weight").toDF(
            "id", "screen", "moves_out"
        ),
        page_rank(edges, "id").withColumnRenamed("node", "screen"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("id", "screen")
        .agg(
            total("moves_in").alias("moves_in"),
            total("moves_out").alias("moves_out"),
            F.max("score").alias("score"),
        )
    )
