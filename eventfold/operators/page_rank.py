"""PageRank over multiple graphs using iterative joins, materialized every few iterations.

Teleportation goes through one virtual *hub* node per graph, represented as null. Each iteration is
then a single join and sum, and the scores, normalized over the real nodes, converge to PageRank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from eventfold.functions.frames import union_by_name
from eventfold.operators.joins import join_on, salted_join
from eventfold.operators.salts import SALT, Salts
from eventfold.storage import materialize, temporary_folder

DAMPING = 0.85
TOLERANCE = 1e-10
STEPS_PER_WRITE = 8


def page_rank(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Compute the converged `score` of each `node` within its graph, salting high-degree nodes.

    `edges_df` has the graph key, `source`, `target` and a positive `weight`. Every node must appear
    as a source; a row with a null target only declares its node. Dangling nodes always teleport.
    """
    node_keys = [graph_col, "node"]
    with temporary_folder(edges_df.sparkSession, "ranks") as temp_dir:
        transitions_df = materialize(
            _transition_probabilities(
                edges_df.withColumnRenamed("source", "node"), graph_col
            ),
            temp_dir,
        )
        salts = Salts(transitions_df, node_keys)

        def update_ranks(ranks_df: DataFrame) -> DataFrame:
            contributions_df = join_on(
                salts.spread(transitions_df), salts.repeat(ranks_df), [*node_keys, SALT]
            )
            new_score = F.sum(col("score") * col("chance"))
            return (
                contributions_df.groupBy(graph_col, "target")
                .agg(new_score)
                .toDF(*node_keys, "score")
            )

        hub_edges_df = transitions_df.filter(isnull("node")).select(
            graph_col, "target", "chance"
        )
        ranks_df, delta = hub_edges_df.toDF(*node_keys, "score"), 1.0
        while delta > TOLERANCE:
            previous_df = ranks_df
            for _ in range(STEPS_PER_WRITE):
                ranks_df = update_ranks(ranks_df)
            ranks_df = materialize(ranks_df, temp_dir)
            delta = _max_score_change(previous_df, ranks_df, graph_col)

        node_ranks_df = ranks_df.filter(isnotnull("node"))
        totals_df = node_ranks_df.groupBy(graph_col).agg(F.sum("score").alias("total"))
        normalized_score = (col("score") / col("total")).alias("score")
        return materialize(
            salted_join(node_ranks_df, totals_df, [graph_col], "inner").select(
                *node_keys, normalized_score
            )
        )


def _transition_probabilities(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Compute each `node`-to-`target` transition probability (`chance`), including hub edges."""
    node_keys = [graph_col, "node"]
    has_target = isnotnull("target")
    nodes_df = edges_df.groupBy(*node_keys).agg(
        F.sum(when(has_target, col("weight"))).alias("leaving")
    )
    node_counts_df = nodes_df.groupBy(graph_col).count()
    out_edges_df = salted_join(
        edges_df.filter(has_target), nodes_df, node_keys, "inner"
    )
    hub_edges_df = salted_join(
        nodes_df, node_counts_df, [graph_col], "inner"
    ).withColumnRenamed("node", "target")
    transition_dfs = [
        out_edges_df.withColumn("chance", DAMPING * col("weight") / col("leaving")),
        nodes_df.withColumn(
            "chance", when(isnull("leaving"), 1.0).otherwise(1 - DAMPING)
        ),
        hub_edges_df.withColumn("chance", DAMPING / col("count")),
        node_counts_df.withColumn("chance", lit(1 - DAMPING)),
    ]
    return union_by_name(transition_dfs).select(*node_keys, "target", "chance")


def _max_score_change(
    previous_df: DataFrame, current_df: DataFrame, graph_col: str
) -> float:
    signed_scores_df = current_df.union(previous_df.withColumn("score", -col("score")))
    node_deltas_df = signed_scores_df.groupBy(graph_col, "node").agg(
        F.abs(F.sum("score")).alias("change")
    )
    graph_deltas_df = node_deltas_df.groupBy(graph_col).agg(
        F.sum("change").alias("change")
    )
    return graph_deltas_df.agg(F.max("change")).first()[0] or 0.0
