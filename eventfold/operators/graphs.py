"""Graph algorithms as iterative joins. Each iteration is materialized to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from eventfold.operators.joins import join_on, salted_join
from eventfold.operators.salts import Salts
from eventfold.storage import materialize, temporary_folder
from eventfold.storage.paths import SharedPath


def connected_components(
    edges: DataFrame, within: SharedPath | None = None
) -> DataFrame:
    """Return the `component` of each `node` in the edges (`a`, `b`), ignoring self-loops.

    Each iteration contracts every node into its minimum-hash neighbour, so the graph shrinks by a
    constant fraction regardless of its diameter (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). On alternate iterations, a leaf node merges into its only
    neighbour regardless of hash, so a star of any size takes two iterations. The contractions are
    then unwound in reverse order. High-degree nodes are salted in all joins.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialize(_canonicalize_edges(edges), temp_dir)
        contractions = []
        for seed in count():
            representatives = materialize(
                _select_representatives(edges, seed), temp_dir
            )
            salts = Salts(_symmetrize_edges(edges), ["node"])
            contractions.append((representatives, salts))
            for endpoint in ("a", "b"):
                edges = _renamed(edges, endpoint, representatives, salts)
            edges = materialize(_canonicalize_edges(edges), temp_dir)
            if edges.isEmpty():
                break
        components, _ = contractions.pop()
        # Nodes merged into a representative are its neighbours, so the edge salts can be reused.
        for representatives, salts in reversed(contractions):
            relabelled = _renamed(
                representatives.toDF("follower", "leader"), "leader", components, salts
            )
            components = relabelled.toDF("node", "component")
        return materialize(components, within)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in [("a", "b"), ("b", "a")]
    ]
    return edges.select(inline(array(*directed_edges)))


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("node", "neighbour")
    ]
    representative = F.min(least(*ranked_endpoints))["node"]
    # Alternate iterations only, or the endpoints of an isolated edge would swap labels forever.
    if seed % 2 == 0:
        representative = when(F.count("*") == 1, F.min("neighbour")).otherwise(
            representative
        )
    return (
        _symmetrize_edges(edges).groupBy("node").agg(representative.alias("component"))
    )


def _renamed(
    rows: DataFrame, name: str, components: DataFrame, salts: Salts
) -> DataFrame:
    """Replace each node in column `name` with its component, leaving unmatched nodes unchanged."""
    joined = salted_join(
        rows.withColumn("node", col(name)), components, ["node"], "left", salts
    )
    return joined.withColumn(name, coalesce("component", "node")).select(*rows.columns)


def find_roots(parents: DataFrame) -> DataFrame:
    """Add `root` and `depth` to (`node`, `parent`) rows; both are null if the path enters a cycle.

    Uses pointer jumping, doubling the distance covered in each iteration. Stops once an iteration
    resolves no new node, since no root can then be further away.
    """
    has_parent = parents.select(col("node").alias("parent"), lit(True).alias("open"))
    initial_paths = join_on(parents, has_parent, ["parent"], "left").withColumns(
        {"root": col("parent"), "depth": lit(1).cast("long"), "open": isnotnull("open")}
    )
    with temporary_folder(parents.sparkSession, "roots") as temp_dir:
        paths = materialize(initial_paths, temp_dir)
        prev_n_unresolved = None
        while (n_unresolved := paths.filter("open").count()) not in (
            0,
            prev_n_unresolved,
        ):
            prev_n_unresolved = n_unresolved
            ancestors = paths.select(
                col("node").alias("root"),
                struct("root", "depth", "open").alias("above"),
            )
            extended_paths = salted_join(
                paths.filter("open"), ancestors, ["root"], "inner"
            ).withColumns(
                {
                    "root": col("above.root"),
                    "depth": col("depth") + col("above.depth"),
                    "open": col("above.open"),
                }
            )
            paths = materialize(
                paths.filter("NOT open").unionByName(extended_paths.drop("above")),
                temp_dir,
            )
        resolved_cols = {
            name: when(~col("open"), col(name)) for name in ("root", "depth")
        }
        return materialize(paths.withColumns(resolved_cols).drop("open"))
