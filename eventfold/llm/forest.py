"""Random forest inference using constant arrays and built-in Spark functions."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, get, lit, when

from eventfold.llm.documents import constant_array
from eventfold.storage import temporary_folder


@dataclass(frozen=True)
class Forest:
    """A binary classification forest stored as flat arrays.

    Nodes are indexed across all trees, and each leaf points to itself. A row goes to a node's
    `left` child if its `feature` value is at most `threshold`. `share` is the fraction of the
    node's training rows with label 1.
    """

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    share: list[float]

    @classmethod
    def from_model(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Extract the trees of a model with continuous features from Spark's saved model format."""
        with temporary_folder(spark, "forest") as tmp_dir:
            model.save(str(tmp_dir / "model"))
            nodes_df = spark.read.parquet(str(tmp_dir / "model" / "data"))
            nodes = nodes_df.select("treeID", "nodeData.*").collect()
        nodes.sort(key=lambda node: (node.treeID, node.id))
        node_index = {(node.treeID, node.id): idx for idx, node in enumerate(nodes)}

        def get_child_index(node: Row, side: str) -> int:
            return node_index[node.treeID, node[side] if node[side] >= 0 else node.id]

        return cls(
            depth=model.getMaxDepth(),
            roots=[idx for idx, node in enumerate(nodes) if node.id == 0],
            feature=[max(node.split.featureIndex, 0) for node in nodes],
            threshold=[
                next(iter(node.split.leftCategoriesOrThreshold), 0.0) for node in nodes
            ],
            left=[get_child_index(node, "leftChild") for node in nodes],
            right=[get_child_index(node, "rightChild") for node in nodes],
            share=[
                node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes
            ],
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array, averaged over all trees."""
        roots, feature, left, right = (
            constant_array(indices).cast("array<int>")
            for indices in (self.roots, self.feature, self.left, self.right)
        )
        threshold = constant_array(self.threshold).cast("array<double>")
        positive_rate = constant_array(self.share).cast("array<double>")
        levels = array_repeat(lit(0), self.depth)

        def descend(node: Column, _level: Column) -> Column:
            goes_left = get(features, get(feature, node)) <= get(threshold, node)
            return when(goes_left, get(left, node)).otherwise(get(right, node))

        def add_tree_probability(acc: Column, root: Column) -> Column:
            return acc + get(positive_rate, aggregate(levels, root, descend))

        return aggregate(roots, lit(0.0), add_tree_probability) / len(self.roots)
