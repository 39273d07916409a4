"""A random forest trained with Spark ML and evaluated as a native column expression."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.scratch import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """A random forest compiled to SQL. Each tree maps a feature array ``x`` to its leaf's positive-class fraction."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, examples: DataFrame, num_trees: int, max_depth: int) -> "Forest":
        """Train on materialised ``features`` and a boolean ``label``. Without negative examples, always predict positive."""
        labels = {row.label for row in examples.select("label").distinct().collect()}
        if len(labels) < 2:
            return cls(("0D" if False in labels else "1D",))
        training_data = examples.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )

        # The saved model contains one row per tree node.
        model_path = new_scratch_path(examples.sparkSession, "forest")
        classifier.fit(training_data).save(model_path)
        rows = examples.sparkSession.read.parquet(f"{model_path}/data").collect()
        nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}
        return cls(
            tuple(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(num_trees))
        )

    def probabilities(self, features_col: str) -> Column:
        """Return the mean tree prediction for each feature array in ``features_col``."""
        return F.expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    left = _tree_to_sql(nodes, tree_id, node.leftChild)
    right = _tree_to_sql(nodes, tree_id, node.rightChild)
    return f"if(x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
