import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

from eventfold.llm.forest import Forest


@pytest.mark.parametrize("depth", [0, 7])
def test_tree_traversal_matches_trained_model_probabilities(spark, depth):
    def make_features(n_rows, steps_per_unit):
        draws = [
            pmod(xxhash64("id", lit(i)), lit(8 * steps_per_unit)) for i in range(3)
        ]
        values = array(*[draw / steps_per_unit for draw in draws])
        columns = {"numbers": values, "features": array_to_vector(values)}
        return spark.range(n_rows, numPartitions=2).withColumns(columns)

    noisy_label = expr("double(numbers[0] * numbers[1] > 9 OR id % 11 = 0)")
    training = make_features(400, 1).withColumn("label", noisy_label)
    model = RandomForestClassifier(numTrees=9, maxDepth=depth, seed=0).fit(training)
    # Split thresholds fall on half-integers, so these rows hit them exactly.
    predictions = model.transform(make_features(1000, 2))
    probability = Forest.from_model(spark, model).probability(col("numbers"))
    actual, expected = zip(
        *predictions.select(probability, vector_to_array("probability")[1]).collect()
    )
    assert actual == pytest.approx(expected, abs=1e-12)
