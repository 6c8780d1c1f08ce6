"""A single decision tree, trained across the cluster by MLlib.

Label-encoded features are treated as numeric.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from claimspark.models.training import ROW_KEY, Learner, TrainingSet, feature_array
from claimspark.models.trees.forest import FULL_DEPTH
from claimspark.models.trees.nodes import MAX_BINS
from claimspark.operators.splits import SEED


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib decision tree and its input feature names."""

    fitted: DecisionTreeClassificationModel
    features: Sequence[str]

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's fraud probability, which is the fraud rate of its leaf."""
        model = self.fitted
        param_map = {
            model.featuresCol: "_features",
            model.probabilityCol: "_probabilities",
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        features_df = rows.withColumn(
            "_features", array_to_vector(feature_array(self.features))
        )
        scored = model.transform(features_df, param_map)
        with_output = scored.withColumn(
            output_col, vector_to_array("_probabilities")[1]
        )
        return with_output.drop("_features", "_probabilities")

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as a fraction of the total split gain."""
        importances = self.fitted.featureImportances.toArray().tolist()
        return dict(zip(self.features, importances, strict=True))


@dataclass(frozen=True)
class TreeLearner(Learner):
    """Learner that fits one Gini tree on a stratified sample of up to ``max_fit_rows`` rows.

    MLlib computes bin edges from a sample that is seeded per partition. Rows are therefore
    repartitioned by ``draw`` into a fixed number of ``partitions``, so fitting is reproducible on
    any cluster.
    """

    max_depth: int = FULL_DEPTH
    max_bins: int = MAX_BINS
    max_fit_rows: int = 2_000_000
    partitions: int = 8

    def fit(self, training: TrainingSet) -> TreeModel:
        """Fit the decision tree."""
        repartitioned = training.sample(self.max_fit_rows).rows.repartition(
            self.partitions, "draw"
        )
        feature_vector = array_to_vector(feature_array(training.features)).alias(
            "features"
        )
        train_df = repartitioned.sortWithinPartitions(*ROW_KEY).select(
            "label", feature_vector
        )
        # Declare both classes so that a tree trained without fraud rows still outputs its probability.
        train_df = train_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        estimator = DecisionTreeClassifier(
            impurity="gini", maxDepth=self.max_depth, maxBins=self.max_bins, seed=SEED
        )
        return TreeModel(estimator.fit(train_df), training.features)
