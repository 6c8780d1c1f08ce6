"""Jobs that train a single classifier from raw claims.

Each saves the fitted imputation values and vocabularies, the ``learner``'s hyperparameters and the
``model``. To reuse preprocessing, pass the output directory of `prepare_dataset` as ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.metrics import CONFUSION_COUNTS, binary_metrics, class_metrics
from claimspark.models.bayes import BernoulliBayes, GaussianBayes
from claimspark.models.catalog import CANDIDATES
from claimspark.models.decision_tree import TreeLearner
from claimspark.models.logistic import LogisticLearner
from claimspark.models.persistence import save_model
from claimspark.models.training import Learner, Model, TrainingSet
from claimspark.models.trees.boosting import Boosted
from claimspark.models.trees.forest import Forest
from claimspark.models.tuning import cross_validate, search
from claimspark.operators.encoding import get_non_broadcast_columns
from claimspark.operators.evaluation import (
    class_counts,
    confusion_counts,
    confusion_matrix,
    regression_metrics,
    with_prediction,
)
from claimspark.operators.features import (
    Preprocessor,
    feature_names,
    filter_feature_names,
)
from claimspark.operators.joins import SALT, with_salt
from claimspark.operators.rows import literal_table
from claimspark.operators.splits import (
    TEST,
    TRAIN,
    part,
    split_by_label,
    split_by_row,
    with_random_keys,
)
from claimspark.plans.preparation import fit_preprocessor
from claimspark.sources.outputs import Output, get_latest_output, publish, published
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import stage

SHALLOW_DEPTH = 3


def logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression on 80% of the labelled claims and score them all."""
    return fit_and_score(LogisticLearner(), spark, data_dir, output_dir)


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on 80% of the labelled claims and score them all."""
    return fit_and_score(Forest(), spark, data_dir, output_dir)


def boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit gradient-boosted trees on 80% of the labelled claims and score them all."""
    return fit_and_score(Boosted(), spark, data_dir, output_dir)


def fit_and_score(
    learner: Learner, spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a learner on a stratified training split and write ``scores`` for train and test."""
    with publish(spark, output_dir) as output:
        rows = split_by_label(labelled_rows(data_dir, output))
        model = fit_and_save(learner, training_set(part(rows, TRAIN)), output)
        scored = model.score(rows).select("claim_id", "label", "split", "probability")
        return output.write("scores", with_prediction(scored))


def gaussian_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gaussian naive Bayes on all labelled claims; return priors, means and variances."""
    return _bayes_parameters(spark, data_dir, GaussianBayes(), output_dir)


def bernoulli_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Bernoulli naive Bayes on all labelled claims; return priors and feature probabilities."""
    return _bayes_parameters(spark, data_dir, BernoulliBayes(), output_dir)


def shallow_tree_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline tree of depth 3 and report per-class metrics on a random 20% test split."""
    with publish(spark, output_dir) as output:
        rows, test_predictions = _fit_and_predict_tree(
            TreeLearner(SHALLOW_DEPTH), data_dir, output
        )
        counts = confusion_matrix(test_predictions).withColumn(
            "accuracy", binary_metrics()["accuracy"]
        )
        label_counts = rows.groupBy("label").agg(F.count("*").alias("class_rows"))
        class_stats = (
            class_counts(counts)
            .join(label_counts, "label", "left")
            .fillna({"class_rows": 0})
        )
        metrics = class_metrics(*map(F.col, ("correct", "support", "predicted")))
        report = class_stats.withColumns(metrics).select(
            "class_name",
            "class_rows",
            "support",
            "predicted",
            "correct",
            *metrics,
            "accuracy",
        )
        return output.write("metrics", report)


def deep_tree_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a fully grown tree and report regression metrics on a 20% test split."""
    with publish(spark, output_dir) as output:
        rows, test_predictions = _fit_and_predict_tree(TreeLearner(), data_dir, output)
        report = test_predictions.agg(
            F.lit(rows.count()).cast("bigint").alias("all_rows"),
            F.count("*").alias("test_rows"),
            *confusion_counts(),
            *regression_metrics(),
        )
        return output.write("metrics", report)


def cross_validated_f1(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = GaussianBayes(),
) -> DataFrame:
    """Report confusion counts and F1 for each of five stratified folds, plus the mean F1."""
    with publish(spark, output_dir) as output:
        rows = stage(labelled_rows(data_dir, output))
        (trial,) = cross_validate([learner], training_set(rows))
        fold_scores = literal_table(
            spark, enumerate(trial.by_fold), "fold int, f1 double"
        )
        counts = confusion_matrix(with_prediction(trial.scores), ["fold"])
        fold_metrics = fold_scores.join(counts, "fold", "left").fillna(0)
        report = fold_metrics.select(
            "fold",
            sum(map(F.col, CONFUSION_COUNTS)).alias("fold_rows"),
            (F.col("tp") + F.col("fn")).alias("fold_fraud"),
            *CONFUSION_COUNTS,
            "f1",
            F.lit(trial.mean).alias("mean_f1"),
        )
        return output.write("metrics", report)


def random_search_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[LogisticLearner] = CANDIDATES["logistic"],
) -> DataFrame:
    """Cross-validate ten random logistic configurations, report each, and refit and save the best."""
    with publish(spark, output_dir) as output:
        train_set = training_set(
            part(split_by_label(labelled_rows(data_dir, output)), TRAIN)
        )
        search_result = search(candidates, train_set)
        save_model(search_result.model, output)
        trials = literal_table(
            spark,
            (
                (
                    number,
                    trial.learner.penalty,
                    trial.learner.c,
                    trial.mean,
                    trial is search_result.best,
                )
                for number, trial in enumerate(search_result.trials, start=1)
            ),
            "trial int, penalty string, c double, cv_f1 double, is_best boolean",
        )
        return output.write("trials", trials)


def labelled_rows(
    data_dir: str, output: Output, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the preprocessed labelled rows and save their preprocessor to ``output``.

    Encoding is recomputed on every action, so materialise the result before making several passes.
    Features in ``exclude`` are dropped, which skips their vocabulary joins.
    """
    if published(output.spark, data_dir):
        prepared = get_latest_output(output.spark, data_dir)
        Preprocessor.load(prepared).save(output)
        return prepared.read("features").dropna(subset="label").drop(*exclude)
    unencoded, preprocessor = _prepare_unencoded_rows(data_dir, output)
    return preprocessor.encode(unencoded.drop(*exclude))


def labelled_column_groups(data_dir: str, output: Output) -> list[DataFrame]:
    """Return `labelled_rows` split into column groups, so encoding never shuffles wide rows.

    Each feature whose vocabulary needs a shuffle join gets its own DataFrame, with the label.
    """
    if published(output.spark, data_dir):
        return [labelled_rows(data_dir, output)]
    unencoded, preprocessor = _prepare_unencoded_rows(data_dir, output)
    shuffle_columns = get_non_broadcast_columns(preprocessor.vocabularies)
    column_groups = [
        unencoded.drop(*shuffle_columns),
        *(unencoded.select("label", name, SALT) for name in shuffle_columns),
    ]
    return list(map(preprocessor.encode, column_groups))


def training_set(rows: DataFrame, exclude: Sequence[str] = ()) -> TrainingSet:
    """Build a training set from preprocessed rows, using all features not in ``exclude``."""
    return TrainingSet.of(rows, feature_names(rows, exclude))


def fit_and_save(learner: Learner, train_set: TrainingSet, output: Output) -> Model:
    """Fit a learner and save the result as the output's ``model``."""
    model = learner.fit(train_set)
    output.write_json("learner", {"kind": type(learner).__name__, **asdict(learner)})
    save_model(model, output)
    return model


def _prepare_unencoded_rows(
    data_dir: str, output: Output
) -> tuple[DataFrame, Preprocessor]:
    features, preprocessor = fit_preprocessor(Sources(output.spark, data_dir), output)
    # Add random keys to the materialised rows now, so a split runs the encoding joins only once.
    return with_random_keys(with_salt(features.dropna(subset="label"))), preprocessor


def _bayes_parameters(
    spark: SparkSession,
    data_dir: str,
    learner: GaussianBayes | BernoulliBayes,
    output_dir: str | None,
) -> DataFrame:
    with publish(spark, output_dir) as output:
        column_groups = labelled_column_groups(data_dir, output)
        features = filter_feature_names(
            [name for df in column_groups for name in df.columns]
        )
        model = learner.fit_parts(column_groups, features)
        save_model(model, output)
    return model.parameters(spark)


def _fit_and_predict_tree(
    tree: TreeLearner, data_dir: str, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a tree on a random training split; return all rows and the test predictions."""
    rows = stage(split_by_row(labelled_rows(data_dir, output)))
    model = fit_and_save(tree, training_set(part(rows, TRAIN)), output)
    return rows, with_prediction(model.score(part(rows, TEST)))
