"""Check on synthetic data that expensive steps run once and shuffles of wide rows are minimized."""

import re

import pytest
from pyspark.sql import functions as F
from claimspark.models.logistic import LogisticLearner
from claimspark.models.training import TrainingSet
from claimspark.models.trees.ensemble import NODE_COLUMNS, EnsembleModel
from claimspark.models.trees.explanation import explain_scores
from claimspark.operators.encoding import fit_vocabularies, label_encode
from claimspark.operators.features import build_features
from claimspark.operators.merging import merge_sources
from claimspark.operators.rows import literal_table
from claimspark.operators.splits import with_random_keys
from claimspark.plans.preparation import merge_claims
from claimspark.plans.training import cross_validated_f1
from claimspark.sources.csv_files import read_written_csv, write_csv
from claimspark.sources.tables import Sources
from tests import made_up
from tests.comparing import assert_rows_equal, rows_of


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def training(spark):
    columns = (
        "string(id) claim_id",
        "int(id % 7 + id % 3 > 4) label",
        "id % 7 a",
        "id % 11 b",
    )
    return TrainingSet.of(spark.range(0, 6000, 1, 1).selectExpr(*columns), ["a", "b"])


@pytest.fixture
def training_plans(monkeypatch):
    """Capture the optimized plan of the DataFrame passed to TrainingSet.of, then abort the job."""
    plans = []

    def capture_plan_and_abort(df, features):
        plans.append(optimized_plan(df))
        raise InterruptedError

    monkeypatch.setattr(TrainingSet, "of", capture_plan_and_abort)
    return plans


def test_cross_validation_encodes_claims_once(spark, small_dir, training_plans):
    with pytest.raises(InterruptedError):
        cross_validated_f1(spark, small_dir)
    assert "Join" not in training_plans[0]


@pytest.fixture(scope="module")
def stump(spark):
    nodes = [
        (0, 1, 0, 2.0, 1.0, 2.0, 0.5),
        (0, 2, None, None, 0.0, 1.0, 0.25),
        (0, 3, None, None, 0.0, 1.0, 0.75),
    ]
    return EnsembleModel(["a", "b"], False, literal_table(spark, nodes, NODE_COLUMNS))


def test_tree_scoring_avoids_joins_and_uses_spark_comparison_semantics(spark, stump):
    feature_expr = (
        "double(array('2', '2.5', 'NaN', 'inf', '-inf', null)[int(id % 6)]) a"
    )
    scored = stump.score(spark.range(0, 12_001, 1, 1).selectExpr(feature_expr, "id b"))
    assert "Join" not in optimized_plan(scored)
    assert scored.where("probability = if(a > 2, 0.75, 0.25)").count() == 12_001


def test_contributions_are_summed_once_without_join(spark, stump):
    df = spark.range(0, 12_000, 1, 1).selectExpr("id % 6 a", "id b")
    explained = explain_scores(stump, df, F.lit(True))
    assert re.findall("Join|Aggregate|EvalPython", optimized_plan(explained)) == [
        "EvalPython"
    ]
    counts = explained.groupBy(F.expr("a > 2"), "contributions", "main_reason").count()
    assert sorted(rows_of(counts)) == [
        (False, [-0.25, 0], None, 6000),
        (True, [0.25, 0], "a", 6000),
    ]


def test_large_exported_partition_is_read_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.claimspark.csvRowsPerFile": 100,
            "spark.sql.files.maxPartitionBytes": 1000,
        }
    )
    df = spark.range(0, 950, 1, 1).withColumn("note", F.lit('two\n"lines"'))
    write_csv(df, str(tmp_path / "export"))
    loaded = read_written_csv(spark, str(tmp_path / "export"), df.schema)
    assert (
        max(
            size for _, size in loaded.groupBy(F.spark_partition_id()).count().collect()
        )
        == 100
    )
    assert sorted(rows_of(loaded)) == rows_of(df)


def test_logistic_learners_share_one_scoring_pass_and_match_separate_fits(training):
    learners = [LogisticLearner(0.01), LogisticLearner(1.0), LogisticLearner(0.1, "l1")]
    scores = LogisticLearner.score_folds(learners, training)
    assert re.findall("lambda|EvalPython", optimized_plan(scores)) == ["EvalPython"]
    train, held_out = training.split_off(2)
    for index, learner in enumerate(learners):
        actual = scores.where(f"setting = {index} AND fold = 2").select(
            "draw", "probability"
        )
        expected = learner.fit(train).score(held_out).select("draw", "probability")
        assert dict(rows_of(actual)) == pytest.approx(dict(rows_of(expected)), abs=1e-6)


def shuffled_columns(df):
    """Return the set of column names in each shuffle exchange of the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        stack += map(node.children().apply, range(node.children().size()))
    return shuffles


def test_merge_never_shuffles_claims_with_beneficiary_columns(
    spark, odd_dir, configure
):
    sources = Sources(spark, odd_dir)
    beneficiaries = sources.beneficiaries("labelled").withColumn(
        "note", F.col("bene_id")
    )
    providers = sources.providers("labelled").withColumn("note", F.col("provider"))
    broadcast = merge_sources(sources.claims("labelled"), beneficiaries, providers)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.claimspark.maxBroadcastBytes": 0,
        }
    )
    shuffled = merge_sources(sources.claims("labelled"), beneficiaries, providers)
    claim_shuffles = [
        names for names in shuffled_columns(shuffled) if "claim_start_dt" in names
    ]
    assert ["county" in names for names in claim_shuffles] == [False, False]
    assert shuffled.columns == broadcast.columns
    assert shuffled.columns[-2:] == ["potential_fraud", "note_of_provider"]
    assert_rows_equal(shuffled, rows_of(broadcast))


def test_merged_claims_are_joined_once_for_export_and_caller(spark, odd_dir):
    assert "Join" not in optimized_plan(merge_claims(spark, odd_dir))


def test_features_never_shuffle_claims_with_beneficiary_columns(
    spark, tmp_path, configure
):
    tables = made_up.make_edge_case_tables()
    extra = (
        {"claim_id": f"C{n}", "bene_id": "BENE1", "provider": f"P{n}"}
        for n in range(1000)
    )
    tables["outpatient_labelled"] = [*tables["outpatient_labelled"], *extra]
    sources = Sources(spark, made_up.write_tables(tmp_path, tables))
    readers = sources.claims, sources.beneficiaries, sources.providers
    # The codes fit within the broadcast threshold, but the providers exceed it.
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.claimspark.maxBroadcastBytes": 20_000})
    features = build_features(
        *(read("labelled") for read in readers), median_duration=3
    )
    claim_shuffles = [
        names for names in shuffled_columns(features) if "claim_start_dt" in names
    ]
    assert ["county" in names for names in claim_shuffles] == [False, False]
    configure({"spark.claimspark.maxBroadcastBytes": 10**7})
    expected = build_features(
        *(read("labelled") for read in readers), median_duration=3
    )
    assert_rows_equal(features, rows_of(expected))


def test_newton_iterations_transfer_parquet_columns_to_python_once(
    training, monkeypatch
):
    df_class, plans = type(training.drawn), []

    def spy(df, *args, original=df_class.mapInArrow):
        plans.append(optimized_plan(df))
        return original(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy)
    LogisticLearner().fit(training)
    assert sum("parquet" in plan for plan in plans) == 1 < len(plans)


def test_few_duplicates_add_at_most_one_partition_per_core(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": 10 * cores})
    keyed = with_random_keys(
        spark.range(0, 100, 1, 2).selectExpr("string(id % 95) claim_id")
    )
    assert keyed.rdd.getNumPartitions() <= 2 + cores
    assert keyed.select("draw").distinct().count() == 100


def test_feature_codegen_stays_within_jit_method_size_limit(spark, odd_dir, configure):
    configure({"spark.sql.adaptive.enabled": False})
    sources = Sources(spark, odd_dir)
    readers = sources.claims, sources.beneficiaries, sources.providers
    features = build_features(
        *(read("labelled") for read in readers), median_duration=3
    )
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(features._jdf.queryExecution().executedPlan())
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8000
    )


def test_wide_rows_are_shuffled_once_for_multiple_large_vocabularies(spark, configure):
    names = ["first", "second", "third"]
    exprs = (
        f"nullif(string(id % {101 + i}), '3') {name}" for i, name in enumerate(names)
    )
    df = spark.range(600).selectExpr(
        "id", *exprs, *(f"id + {n} n{n}" for n in range(20))
    )
    vocabularies = fit_vocabularies(df.where("id < 90"), names)
    expected = rows_of(label_encode(df, vocabularies, names))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.claimspark.maxBroadcastBytes": 0,
        }
    )
    encoded = label_encode(df, vocabularies, names)
    assert sum("n0" in columns for columns in shuffled_columns(encoded)) == 1
    assert_rows_equal(encoded, expected)
    configure({"spark.claimspark.maxKeyRows": 1})
    assert_rows_equal(label_encode(df, vocabularies, names), expected)
