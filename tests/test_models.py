"""Tests for training, scoring and feature attribution of the fraud and delinquency models."""

import dataclasses
import itertools
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lendmill.expected import expected_sql
from lendmill.marts.transactions import build_transaction_facts
from lendmill.ml import attribution, monitoring, queries, scoring, training
from lendmill.ml.boosting import BoostingParams
from lendmill.ml.encoding import INPUTS, Features
from lendmill.ml.models import DELINQUENCY, FRAUD
from lendmill.ml.registry import CHAMPION, NoChampionError, Registry
from lendmill.serving.queries import get_fraud_score, get_loan_risk_score
from lendmill.sources.entities import DISBURSEMENTS, TRANSACTIONS
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import GOLD, SILVER, Warehouse
from lendmill.streaming.transactions import get_feature_history, maintain_fraud_scores
from tests.comparison import assert_same_rows, run_sql
from tests.data import (
    START,
    make_edge_case_transactions,
    frame,
    write_landing_file,
    make_staging_view,
    make_transaction,
)

# A fraud model small enough for repeated training and brute-force Shapley values.
TOY_MODEL_SPEC = dataclasses.replace(
    FRAUD,
    features=Features(("amount", "noise"), ("is_night",), ("channel", "terminal")),
    identity=("transaction_id", "transaction_date"),
    candidates=(
        BoostingParams(max_depth=3, learning_rate=0.3, max_trees=3, subsample=0.8),
    ),
    lowest=BoostingParams(max_depth=1, learning_rate=0.1, max_trees=2),
    highest=BoostingParams(max_depth=3, learning_rate=0.5, max_trees=3),
)


@pytest.fixture(scope="module")
def toy_rows(spark):
    """Generate transactions where a large or null amount at night or at an ATM is labelled as fraud.

    The cardinality of `terminal` exceeds the usual number of bins.
    """
    rng, rows = random.Random(1), []
    for index in range(600):
        amount = rng.choice([None, *(rng.uniform(0, 100) for _ in range(6))])
        is_night = rng.random() < 0.4
        channel = rng.choice([None, "ATM", "POS", "UPI"])
        is_fraud = (amount is None or amount > 70) and (is_night or channel == "ATM")
        transaction_date = (START + timedelta(days=index // 6)).date()
        rows.append(
            (
                f"T{index}",
                transaction_date,
                amount,
                1.0,
                is_night,
                channel,
                f"#{index % 90}",
                is_fraud,
            )
        )
    schema = (
        "transaction_id string, transaction_date date, amount double, noise double, is_night boolean, "
        "channel string, terminal string, is_fraud boolean"
    )
    return frame(spark, schema, rows)


@pytest.fixture(scope="module")
def toy_model(spark, toy_rows):
    return training.train(Registry(Warehouse.open(spark), TOY_MODEL_SPEC), toy_rows)


def test_champions_meet_roc_auc_thresholds_on_test_set(spark, large_extracts):
    results = {
        row.model: row
        for row in queries.model_evaluation(spark, large_extracts).collect()
    }
    assert results[FRAUD.name].positives >= 30 and results[FRAUD.name].roc_auc >= 0.9
    assert (
        results[DELINQUENCY.name].positives >= 20
        and results[DELINQUENCY.name].roc_auc >= 0.7
    )
    for spec in (FRAUD, DELINQUENCY):
        model_card = queries.champion(spark, large_extracts, None, spec).card
        assert model_card["test"]["roc_auc"] == pytest.approx(
            results[spec.name].roc_auc
        )
        assert tuple(model_card["input_schema"]) == spec.features.names


def test_training_returns_exactly_the_test_set(spark, small_extracts):
    def get_expected_rows(query, **subqueries):
        return run_sql(
            query.format(
                **{
                    placeholder: expected_sql[name]
                    for placeholder, name in subqueries.items()
                }
            ),
            small_extracts,
        )[1]

    fraud_test_sql = """SELECT transaction_id, transaction_timestamp, amount, is_fraud FROM bank_transactions
        WHERE is_fraud IS NOT NULL AND transaction_date > (SELECT max(split_date) FROM ({split}))"""
    scores_df = queries.train_fraud_model(spark, small_extracts).filter(
        "fraud_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scores_df.drop("fraud_probability"),
        get_expected_rows(fraud_test_sql, split="fraud_temporal_split"),
    )

    delinquency_test_sql = """SELECT loan_account_id, installment_number, will_escalate_next_3m
        FROM ({months}) JOIN ({cohorts}) USING (loan_account_id) WHERE split = 'test'"""
    scores_df = queries.train_delinquency_model(spark, small_extracts).filter(
        "escalation_probability BETWEEN 0 AND 1"
    )
    expected = get_expected_rows(
        delinquency_test_sql, months="loan_month_features", cohorts="loan_cohort_split"
    )
    assert_same_rows(scores_df.drop("escalation_probability"), expected)


def test_champions_use_early_stopping(spark, large_extracts):
    for spec in (FRAUD, DELINQUENCY):
        model_card = queries.champion(spark, large_extracts, None, spec).card
        assert (
            1
            <= model_card["trees_used"]
            < model_card["settings"]["max_trees"]
            == spec.highest.max_trees
        )
    class_balance = queries.champion(spark, large_extracts, None, FRAUD).card[
        "class_balance"
    ]
    assert (
        class_balance["stopping"]["negatives"]
        < class_balance["validation"]["negatives"]
    )


def test_most_held_out_fraud_cases_raise_an_alert(spark, large_extracts):
    cases = queries.fraud_case_detection(spark, large_extracts).collect()
    assert 2 * sum(case.alerts > 0 for case in cases) >= len(cases) >= 10


def test_fraud_case_loss_sums_amounts_before_first_alert(spark):
    start_time, alert_time, end_time = (
        START + timedelta(hours=hour) for hour in range(3)
    )
    schema = (
        "fraud_scenario_id string, is_fraud boolean, transaction_timestamp timestamp_ntz, amount double, "
        "fraud_probability double"
    )
    detected_rows = [
        (start_time, 10.0, 0.1),
        (start_time, 10.0, 0.1),
        (alert_time, 7.0, 0.2),
        (alert_time, None, 0.5),
        (end_time, -1.0, 0.9),
    ]
    other_rows = [
        ("missed", True, end_time, None, 0.4),
        ("missed", None, start_time, 5.0, 1.0),
        (None, True, start_time, 5.0, 1.0),
    ]
    assert_same_rows(
        monitoring.summarize_fraud_cases(
            frame(
                spark,
                schema,
                [("caught", True, *row) for row in detected_rows] + other_rows,
            )
        ),
        [
            ("caught", 5, 26.0, start_time, 0.9, 2, alert_time, 20.0),
            ("missed", 1, 0.0, end_time, 0.4, 0, None, 0.0),
        ],
    )


def test_top_cases_have_highest_published_scores(spark, large_extracts):
    def get_top_scoring_row(table_name, id_col, probability_col):
        scores = (
            queries.published(spark, large_extracts, None, table_name)
            .select(id_col, probability_col)
            .collect()
        )
        return min(scores, key=lambda row: (-row[1], row[0]))

    top_loan = get_top_scoring_row(
        scoring.RISK_SCORES, "loan_account_id", DELINQUENCY.probability
    )
    top_transaction = get_top_scoring_row(
        scoring.FRAUD_PREDICTIONS, "transaction_id", FRAUD.probability
    )
    assert_same_rows(
        queries.top_risk_cases(spark, large_extracts),
        [("loan", 1, *top_loan), ("transaction", 1, *top_transaction)],
    )


def test_recent_transactions_are_scored_using_full_history(spark, large_extracts):
    facts_df = build_transaction_facts(
        Staging.open(spark, large_extracts)[TRANSACTIONS]
    )
    latest_date = facts_df.select(F.max("transaction_date")).first()[0]
    recent_df = facts_df.filter(
        F.col("transaction_date") >= latest_date - timedelta(days=30)
    )
    published_df = queries.score_fraud(spark, large_extracts)
    assert_same_rows(
        published_df,
        scoring.fraud_predictions(
            queries.champion(spark, large_extracts, None, FRAUD), recent_df
        ),
    )

    lookup_df = get_fraud_score(spark, large_extracts)
    assert_same_rows(lookup_df, published_df.select(lookup_df.columns))


def test_loans_in_arrears_get_higher_risk_scores(spark, large_extracts):
    scores_df = queries.score_delinquency(spark, large_extracts)
    assert (
        scores_df.filter("escalation_probability BETWEEN 0 AND 1").count()
        == scores_df.count()
        > 0
    )
    risk_by_status = queries.risk_by_status(spark, large_extracts).collect()
    assert (
        risk_by_status[0].loan_status_at_event == "30_DPD"
        and sum(row.n for row in risk_by_status) == scores_df.count()
    )

    lookup_df = get_loan_risk_score(spark, large_extracts)
    disbursed_df = scores_df.join(
        Staging.open(spark, large_extracts)[DISBURSEMENTS], "loan_account_id", "semi"
    )
    assert_same_rows(lookup_df, disbursed_df.select(lookup_df.columns))


@pytest.mark.parametrize(
    ("job", "spec", "expected_near_the_top"),
    [
        (
            queries.fraud_feature_importance,
            FRAUD,
            {"velocity_1hr", "is_night_transaction", "distance_from_home_km"},
        ),
        (
            queries.delinquency_feature_importance,
            DELINQUENCY,
            {"persona", "cibil_score_at_decision"},
        ),
    ],
)
def test_feature_importance_ranks_a_known_predictor_in_top_five(
    spark, large_extracts, job, spec, expected_near_the_top
):
    ranking = job(spark, large_extracts).orderBy("importance_rank").collect()
    assert sorted(row.feature for row in ranking) == sorted(spec.features.names)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert expected_near_the_top & {row.feature for row in ranking[:5]}


def test_base_value_and_contributions_sum_to_log_odds(spark, large_extracts):
    probability = F.col("probability")
    totals_df = (
        queries.score_attributions(spark, large_extracts)
        .groupBy("model", "row_key", "probability", "base_log_odds")
        .agg(F.sum("contribution").alias("explained"))
    )
    error = F.abs(
        F.col("base_log_odds")
        + F.col("explained")
        - F.log(probability / (1 - probability))
    )
    max_errors = dict(totals_df.groupBy("model").agg(F.max(error)).collect())
    assert (
        set(max_errors) == {FRAUD.name, DELINQUENCY.name}
        and max(max_errors.values()) < 1e-8
    )


def test_contributions_match_brute_force_shapley_values(toy_model):
    leaves = attribution.load_tree_leaves(toy_model)
    features = range(len(TOY_MODEL_SPEC.features.names))

    def compute_expected_score(inputs, coalition):
        def get_branch_probability(feature, split_rule, goes_left, cover_fraction):
            is_left = (
                inputs[feature] in split_rule
                if isinstance(split_rule, list)
                else inputs[feature] <= split_rule
            )
            return is_left == goes_left if feature in coalition else cover_fraction

        return sum(
            value * math.prod(get_branch_probability(*branch) for branch in path)
            for value, path in leaves
        )

    def compute_shapley_value(inputs, feature):
        coalitions = [
            set(order[: order.index(feature)])
            for order in itertools.permutations(features)
        ]
        marginal_contributions = [
            compute_expected_score(inputs, coalition | {feature})
            - compute_expected_score(inputs, coalition)
            for coalition in coalitions
        ]
        return sum(marginal_contributions) / len(marginal_contributions)

    for row in attribution.with_attributions(
        toy_model, toy_model.artifacts.test_scores.read()
    ).take(10):
        assert row.contributions == pytest.approx(
            [compute_shapley_value(row[INPUTS], feature) for feature in features],
            abs=1e-12,
        )
    assert (
        attribution.rank_features(toy_model)
        .filter("feature = 'noise'")
        .first()
        .importance
        == 0
    )


def test_model_is_independent_of_test_labels_and_row_order(
    warehouse, toy_rows, toy_model
):
    test_scores_df = toy_model.artifacts.test_scores.read()
    is_test_row = (
        F.col("transaction_date")
        >= test_scores_df.select(F.min("transaction_date")).first()[0]
    )
    flipped_labels_df = toy_rows.withColumn(
        "is_fraud", F.col("is_fraud") != is_test_row
    ).repartition(5)
    retrained_model = training.train(
        Registry(warehouse, TOY_MODEL_SPEC), flipped_labels_df
    )

    score_cols = ("transaction_id", TOY_MODEL_SPEC.probability)
    assert_same_rows(
        retrained_model.artifacts.test_scores.read().select(*score_cols),
        test_scores_df.select(*score_cols),
    )
    assert toy_model.test_rows == 90 and toy_model.card["test"]["roc_auc"] > 0.9
    assert retrained_model.card["test"]["roc_auc"] == pytest.approx(
        1 - toy_model.card["test"]["roc_auc"]
    )


def test_scoring_accepts_unseen_categories_and_nulls_but_rejects_wrong_types(
    toy_rows, toy_model
):
    edge_case_df = toy_rows.withColumns(
        {"channel": F.lit("never seen"), "is_night": F.lit(None).cast("boolean")}
    )
    assert (
        toy_model.score(edge_case_df)
        .filter(F.col(TOY_MODEL_SPEC.probability).between(0, 1))
        .count()
        == 600
    )
    with pytest.raises(ValueError, match="amount double"):
        toy_model.score(toy_rows.withColumn("amount", F.col("amount").cast("string")))


@pytest.mark.parametrize("rows", [600, 12])
def test_categorical_splits_are_used_at_any_cardinality(warehouse, toy_rows, rows):
    stump_params = BoostingParams(max_depth=1, learning_rate=0.3, max_trees=1)
    spec = dataclasses.replace(
        TOY_MODEL_SPEC,
        features=Features((), (), ("terminal",)),
        candidates=(stump_params,),
    )
    is_even = F.substr("terminal", F.lit(2)).cast("int") % 2 == 0
    labelled_df = toy_rows.limit(rows).withColumn("is_fraud", is_even)
    model = training.train(Registry(warehouse, spec), labelled_df)
    correct_df = model.score(labelled_df).filter(
        (F.col(TOY_MODEL_SPEC.probability) > 0.5) == F.col("is_fraud")
    )
    assert correct_df.count() == rows


def test_single_class_yields_constant_model_and_registry_supports_rollback(
    warehouse, toy_rows
):
    registry = Registry(warehouse, TOY_MODEL_SPEC)
    with pytest.raises(NoChampionError):
        registry.champion()
    first_version = training.train(
        registry, toy_rows.withColumn("is_fraud", F.lit(True))
    )
    training.train(registry, toy_rows.limit(0))
    assert registry.champion().number == 2 and registry.champion().test_rows == 0

    registry.set_alias(CHAMPION, first_version)
    assert_same_rows(
        registry.champion()
        .score(toy_rows)
        .select(TOY_MODEL_SPEC.probability)
        .distinct(),
        [(1.0,)],
    )
    assert {
        row.importance for row in attribution.rank_features(first_version).collect()
    } == {0}


def test_search_saves_best_hyperparameters(warehouse, toy_rows):
    registry = Registry(warehouse, TOY_MODEL_SPEC)
    trials = training.search(registry, toy_rows, trials=3).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert [trial.trial for trial in trials] == [1, 2, 3]
    assert best_trial == max(trials, key=lambda trial: trial.average_precision)
    assert all(1 <= trial.trees_used <= trial.max_trees for trial in trials)
    assert registry.tuned_settings().learning_rate == best_trial.learning_rate


def test_premature_early_stop_is_rejected_when_more_trees_score_better(
    warehouse, toy_rows
):
    early_stop_params = BoostingParams(
        max_depth=1, learning_rate=0.5, max_trees=8, min_gain=0.9
    )
    model = training.train(
        Registry(
            warehouse,
            dataclasses.replace(TOY_MODEL_SPEC, candidates=(early_stop_params,)),
        ),
        toy_rows,
    )
    assert model.card["trees_used"] == 8


@pytest.mark.usefixtures("shallow_searches")
@pytest.mark.parametrize(
    ("search", "train", "spec"),
    [
        (queries.fraud_parameter_search, queries.train_fraud_model, FRAUD),
        (
            queries.delinquency_parameter_search,
            queries.train_delinquency_model,
            DELINQUENCY,
        ),
    ],
    ids=["fraud", "delinquency"],
)
def test_training_evaluates_tuned_hyperparameters(spark, extracts, search, train, spec):
    best_trial = search(spark, extracts, trials=2).filter("is_best").first()
    train(spark, extracts)
    last_trial = queries.champion(spark, extracts, None, spec).card["trials"][-1]
    assert last_trial["settings"]["learning_rate"] == best_trial.learning_rate
    assert last_trial["score"] == pytest.approx(best_trial[spec.metric])


@pytest.mark.usefixtures("shallow_searches")
def test_retraining_uses_best_trial_and_stores_precision_recall_curve(
    spark, extracts, warehouse
):
    points = (
        queries.retrain_champions(spark, extracts, warehouse.root, trials=2)
        .filter("model = 'fraud'")
        .collect()
    )
    points.sort(key=lambda point: point.positive_rank)
    best_trial = Registry(warehouse, FRAUD).trials.read().filter("is_best").first()
    first_point = points[0]
    assert (first_point.trials, first_point.best_trial, first_point.learning_rate) == (
        2,
        best_trial.trial,
        best_trial.learning_rate,
    )
    assert [point.positive_rank for point in points] == list(
        range(1, points[-1].true_positives + 1)
    )
    assert [point.threshold for point in points] == sorted(
        (point.threshold for point in points), reverse=True
    )
    assert first_point.average_precision == pytest.approx(
        sum(point.precision_at for point in points) / len(points)
    )
    assert Registry(warehouse, DELINQUENCY).champion().artifacts.test_curve.exists()


@pytest.mark.parametrize(
    "job", [queries.fraud_parameter_search, queries.delinquency_parameter_search]
)
def test_search_selects_first_trial_on_empty_input(spark, empty_extracts, job):
    results = [
        (trial.trial, *trial[-3:]) for trial in job(spark, empty_extracts).collect()
    ]
    assert results == [
        (trial_number, 0, None, trial_number == 1) for trial_number in range(1, 51)
    ]


@pytest.mark.parametrize("spec", [FRAUD, DELINQUENCY], ids=lambda spec: spec.name)
def test_hyperparameter_sampling_is_deterministic_and_covers_search_space(spec):
    samples = training.draw_settings(spec.lowest, spec.highest, 50, seed=1)
    assert (
        samples == training.draw_settings(spec.lowest, spec.highest, 50, seed=1)
        and len(set(samples)) == 50
    )
    assert {params.max_depth for params in samples} == set(range(3, 11))
    for params in samples:
        bounds = zip(*map(dataclasses.astuple, (spec.lowest, params, spec.highest)))
        assert all(low <= value <= high for low, value, high in bounds)


def test_top_cases_break_ties_by_id(spark):
    scores_df = frame(
        spark,
        "loan_account_id string, escalation_probability double",
        [("b", 0.9), ("a", 0.9), ("c", 0.1)],
    )
    empty_predictions_df = frame(
        spark, "transaction_id string, fraud_probability double", []
    )
    assert_same_rows(
        scoring.get_top_cases(scores_df, empty_predictions_df, 2),
        [("loan", 1, "a", 0.9), ("loan", 2, "b", 0.9)],
    )


def test_streaming_scores_match_batch_when_deliveries_span_multiple_files(
    spark, large_extracts, warehouse, landing, monkeypatch
):
    monkeypatch.setattr("lendmill.sources.landing.FILES_PER_BATCH", 1)
    model = queries.champion(spark, large_extracts, None, FRAUD)
    records = make_edge_case_transactions(300, seed=10)
    for delivery_index in range(3):
        delivery_records = [
            row
            for row in records
            if min(max((row["created_at"] - START).days // 150, 0), 2) == delivery_index
        ]
        for file_index in range(3):
            write_landing_file(
                landing,
                TRANSACTIONS,
                f"part {delivery_index}.{file_index}",
                delivery_records[file_index::3],
            )
        streamed_df = maintain_fraud_scores(warehouse, landing, model)
    batch_df = scoring.with_fraud_alert(
        model, build_transaction_facts(make_staging_view(spark, TRANSACTIONS, records))
    )
    assert_same_rows(streamed_df, batch_df)


def test_stream_reads_old_partitions_only_for_late_row_after_long_inactivity(
    spark, large_extracts, warehouse, landing
):
    def make_purchases(*day_offsets):
        return [
            make_transaction(f"T{day}", START + timedelta(day), device_id="phone")
            for day in day_offsets
        ]

    model = queries.champion(spark, large_extracts, None, FRAUD)
    write_landing_file(landing, TRANSACTIONS, "history", make_purchases(0, 40, 80, 400))
    maintain_fraud_scores(warehouse, landing, model)
    predictions_table = warehouse.table(GOLD, "live_fraud_predictions")
    device_usage_df = warehouse.read(SILVER, "live_device_uses")
    history_df = get_feature_history(
        make_staging_view(spark, TRANSACTIONS, make_purchases(410)),
        predictions_table,
        device_usage_df,
    )
    assert sum(predictions_table.path in file for file in history_df.inputFiles()) == 1

    write_landing_file(landing, TRANSACTIONS, "late", make_purchases(300))
    late_row = (
        maintain_fraud_scores(warehouse, landing, model)
        .filter("transaction_id = 'T300'")
        .first()
    )
    assert (late_row.time_since_last_txn_mins, late_row.is_new_device) == (
        220 * 24 * 60,
        False,
    )
