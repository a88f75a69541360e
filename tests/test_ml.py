"""Test training and scoring on synthetic patient data with labels drawn from a known model."""

import json
from itertools import permutations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.jobs import (
    activity,
    model_selection,
    prediction,
    retraining,
    serving,
    training,
)
from tallyloom.ml import blocks, features, scoring
from tallyloom.ml.baseline import compute_odds_ratios
from tallyloom.ml.features import FEATURES, LABELLED_COLUMNS, EmptyTrainingDataError
from tallyloom.ml.network import Network
from tallyloom.ml.resume import continue_training
from tallyloom.ml.store import ModelStore, NoModelError
from tallyloom.ml.training import NetworkSpec, TrainingConfig, fit_network, fit_networks
from tallyloom.plans import training as plans
from tallyloom.plans.activity import activity_classifier
from tallyloom.plans.scoring import job_explain_predictions
from tallyloom.session import create_local_df, settings
from tallyloom.streaming.runner import StreamOptions
from tests.odd_rows import PATIENT_LINES, reading
from tests.support import (
    SCORING_REQUEST_FIELDS,
    timestamp_at,
    add_text_file,
    add_parquet_file,
    rows,
    read_output_lines,
)

WIDTHS = (8, 12, 8, 1)
SCHEMA = ", ".join(f"{name} double" for name in LABELLED_COLUMNS)
INVALID_RECORDS = np.array([[np.nan] + [1] * 8, [np.inf] + [0] * 8, [1] * 8 + [2]])


def patients(count, seed=0, curved=True):
    """Generate mixed-scale features and labels, with a nonlinear decision boundary if `curved`."""
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(count, 8))
    logit = 2 * z[:, 1] + (6 * np.abs(z[:, 5]) - 6 if curved else z[:, 5] - 1)
    labels = rng.random(count) < 1 / (1 + np.exp(-logit))
    values = z * [3, 30, 12, 9, 100, 7, 0.3, 10] + [4, 120, 70, 20, 80, 32, 0.5, 35]
    return np.column_stack([np.around(values, 3), labels])


def to_dataframe(spark, data):
    return create_local_df(spark, data.tolist(), SCHEMA)


def to_csv_lines(data):
    return [",".join(map(str, row)) for row in data.tolist()]


def numbered(spark, lines):
    return create_local_df(spark, list(enumerate(lines)), "line_id bigint, line string")


def accuracy(network, data):
    return np.mean((network.probabilities(data[:, :8]) > 0.5) == data[:, 8])


def reference_loss(weights, data):
    """Compute the mean cross-entropy directly from the stored flat weight vector."""
    w1, b1, w2, b2, w3, b3 = np.split(weights, np.cumsum([96, 12, 96, 8, 8]))
    h = np.maximum(0, b1 + data[:, :8] @ w1.reshape(12, 8).T)
    z = b3 + np.maximum(0, b2 + h @ w2.reshape(8, 12).T) @ w3
    return np.mean(np.log(1 + np.exp(z)) - data[:, 8] * z)


def numeric_gradient(weights, data):
    """Compute the complex-step gradient, avoiding finite-difference precision loss on any CPU."""
    steps = np.eye(len(weights)) * 1e-20j
    return (
        np.array([reference_loss(weights + step, data).imag for step in steps]) / 1e-20
    )


def make_small_weight_network(seed=0):
    return Network(WIDTHS, np.random.default_rng(seed).normal(0, 0.1, 221))


def test_continue_training_matches_reference_adam_and_resumes(spark, path, stored_as):
    data = patients(60)
    weights = make_small_weight_network().values
    moment1 = moment2 = 0
    losses = [reference_loss(weights, data)]
    for step in range(1, 21):
        gradient = numeric_gradient(weights, data)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-7
        weights = weights - 0.001 * moment1 / (1 - 0.9**step) / scale
        losses.append(reference_loss(weights, data))

    df = to_dataframe(spark, data)
    uninterrupted, history = continue_training(
        df, make_small_weight_network(), 20, path("whole")
    )
    assert uninterrupted.values == pytest.approx(weights, abs=1e-6)
    assert [report.loss for report in history] == pytest.approx(losses, rel=1e-6)
    continue_training(df, make_small_weight_network(), 7, path("stopped"))
    resumed, resumed_history = continue_training(
        df, make_small_weight_network(), 20, path("stopped")
    )
    assert (
        resumed.values.tolist() == uninterrupted.values.tolist()
        and resumed_history == history
    )

    data_dir = stored_as(
        "patient_records", to_dataframe(spark, np.concatenate([data, INVALID_RECORDS]))
    )
    ModelStore(spark, f"{data_dir}/saved_models.parquet").save(
        make_small_weight_network()
    )
    reports = sorted(plans.mlp_resume_training(spark, data_dir).collect())
    assert [report.loss for report in reports] == pytest.approx(losses, rel=1e-6)
    assert reports[-1].weight_norm == pytest.approx(np.linalg.norm(weights), rel=1e-6)


def test_partial_sums_above_collect_limit_are_reduced_on_executors(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_SUMS", 2)
    with blocks.Blocks(spark.range(0, 4, 1, 7), ["id"], 7) as id_blocks:
        total = id_blocks.sum(
            lambda matrices: np.array([1.0, sum(m.sum() for m in matrices)])
        )
    assert total.tolist() == [7, 6]


def test_both_scorers_match_network_after_save_and_load(spark, path):
    data = patients(160)
    store = ModelStore(spark, path("model"))
    store.save(make_small_weight_network(1))
    store.save(
        Network.initial((8, 6, 4, 1), 2).with_scaling(data[0, :8], np.full(8, 0.02))
    )
    assert list(store.networks()) == [2]
    network = store.current().network
    expected = sorted(network.probabilities(data[:, :8]))
    df = to_dataframe(spark, data)
    for scored_df in (
        scoring.predict(df, network),
        scoring.predict_in_batches(df, network, 75),
    ):
        actual = sorted(value for (value,) in rows(scored_df, "probability").elements())
        assert actual == pytest.approx(expected, rel=1e-12)


def test_scale_features_adds_feature_vector_and_saves_scaling_stats(spark, path):
    data = patients(50)
    data[:, 0] = 0.1
    report = training.scale_features(spark, to_dataframe(spark, data), path("out"))
    assert all(list(row.features) == list(row[:8]) for row in report["rows"].collect())
    scaled_df = features.ScalingStats.load(spark, path("out/scaling")).apply(
        to_dataframe(spark, data)
    )
    assert rows(scaled_df, *FEATURES) == rows(report["rows"], *FEATURES)
    assert rows(scaled_df, FEATURES[0]) == {(0.0,): 50}


def test_network_learns_nonlinear_boundary_despite_duplicates_and_constant_feature(
    spark,
):
    train_data = patients(3_000)
    test_data = patients(2_000, seed=1)
    train_data[:, 0] = test_data[:, 0] = 0.1
    with_duplicates = np.concatenate(
        [train_data, np.repeat(train_data[:1], 1_500, axis=0)]
    )
    assert accuracy(fit_network(to_dataframe(spark, with_duplicates)), test_data) > 0.85


def test_training_is_robust_to_extreme_outliers(spark):
    data = patients(3_000)
    data[:8, :8][np.diag_indices(8)] = 1e7
    assert (
        accuracy(fit_network(to_dataframe(spark, data)), patients(2_000, seed=1)) > 0.85
    )


def test_model_is_independent_of_holdout_rows_and_row_order(spark):
    def fit(train_data, holdout_data):
        df = to_dataframe(spark, train_data).withColumn("fold_no", lit(0))
        df = df.union(to_dataframe(spark, holdout_data).withColumn("fold_no", lit(1)))
        specs = [NetworkSpec(held_out_fold=fold) for fold in range(5)]
        return fit_networks(df, specs, TrainingConfig(max_passes=3))[1].values

    data = patients(1_200)
    assert (
        fit(data, patients(4_000, 1)).tolist()
        == fit(data[::-1], patients(90, 2)).tolist()
    )


def test_model_is_independent_of_partition_count(spark):
    def fit(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            df = to_dataframe(spark, patients(1_500)).repartition(num_partitions)
            return fit_network(df, TrainingConfig(max_passes=3)).values.tolist()

    assert fit(2) == fit(8)


def test_failed_save_preserves_previous_model_and_unrelated_table(
    spark, path, monkeypatch
):
    store = ModelStore(spark, path("model"))
    store.save(make_small_weight_network(1))
    spark.range(2).write.parquet(path("foreign"))
    with pytest.raises(FileExistsError):
        ModelStore(spark, path("foreign")).save(make_small_weight_network())
    monkeypatch.setattr(
        F, "current_timestamp", lambda: raise_error("full").cast("timestamp")
    )
    with pytest.raises(Exception, match="full"):
        store.save(make_small_weight_network(2))
    assert (
        store.current().network.values.tolist()
        == make_small_weight_network(1).values.tolist()
    )


def test_feature_effects_match_brute_force_shapley_values(spark, stored_as):
    data = np.repeat(patients(1), 20, axis=0)
    network = make_small_weight_network()
    data[:, :4] = patients(20)[:, :4]
    data[0, 0], data[1, 1] = np.nan, np.inf
    records = [(record_id, *row) for record_id, row in enumerate(data.tolist())]
    data_dir = stored_as(
        "patient_records", create_local_df(spark, records, f"record_id long, {SCHEMA}")
    )
    ModelStore(spark, f"{data_dir}/saved_models.parquet").save(network)
    imputed = np.nan_to_num(data[:, :8], posinf=0)
    actual = sorted(job_explain_predictions(spark, data_dir).collect())
    for record, (_, probability, base, *effects) in zip(imputed, actual, strict=True):
        expected = np.zeros(8)
        for order in permutations(range(4)):
            coalitions = [np.isin(range(8), order[:size]) for size in range(5)]
            probs = network.probabilities(
                np.where(coalitions, record, imputed.mean(axis=0))
            )
            expected[list(order)] += np.diff(probs) / 24
        assert [probability, base, *effects] == pytest.approx(
            [*probs[::-4], *expected], abs=1e-12
        )


def test_train_csv_quarantines_invalid_rows_and_saves_model_for_scoring(spark, path):
    data = patients(1_500)
    add_text_file(path("in"), to_csv_lines(data) + PATIENT_LINES[2:])
    report = training.train_csv(spark, path("in"), path("out"), path("model"))
    (metrics,) = map(json.loads, read_output_lines(path("out/metrics")))
    assert report.figures == {"rows_rejected": len(PATIENT_LINES) - 2}
    assert metrics["rows_used"] == 1_500 and metrics["accuracy"] > 0.8
    network = ModelStore(spark, path("model")).current().network
    assert metrics["accuracy"] == pytest.approx(accuracy(network, data))

    add_text_file(path("intake"), ["1,2,3", "1,,3", "1,two"])
    scoring_report = prediction.predict_csv(
        spark, [path("intake")], path("scored"), path("model")
    )
    assert scoring_report.figures == {"num_parse_errors": 1}
    (record,) = map(json.loads, read_output_lines(path("scored/outcome=scored")))
    assert [record[name] for name in FEATURES] == [1, 0, 3, 0, 0, 0, 0, 0]


def test_jobs_raise_on_invalid_input(spark, path):
    add_text_file(path("in"), ["no,label"])
    with pytest.raises(EmptyTrainingDataError):
        training.train_csv(spark, path("in"), path("out"), path("model"))
    with pytest.raises(NoModelError):
        prediction.predict_csv(spark, path("in"), path("out"), path("model"))
    with pytest.raises(ValueError, match="unknown model"):
        training.train_stored_table(spark, "forest", "database", "table", path("model"))
    strings_df = spark.sql("SELECT '1', '2', '3', '4', '5', '6', '7', 'eight', '1'")
    with pytest.raises(PySparkException, match="not a number: eight"):
        features.select_training_columns(strings_df).collect()


def test_cross_validation_scores_every_labelled_line_once(spark, path):
    lines = to_csv_lines(patients(2_600))
    with_unlabelled_df = numbered(spark, [*lines, "", "a,b"])
    report = model_selection.cross_validate(spark, with_unlabelled_df, path("out"))
    actual = rows(
        report["predictions"], "line_id", "fold_no", "class_label", "predicted_class"
    )
    folds = [
        (index, sum(json.dumps(line).encode()) % 5) for index, line in enumerate(lines)
    ]
    assert sorted(row[:2] for row in actual.elements()) == folds
    assert np.mean([row[2] == row[3] for row in actual]) > 0.83
    fold_accuracy = dict(rows(report["metrics"], "fold_no", "accuracy").elements())
    assert fold_accuracy.pop(None) == pytest.approx(
        np.mean(list(fold_accuracy.values()))
    )


def test_width_search_saves_network_with_lowest_test_loss(spark, path):
    lines_df = numbered(spark, to_csv_lines(patients(2_600)) + PATIENT_LINES)
    report = model_selection.search_widths(spark, lines_df, path("out"), path("model"))
    trials = report["metrics"].collect()
    (best,) = (trial for trial in trials if trial.chosen)
    assert len(trials) == 3 and best.test_loss == min(
        trial.test_loss for trial in trials
    )
    assert best.test_accuracy > 0.83
    saved = ModelStore(spark, path("model")).current().network
    assert saved.widths == (8, best.first_width, best.second_width, 1)


def test_logistic_baseline_matches_newtons_method(spark, stored_as):
    data = patients(800, curved=False)
    design = np.column_stack([np.ones(len(data)), data[:, :8]])
    weights = np.zeros(9)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None])
        weights += np.linalg.solve(hessian, design.T @ (data[:, 8] - fitted))
    data_dir = stored_as(
        "patient_records", to_dataframe(spark, np.concatenate([data, INVALID_RECORDS]))
    )
    odds_ratios = dict(
        rows(plans.logistic_baseline(spark, data_dir), "term", "odds_ratio").elements()
    )
    actual = [odds_ratios[term] for term in ("intercept", *FEATURES)]
    assert actual == pytest.approx(np.exp(weights), rel=1e-9)


def test_logistic_baseline_handles_collinearity_and_perfect_separation(spark):
    data = patients(40)
    data[:, 0], data[:, 8] = 1, data[:, 1] > 120
    assert rows(compute_odds_ratios(to_dataframe(spark, data)), "rows_used") == {
        (40,): 9
    }


def test_activities_are_recognised_from_motion(spark, path, stored_as):
    rng = np.random.default_rng(3)
    centres = {"sit": (0, 0, 1), "": (1, 0, 0), "walk ": (0, 2, 0)}
    lines = [
        reading(index, gt=name, **dict(zip("xyz", rng.normal(centre, 0.2))))
        for name, centre in centres.items()
        for index in range(200)
    ]
    edge_cases = [
        reading(gt="null", x=0, y=2, z=0),
        reading(x=None),
        reading(gt="once"),
        "{",
    ]
    lines_df = numbered(spark, lines + edge_cases)
    report = activity.recognise_activities(spark, lines_df, path("out"), path("model"))
    assert report["metrics"].first().accuracy > 0.95
    assert list(rows(report["predictions"].where("activity IS NULL"))) == [
        (600, None, "walk ")
    ]
    plan_df = activity_classifier(spark, stored_as("activity_lines", lines_df))
    assert rows(plan_df) == rows(report["predictions"])


@pytest.mark.parametrize("wild_values", [(), (1e8, 1e25)])
def test_activity_classifier_is_robust_to_outliers(
    spark, data_root, stored_as, wild_values
):
    sample_df = spark.read.parquet(str(data_root / "sf0.01/activity_lines.parquet"))
    outliers_df = numbered(
        spark, [reading(n, x=value) for value in wild_values for n in range(10)]
    )
    data_dir = stored_as(
        "activity_lines", sample_df.select("line_id", "line").union(outliers_df)
    )
    predictions = activity_classifier(spark, data_dir).dropna().toPandas()
    majority_share = predictions.activity.value_counts(normalize=True).max()
    assert (
        predictions.activity == predictions.predicted_activity
    ).mean() >= majority_share + 0.2


def test_retraining_decisions_are_independent_of_micro_batch_size(spark, path):
    requests = [
        (0, timestamp_at(0), "POST", "t", json.dumps({"columns": LABELLED_COLUMNS}))
    ]
    for request_id, seconds in enumerate((10, 20, 110), 1):
        records = [
            dict(zip(LABELLED_COLUMNS, row))
            for row in patients(40, request_id).tolist()
        ]
        requests.append(
            (request_id, timestamp_at(seconds), "PUT", "t", json.dumps(records))
        )
    schema = to_arrow_schema(StructType.fromDDL(retraining.TABLE_REQUEST_SCHEMA))
    for file_rows in (requests[:2], requests[2:]):
        add_parquet_file(path("requests"), file_rows, schema)

    def collect_decisions(files_per_batch):
        names = ("model", "decisions", "checkpoint", "database")
        paths = [path(f"{name}{files_per_batch}") for name in names]
        config = (
            100,
            TrainingConfig(max_passes=1),
            StreamOptions("end", files_per_batch),
        )
        inputs = path("requests"), f"batches_of_{files_per_batch}", "t"
        return rows(
            retraining.retrain_continuously(spark, *inputs, *paths, *config)[
                "decisions"
            ]
        )

    single_batch = collect_decisions(2)
    assert (
        sorted(row[0] for row in single_batch) == [timestamp_at(20), timestamp_at(110)]
        and collect_decisions(1) == single_batch
    )


def test_newly_published_model_scores_subsequent_requests(spark, path):
    store = ModelStore(spark, path("model"))
    paths = [path(name) for name in ("requests", "out", "model", "checkpoint")]
    for seconds, requests in ((10, {1: 9, 2: 10}), (20, {2: 10, 3: 19, 4: 20})):
        store.publish(make_small_weight_network(seconds), lit(timestamp_at(seconds)))
        records = [
            (request_id, timestamp_at(time), "mlp", "[{}]")
            for request_id, time in requests.items()
        ]
        add_parquet_file(path("requests"), records, SCORING_REQUEST_FIELDS)
        report = serving.score_with_model_updates(spark, *paths, StreamOptions("idle"))
    actual = rows(report["predictions"], "request_id", "model_id")
    assert sorted(actual.elements()) == [(1, None), (2, 1), (3, 1), (4, 2)]


def test_candidate_is_promoted_only_if_better_than_served_model(spark, path):
    store = ModelStore(spark, path("model"))
    df = to_dataframe(spark, patients(1_500))
    store.publish(make_small_weight_network(), timestamp_micros(lit(0)))
    first, rerun = (
        retraining.train_and_promote_if_better(df, store, 5).first() for _ in range(2)
    )
    assert first.promoted and first.candidate_loss < first.served_loss
    assert (
        not rerun.promoted
        and rerun.model_id == first.model_id == store.current().model_id
    )


def test_model_selection_plans_evaluate_on_holdout_data(spark, stored_as):
    lines_df = numbered(spark, to_csv_lines(patients(2_600)) + PATIENT_LINES[2:])
    data_dir = stored_as("patient_lines", lines_df)
    folds = plans.mlp_cross_validation(spark, data_dir).toPandas()
    assert (
        len(folds) == 2_600
        and (folds.predicted_class == folds.class_label).mean() > 0.83
    )
    best = plans.mlp_width_search(spark, data_dir).where("chosen").first()
    assert best.train_rows + best.test_rows == 2_600 and best.test_accuracy > 0.83


def beats_majority_baseline(model_accuracy, positives, total):
    return model_accuracy >= max(positives, total - positives) / total + 0.05


@pytest.mark.parametrize("plan", [plans.job_split_train, plans.job_train_stored_table])
def test_reported_accuracy_beats_majority_baseline_on_sample_tables(
    spark, data_root, plan
):
    metrics = plan(spark, str(data_root / "sf0.01")).collect()
    assert metrics
    assert all(
        beats_majority_baseline(m.accuracy, m.positives, m.rows_used) for m in metrics
    )


@pytest.mark.parametrize("plan", [plans.job_train_sql, plans.mlp_holdout_predictions])
def test_predictions_beat_majority_baseline_on_sample_tables(spark, data_root, plan):
    predictions = plan(spark, str(data_root / "sf0.01")).toPandas()
    assert (predictions.predicted_class == (predictions.probability > 0.5)).all()
    model_accuracy = (predictions.predicted_class == predictions.class_label).mean()
    assert beats_majority_baseline(
        model_accuracy, predictions.class_label.sum(), len(predictions)
    )


def test_model_is_retrained_as_sample_table_grows(spark, data_root):
    decisions = sorted(
        plans.continuous_retraining(spark, str(data_root / "sf0.01")).collect()
    )
    assert len(decisions) > 1 and decisions[0].train_rows < decisions[-1].train_rows
    assert all(
        row.promoted == (row.candidate_loss < row.served_loss) for row in decisions
    )
