"""Evaluate the models on holdout data against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from ledgerloom.models import classifier, completion, retries
from ledgerloom.models.segments import SegmentationModel
from ledgerloom.queries import analytics
from ledgerloom.schemas import DOWNLOAD_LOG, LEDGER, SUMMARY
from tests.builders import make_attempt, make_df, order, values


def area_under_roc(scores, labels):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores, float)).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def predict_group_positive_rate(group_col, label_col, train_df, test_df):
    """Predict each test row's probability as its group's positive rate in the training set."""
    labels = train_df[label_col].astype(float)
    rates = labels.groupby(train_df[group_col].fillna("missing")).mean()
    return test_df[group_col].fillna("missing").map(rates).fillna(labels.mean())


def test_completion_model_beats_payment_method_baseline(spark, data_root):
    ledger = pd.read_parquet(data_root / "sf0.01" / "order_ledger.parquet")
    ledger["done"] = ledger.status == 1
    train_df = ledger[ledger.created_at < analytics.SCORE_ORDERS_FROM]
    test_df = ledger[ledger.created_at >= analytics.SCORE_ORDERS_FROM]

    result = analytics.order_completion_model(
        spark, str(data_root / "sf0.01")
    ).toPandas()

    scored = test_df.merge(result, on="partner_order_id")
    assert (
        len(scored) == len(test_df) == len(result)
        and (scored.completed == scored.done).all()
    )
    baseline = predict_group_positive_rate(
        "payment_method_id", "done", train_df, scored
    )
    assert area_under_roc(scored.probability, scored.done) > area_under_roc(
        baseline, scored.done
    )
    assert scored.probability.mean() == pytest.approx(scored.done.mean(), abs=0.06)


@pytest.mark.parametrize("statuses", [[], [1, 1], [1, 0, None]])
def test_saved_model_scores_unseen_orders_without_label_leakage(
    spark, tmp_path, statuses
):
    train_rows = [
        order(str(n), status=status, partner_id="p")
        for n, status in enumerate(statuses)
    ]
    completion.train(make_df(spark, LEDGER, train_rows), tmp_path / "model")
    pair = [
        order(str(status), status=status, amount="-1", partner_id="new")
        for status in (0, 1)
    ]

    model = classifier.load(spark, tmp_path / "model")
    scored = values(
        completion.score(model, make_df(spark, LEDGER, [*pair, order("null")]))
    )

    assert all(0 < probability < 1 for _, _, probability in scored)
    assert scored[0][2] == scored[1][2]


def test_retry_model_beats_error_type_baseline(spark, data_root):
    log = pd.read_parquet(
        data_root / "sf0.1" / "download_attempts.parquet"
    ).drop_duplicates()
    log = log.sort_values(["partner_order_id", "attempt"])
    log[["label", "next_at"]] = log.groupby("partner_order_id")[
        ["ok", "attempted_at"]
    ].shift(-1)
    failed = log[~log.ok]
    cutoff = analytics.SCORE_RETRIES_FROM
    train_df = failed[(failed.attempted_at < cutoff) & (failed.next_at < cutoff)]
    test_df = failed[failed.attempted_at >= cutoff]

    result = analytics.retry_success_model(spark, str(data_root / "sf0.1")).toPandas()

    scored = test_df.merge(result, on=["partner_order_id", "attempt"])
    assert len(scored) == len(test_df) == len(result)
    assert scored.next_ok.astype("boolean").equals(scored.label.astype("boolean"))
    scored = scored.dropna(subset="label")
    baseline = predict_group_positive_rate("error", "label", train_df, scored)
    assert area_under_roc(scored.probability, scored.label) > area_under_roc(
        baseline, scored.label
    )


def test_retry_features_do_not_leak_future_attempts(spark):
    def build_features(rows):
        failed = retries.build_failure_examples(
            make_df(spark, DOWNLOAD_LOG, rows)
        ).where("attempt <= 2")
        return values(failed.drop("next_ok", "next_attempted_at"))

    earlier = [make_attempt("1", 1, False, "timeout"), make_attempt("1", 2, False)]
    later = [
        make_attempt("1", attempt, attempt == 3, "http_404") for attempt in range(3, 20)
    ]
    assert build_features(earlier) == build_features(earlier * 2 + later)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_kmeans_cost(points, n_init=60):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segments_are_near_optimal_and_match_saved_model(spark, data_root, tmp_path):
    result = analytics.customer_segments(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )

    df = result.toPandas()
    completion_rate = df.completed_orders / df.total_orders
    avg_amount = df.avgamount.where(df.avgamount > 0)
    features = pd.concat(
        [np.log(df.total_orders), completion_rate, np.log(avg_amount)], axis=1
    )
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    assert set(df.segment) == set(range(5))
    centroids = np.array(
        [points[df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == df.segment).mean() >= 0.97
    assert distances[df.index, df.segment].sum() <= 1.15 * best_kmeans_cost(points)
    loaded_model = SegmentationModel.load(spark, tmp_path)
    assert values(loaded_model.assign(result.drop("segment"))) == values(result)


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_get_same_segment(spark, customers):
    summary = make_df(
        spark, SUMMARY, [{"total_orders": 2, "completed_orders": 0}] * customers
    )
    assert (
        values(SegmentationModel.fit(summary).assign(summary), "segment")
        == [(0,)] * customers
    )
