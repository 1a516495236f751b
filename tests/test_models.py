"""Tests that compare models with simple baselines on holdout data and check deterministic columns against pandas."""

from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from chronolake.models import recommendations
from chronolake.models.categories import predict_categories
from chronolake.plans import learning
from tests.support import (
    run_reference_sql,
    make_df,
    order,
    make_product,
    rows,
    write_feeds,
)

MONTH = timedelta(days=30)
MODELS = [
    learning.category_order_forecast,
    learning.customer_segments,
    learning.product_category_model,
    learning.product_recommendations,
    learning.repurchase_model,
]


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("0.1")


@pytest.fixture(scope="module")
def facts(data_dir):
    return run_reference_sql("fact_orders", data_dir).to_pandas()


def run_plan_to_pandas(plan, spark, data_dir):
    return plan(spark, data_dir).toArrow().to_pandas()


def test_repurchase_model_meets_auc_threshold(spark, data_dir, facts):
    scored = run_plan_to_pandas(learning.repurchase_model, spark, data_dir).set_index(
        "customer_id"
    )
    is_past = facts.ordered_at <= facts.ordered_at.max() - MONTH
    assert (
        scored.past_orders.to_dict()
        == facts[is_past].customer_id.value_counts().to_dict()
    )
    assert (
        scored.ordered_again == scored.index.isin(facts[~is_past].customer_id)
    ).all()
    assert scored.score.between(0, 1).all()

    positive_ranks = scored.score.rank()[scored.ordered_again]
    assert (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored) - len(positive_ranks)
    ) >= 0.75


def test_repurchase_scores_have_no_leakage_from_after_cutoff(spark, tmp_path_factory):
    past_orders = [
        order(f"O{day}", f"2026-0{1 + day % 4}-{day:02}", customer_id=f"C{day % 11}")
        for day in range(1, 25)
    ]

    def compute_scores(repeat_customer_id):
        orders = [
            row | {"batch_no": 1}
            for row in (
                *past_orders,
                order("last", "2026-06-01", customer_id=repeat_customer_id),
            )
        ]
        feeds_dir = write_feeds(tmp_path_factory.mktemp("feeds"), raw_orders=orders)
        return dict(
            rows(learning.repurchase_model(spark, feeds_dir), "customer_id", "score")
        )

    assert compute_scores("C1") == pytest.approx(compute_scores("C2"))


def test_segments_have_low_within_cluster_variance(spark, data_dir, facts):
    customers = run_plan_to_pandas(
        learning.customer_segments, spark, data_dir
    ).set_index("customer_id")
    last_order_date = facts.ordered_at.dt.floor("D").groupby(facts.customer_id).max()
    assert (
        customers.recency_days.to_dict()
        == (last_order_date.max() - last_order_date).dt.days.to_dict()
    )
    assert (
        customers.revenue.to_dict()
        == facts.groupby("customer_id").order_amount.sum().to_dict()
    )
    assert set(customers.segment) == set(range(5))

    log_features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    squared_errors = (
        scaled_features - scaled_features.groupby(customers.segment).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum() <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, scale):
    orders = (
        run_reference_sql("fact_orders", sample_dir(scale))
        .to_pandas()
        .fillna({"category": ""})
    )
    daily_counts = (
        orders.groupby(["category", orders.ordered_at.dt.date]).size().to_dict()
    )
    forecast = run_plan_to_pandas(
        learning.category_order_forecast, spark, sample_dir(scale)
    ).fillna({"category": ""})
    holdout_start = orders.ordered_at.max().date() - timedelta(days=13)
    assert len(forecast) == 14 * orders.category.nunique()
    assert list(forecast.actual_orders) == [
        daily_counts.get(key, 0) for key in zip(forecast.category, forecast.order_date)
    ]

    baseline_dates = [
        holdout_start + timedelta(days=(day - holdout_start).days % 7 - 7)
        for day in forecast.order_date
    ]
    baseline = pd.Series(
        daily_counts.get(key, 0) for key in zip(forecast.category, baseline_dates)
    )
    assert (forecast.forecast_orders - forecast.actual_orders).abs().mean() < (
        baseline - forecast.actual_orders
    ).abs().mean()


def test_category_model_meets_accuracy_threshold_and_covers_quarantined_products(
    spark, data_dir
):
    products = run_plan_to_pandas(learning.product_category_model, spark, data_dir)
    labeled = products.dropna(subset="category")
    assert (
        len(products)
        > len(labeled)
        == len(run_reference_sql("silver_products", data_dir))
    )
    assert products.predicted_category.isin(labeled.category).all()
    assert (labeled.predicted_category == labeled.category).mean() >= 0.6


def test_category_predictions_match_leave_one_out(spark):
    examples = [
        ("red kite", "Toys"),
        ("kite", "Toys"),
        ("red pan", "Kitchen"),
        ("kite pan", "Audio"),
    ]
    examples += [("?", "Zoo"), ("pan", "Zoo")]

    def predict(held_out_key):
        products = [
            (key, name, None if key == held_out_key else label)
            for key, (name, label) in enumerate(examples)
        ]
        predictions_df = predict_categories(
            make_df(
                spark, products, "product_id int, product_name string, category string"
            )
        )
        return rows(predictions_df, "product_id", "predicted_category")

    assert predict(None) == [predict(key)[key] for key in range(len(examples))]


def test_recommendations_beat_popularity_baseline(spark, data_dir, facts):
    orders = facts.dropna(subset="category")
    is_past = orders.ordered_at <= orders.ordered_at.max() - MONTH
    train_pairs, holdout_pairs = (
        set(zip(split.customer_id, split.product_id))
        for split in (orders[is_past], orders[~is_past])
    )
    buyer_counts = orders[is_past].groupby("product_id").customer_id.nunique()
    popular_items = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline_pairs = {
        (buyer, item)
        for buyer in orders[is_past].customer_id.unique()
        for item in islice(
            (item for item in popular_items if (buyer, item) not in train_pairs), 5
        )
    }
    recommended_pairs = set(
        rows(
            learning.product_recommendations(spark, data_dir),
            "customer_id",
            "product_id",
        )
    )
    assert (
        len(recommended_pairs) == len(baseline_pairs)
        and not recommended_pairs & train_pairs
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    rng = np.random.default_rng(5)
    pairs = {(f"C{rng.integers(25)}", int(rng.zipf(1.3)) % 40) for _ in range(250)}
    pairs |= {("nearly all", item) for item in range(2, 40)}
    purchases = pd.DataFrame(
        [(buyer, item, str(item % 4)) for buyer, item in pairs],
        columns=["buyer", "item", "kind"],
    )
    buyer_counts = purchases.item.value_counts()
    category_counts = purchases.kind.value_counts()
    expected = []
    for _, history in purchases.groupby("buyer"):
        buyer_category_counts = history.kind.value_counts().reindex(
            category_counts.index, fill_value=0
        )
        affinity = (buyer_category_counts + 4 * category_counts / len(purchases)) / (
            len(history) + 4
        )
        scores = [
            (affinity / category_counts)[str(item % 4)] * count
            for item, count in buyer_counts.drop(history.item).items()
        ]
        expected += sorted(scores, reverse=True)[:5]

    orders_df = make_df(
        spark,
        purchases.itertuples(index=False),
        "customer_id string, product_id int, category string",
    )
    assert [
        row[3] for row in rows(recommendations.recommend_products(orders_df))
    ] == pytest.approx(expected)


@pytest.mark.parametrize(("plan", "count"), list(zip(MODELS, (14, 1, 1, 0, 1))))
def test_models_handle_minimal_input(spark, tmp_path, plan, count):
    orders = [
        order("O1", "2026-01-01", batch_no=1),
        order("O2", "2026-02-01", batch_no=1),
    ]
    assert (
        plan(
            spark,
            write_feeds(
                tmp_path, raw_orders=orders, raw_products=[make_product(batch_no=1)]
            ),
        ).count()
        == count
    )
