"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.odd_tables import make_table, write
from tests.support import assert_matches, rows_of, run_sql
from tillflow.jobs import learning
from tillflow.jobs.inputs import read
from tillflow.jobs.sql_fragments import REVENUE, TIME, UNITS
from tillflow.models import addons, categories, channels, demand, segments
from tillflow.models.naive_bayes import NaiveBayes

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 4)

odd_and_medium = pytest.mark.parametrize("data_dir", ["odd", "medium"], indirect=True)


@pytest.fixture
def model(lake):
    return NaiveBayes(lake, "under_test")


@pytest.fixture
def lines_of(spark, tmp_path):
    def build(*rows):
        tables = {"order_lines": make_table("order_lines", *rows)}
        return read(spark, write(tmp_path, tables), "order_lines")

    return build


@pytest.mark.parametrize(
    ("data_dir", "most"),
    [("odd", 1.3), ("medium", 1.3), ("large", 0.8)],
    indirect=["data_dir"],
)
def test_forecast_error_relative_to_mean_baseline(spark, data_dir, most):
    daily_sql = f"""
        SELECT lower(trim(pizza_category)), order_date - DATE '{DECEMBER}', {UNITS}
        FROM order_lines WHERE order_date IS NOT NULL AND pizza_category IS NOT NULL
        GROUP BY 1, 2"""
    units = {
        (cat, day): quantity
        for cat, day, quantity in rows_of(run_sql(data_dir, daily_sql))
    }
    train_cats = sorted({cat for cat, day in units if day < 0})
    means = {
        cat: sum(units.get((cat, day), 0) for day in range(-28, 0)) / 28
        for cat in train_cats
    }
    forecast = rows_of(learning.demand_forecast(spark, data_dir))

    assert [
        (cat, (day - DECEMBER).days, actual) for cat, day, actual, _ in forecast
    ] == [
        (cat, day, units.get((cat, day), 0)) for cat in train_cats for day in range(28)
    ]
    assert all(0 <= predicted < float("inf") for *_, predicted in forecast)
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    assert error <= most * sum(
        abs(actual - means[cat]) for cat, _, actual, _ in forecast
    )


@pytest.mark.parametrize(
    ("trading_days", "stray_age"), [(200, 699), (200, 500_000), (20, 55)]
)
def test_old_outlier_date_does_not_affect_forecast(lines_of, trading_days, stray_age):
    units = {**dict.fromkeys(range(1, trading_days + 1), 100), stray_age: 1}
    rows = (
        {"order_date": DECEMBER - timedelta(age), "quantity": n}
        for age, n in units.items()
    )
    forecast_df = demand.forecast(
        lines_of(*({**row, "pizza_category": "Meat"} for row in rows)), DECEMBER
    )
    assert [predicted for *_, predicted in rows_of(forecast_df)] == pytest.approx(
        [100] * 28
    )


def test_forecast_does_not_leak_future_data(spark, medium_dir):
    lines_df = read(spark, medium_dir, "order_lines")
    with_future_df, without_future_df = (
        demand.forecast(df, DECEMBER).drop("actual_units")
        for df in (lines_df, lines_df.filter(col("order_date") < DECEMBER))
    )
    assert rows_of(with_future_df) == rows_of(without_future_df)


@odd_and_medium
def test_segments_are_compact_and_orders_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    features_sql = f"""
        SELECT order_id, {UNITS} AS units, {REVENUE} AS revenue,
               epoch(min({TIME}))::INT AS second_of_day
        FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1
        HAVING units > 0 AND revenue > 0 AND second_of_day IS NOT NULL"""
    result_df = learning.order_segments(spark, data_dir)
    assert_matches(result_df.drop("segment"), run_sql(data_dir, features_sql))

    _, units, revenue, second_of_day, segment = np.array(
        rows_of(result_df), dtype=float
    ).T
    features = np.column_stack([np.log(units), np.log(revenue), second_of_day])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_segments_are_deterministic_and_can_be_saved(spark, small_dir, lake):
    features_df = segments.order_features(read(spark, small_dir, "order_lines"))
    segments.fit_segments(features_df).save(lake)
    assert segments.Segments.load(lake) == segments.fit_segments(
        features_df.repartition(5)
    )


def test_identical_orders_share_one_segment(lines_of):
    fields = {"quantity": 3, "total_price": 7, "order_time": "9:00:00"}
    features_df = segments.order_features(
        lines_of(*({"order_id": i, **fields} for i in range(7)))
    )
    assigned_df = segments.fit_segments(features_df).assign(features_df)
    assert rows_of(assigned_df.groupBy("segment").count()) == [(0, 7)]


@odd_and_medium
def test_channel_inference_beats_majority_class_baseline(spark, data_dir):
    orders = f"""
        SELECT order_id, min(nullif(lower(trim(channel)), '')), min(order_date) < DATE '{OCTOBER}'
        FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1"""
    orders = rows_of(run_sql(data_dir, orders))
    label_counts = Counter(
        channel for _, channel, is_train in orders if is_train and channel
    )
    result = rows_of(learning.channel_inference(spark, data_dir))

    assert [row[:2] for row in result] == [
        row[:2] for row in orders if not (row[1] and row[2])
    ]
    assert {predicted for *_, predicted in result} <= set(label_counts)
    eval_pairs = [(label, predicted) for _, label, predicted in result if label]
    if len(eval_pairs) >= 500:
        ((majority, _),) = label_counts.most_common(1)
        gain = sum(
            (label == predicted) - (label == majority)
            for label, predicted in eval_pairs
        )
        assert gain / len(eval_pairs) >= 0.12


def test_channel_prediction_has_no_label_leakage(spark, small_dir, model):
    lines_df = read(spark, small_dir, "order_lines")
    before_df = channels.infer_channels(lines_df, model, OCTOBER).drop("known_channel")
    is_scored = col("order_id").isin([order_id for order_id, _ in rows_of(before_df)])
    masked_df = lines_df.withColumn("channel", when(~is_scored, col("channel")))
    after_df = channels.infer_channels(masked_df, model, OCTOBER).drop("known_channel")
    assert rows_of(after_df) == rows_of(before_df)


def test_reloaded_model_scores_all_orders(spark, small_dir, lake):
    orders_df = channels.order_profiles(read(spark, small_dir, "order_lines"))
    channels.fit_channels(NaiveBayes(lake, "saved"), orders_df)
    predictions_df = channels.predict_channels(NaiveBayes(lake, "saved"), orders_df)
    assert (
        predictions_df.filter("predicted_channel IS NOT NULL").count()
        == orders_df.count()
    )


def test_predictions_are_null_without_training_labels(lines_of, model):
    row = {
        "order_id": 1,
        "pizza_name_id": "a",
        "order_date": DECEMBER,
        "pizza_ingredients": "Fig",
    }
    lines_df = lines_of({**row, "channel": "web", "pizza_category": "Meat"})
    assert rows_of(channels.infer_channels(lines_df, model, OCTOBER)) == [
        (1, "web", None)
    ]
    assert rows_of(categories.suggest_categories(lines_df, model, JULY)) == [
        ("a", "meat", None)
    ]


def test_new_product_categories_meet_accuracy_threshold(spark, medium_dir):
    products_sql = f"""
        SELECT pizza_name_id, first(category ORDER BY category IS NULL, lines DESC, category)
        FROM (SELECT pizza_name_id, nullif(lower(trim(pizza_category)), '') AS category,
                     count(*) AS lines, min(order_date) AS launched
              FROM order_lines
              WHERE pizza_name_id NOTNULL AND order_date NOTNULL AND pizza_ingredients NOTNULL
              GROUP BY 1, 2)
        GROUP BY 1 HAVING min(launched) >= DATE '{JULY}'"""
    result = rows_of(learning.category_from_ingredients(spark, medium_dir))
    assert [row[:2] for row in result] == rows_of(run_sql(medium_dir, products_sql))
    assert (
        np.mean([label == predicted for _, label, predicted in result if label]) >= 0.7
    )


def test_category_prediction_uses_only_ingredients(lines_of, model):
    rows = [
        ("ham", date(2023, 1, 1), "Meat", "Ham, Cheese"),
        ("leek", date(2023, 1, 1), "Veggie", "Leek, Cheese"),
        ("fig", date(2023, 1, 1), " VEGGIE", "Fig, Cheese"),
        ("fig", JULY, None, "Fig"),
        ("bacon", date(2023, 1, 1), "Meat", "Ham, Bacon"),
        ("kale", date(2023, 1, 1), "Veggie", "Kale"),
        ("mislabelled", JULY, "Veggie", " HAM"),
        ("unheard_of", JULY, None, "Moon Dust"),
        ("unlisted", JULY, " ", ""),
    ]
    columns = ("pizza_name_id", "order_date", "pizza_category", "pizza_ingredients")
    lines_df = lines_of(*(dict(zip(columns, row)) for row in rows))
    assert rows_of(categories.suggest_categories(lines_df, model, JULY)) == [
        ("mislabelled", "veggie", "meat"),
        ("unheard_of", None, "veggie"),
        ("unlisted", None, "veggie"),
    ]


@odd_and_medium
def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    baskets_sql = f"""
        SELECT min(order_date) < DATE '{OCTOBER}', list_distinct(list(pizza_name_id)) AS items
        FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
        HAVING count(order_date) > 0 AND len(items) > 0"""
    baskets = rows_of(run_sql(data_dir, baskets_sql))
    counts = Counter(item for is_train, items in baskets if is_train for item in items)
    holdout = [set(items) for is_train, items in baskets if not is_train]
    recommended = defaultdict(list)
    for product, rank, other in rows_of(
        learning.addon_recommendations(spark, data_dir)
    ):
        recommended[product].append(other)
        assert rank == len(recommended[product])

    assert set(recommended) == set(counts)
    assert all(
        len(set(others) & set(counts) - {item}) == 5
        for item, others in recommended.items()
    )
    if len(holdout) >= 1000:
        best_sellers = sorted(counts, key=lambda item: (-counts[item], item))[:6]
        popular = {
            item: [other for other in best_sellers if other != item][:5]
            for item in counts
        }
        hits, baseline_hits = (
            sum(
                not basket.isdisjoint(recs.get(item, ()))
                for basket in holdout
                for item in basket
            )
            for recs in (recommended, popular)
        )
        assert hits >= 1.2 * baseline_hits


def test_small_catalog_yields_fewer_recommendations_and_baskets_use_earliest_date(
    lines_of,
):
    rows = [
        (1, "a", JULY),
        (1, "b", DECEMBER),
        (2, "later", DECEMBER),
        (3, "undated", None),
    ]
    df = lines_of(
        *(dict(zip(("order_id", "pizza_name_id", "order_date"), row)) for row in rows)
    )
    assert rows_of(addons.recommend_addons(df, OCTOBER)) == [
        ("a", 1, "b"),
        ("b", 1, "a"),
    ]


def test_recommendations_match_brute_force_ranking(lines_of):
    rng = random.Random(0)
    products = [f"p{i:02d}" for i in range(24)]
    popularity = [1 / (1 + i) for i in range(len(products))]
    baskets = [set(rng.choices(products, popularity, k=4)) for _ in range(200)]
    counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def get_top_addons(product):
        def score(other):
            pair_count = pair_counts[product, other]
            return pair_count * (pair_count >= 3) + counts[other] * 50 / len(baskets)

        return sorted(counts.keys() - {product}, key=lambda item: (-score(item), item))[
            :5
        ]

    lines_df = lines_of(
        *(
            {
                "order_id": order_id,
                "pizza_name_id": product,
                "order_date": date(2024, 1, 1),
            }
            for order_id, basket in enumerate(baskets)
            for product in basket
        )
    )
    assert rows_of(addons.recommend_addons(lines_df, OCTOBER)) == [
        (item, *ranked)
        for item in sorted(counts)
        for ranked in enumerate(get_top_addons(item), 1)
    ]
