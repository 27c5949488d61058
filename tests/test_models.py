"""Tests for holdout accuracy on the sample export and for data leakage on synthetic exports."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from starmart.expected import with_common_ctes
from starmart.models import queries
from starmart.models.recommendations import recommend
from tests.comparison import assert_rows, run_sql


@pytest.fixture
def sample_rows(sample_dir):
    return lambda sql: run_sql(with_common_ctes(sql), sample_dir)[1]


def _compute_roc_auc(rows):
    """Return the ROC AUC for (id, label, score) rows."""
    positive, negative = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def _make_review(review_id, year, stars, text="", user_id="u", business_id="b"):
    ids = {"review_id": review_id, "user_id": user_id, "business_id": business_id}
    return {**ids, "date": f"{year}-06-01", "stars": stars, "text": text}


def test_star_predictions_outperform_mean_baseline(spark, sample_dir):
    stars, predicted = np.array(
        [row[1:] for row in queries.predict_review_stars(spark, sample_dir).collect()]
    ).T
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert np.sqrt(np.mean((stars - predicted) ** 2)) < 0.9 * stars.std()


def test_sentiment_classifier_exceeds_auc_threshold(spark, sample_dir):
    assert (
        _compute_roc_auc(queries.review_text_sentiment(spark, sample_dir).collect())
        > 0.92
    )


def test_elite_classifier_exceeds_auc_threshold(spark, sample_dir):
    assert (
        _compute_roc_auc(queries.predict_elite_users(spark, sample_dir).collect())
        > 0.85
    )


@pytest.mark.parametrize(
    "query", [queries.predict_review_stars, queries.review_text_sentiment]
)
def test_holdout_stars_do_not_leak_into_predictions(spark, make_export, query):
    def predict(stars):
        train = [
            _make_review("1", 2020, 5.0, "good", business_id="fine"),
            _make_review("2", 2020, 1.0, "not good"),
        ]
        long_text = "filler " * 2000 + "not good"
        holdout = [
            _make_review("3", 2021, stars, long_text),
            _make_review("4", 2021, stars, "good", "new", "fine"),
        ]
        return {
            row[0]: row[2]
            for row in query(
                spark, make_export(raw_review=train + holdout).folder
            ).collect()
        }

    predictions = predict(1.0)
    assert predictions == predict(5.0) and predictions["3"] < predictions["4"]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, sample_rows):
    pairs_sql = (
        "SELECT DISTINCT user_id, business_id FROM known_reviews WHERE year(date) "
    )
    train = set(sample_rows(pairs_sql + "< 2021"))
    holdout = set(sample_rows(pairs_sql + ">= 2021"))
    reviewer_counts = Counter(business for _, business in train)
    open_ids = [
        row[0]
        for row in sample_rows("SELECT business_id FROM raw_business WHERE is_open = 1")
    ]
    ranked_ids = sorted(
        open_ids, key=lambda business: (-reviewer_counts[business], business)
    )
    baseline = {
        pair
        for user in dict(train)
        for pair in [(user, b) for b in ranked_ids if (user, b) not in train][:10]
    }

    rows = queries.recommend_businesses(spark, sample_dir).collect()
    recommended = {(row.user_id, row.business_id) for row in rows}
    assert (
        len(recommended) == len(rows)
        and not recommended & train
        and {row.business_id for row in rows} <= set(open_ids)
    )
    assert len(recommended & holdout) > 1.5 * len(baseline & holdout)


def test_recommends_remaining_open_businesses_when_user_reviewed_almost_all(
    spark, make_export
):
    export = make_export(
        raw_business=[
            {"business_id": f"b{n}", "is_open": int(n != 59)} for n in range(60)
        ]
    )
    history = spark.createDataFrame(
        [("u", f"b{n}") for n in range(57)], "user_id string, business_id string"
    )
    assert_rows(
        recommend(history, export.businesses), [("u", 1, "b57"), ("u", 2, "b58")]
    )


def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, sample_dir, sample_rows
):
    user_counts = sample_rows(
        "SELECT user_id, review_count, fans, useful, funny, cool FROM raw_user"
    )
    features_by_user = {
        row[0]: np.log1p([max(value or 0, 0) for value in row[1:]])
        for row in user_counts
    }
    rows = queries.user_segments(spark, sample_dir).collect()
    points = np.array([features_by_user[row.user_id] for row in rows])
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points - centroids[segments], axis=1)

    assert len(rows) == len(features_by_user) and [
        row.distance for row in rows
    ] == pytest.approx(distances)
    assert (distances**2).sum() < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


def test_forecast_captures_seasonality_and_ignores_holdout_year(spark, make_export):
    train_dates = [
        f"{year}-{month:02}-01"
        for year in range(2015, 2021)
        for month in range(1, 13)
        for _ in range(10 * month)
    ]

    def forecast(visits_in_2021):
        checkin = {
            "business_id": "b",
            "date": ",".join(train_dates + ["2021-03-01"] * visits_in_2021),
        }
        export = make_export(
            raw_business=[{"business_id": "b", "state": "AA"}], raw_checkin=[checkin]
        )
        forecast_df = queries.forecast_state_visits(spark, export.folder).sort("month")
        return [row.forecast_visits for row in forecast_df.collect()]

    assert (
        forecast(0)
        == forecast(500)
        == pytest.approx([10 * month for month in range(1, 13)], rel=0.01)
    )


def test_topics_separate_business_categories_and_exclude_stop_and_sentiment_words(
    spark, make_export
):
    rng = random.Random(1)
    category_terms = {
        "bakery": ["bread", "cake", "oven", "flour"],
        "garage": ["tyre", "brake", "engine", "oil"],
    }
    businesses = [f"{category} {i}" for category in category_terms for i in range(10)]
    reviews = []
    for i, business in enumerate(businesses * 30):
        sentiment_word, stars = rng.choice([("superb", 5.0), ("awful", 1.0)])
        text = "The {} and the {} were {}.".format(
            *rng.sample(category_terms[business.split()[0]], 2), sentiment_word
        )
        reviews.append(_make_review(str(i), 2020, stars, text, business_id=business))
    export = make_export(
        raw_business=[{"business_id": business} for business in businesses],
        raw_review=reviews,
    )

    main_topics = (
        queries.review_topics(spark, export.folder).where("rank = 1").collect()
    )
    assert len(main_topics) == len(businesses)
    for row in main_topics:
        topic_words = row.topic_words.split(", ")
        assert set(topic_words[:4]) == set(category_terms[row.business_id.split()[0]])
        assert (
            not {"the", "superb", "awful"} & set(topic_words)
            and 1 <= row.avg_stars <= 5
        )


def test_topics_cover_all_businesses_and_reviews_with_large_vocabulary(
    spark, make_export
):
    def make_term(category, index):
        return "".join(
            chr(ord("a") + int(digit)) for digit in f"{category:03}{index % 5}"
        )

    reviews = [
        _make_review(
            f"{business}/{n}",
            2020,
            3.0,
            f"{make_term(business % 200, n)} {make_term(business % 200, n + 1)}",
            business_id=str(business),
        )
        for business in range(1000)
        for n in range(20)
    ]
    reviews += [
        _make_review(business, 2020, 3.0, None, business_id=business)
        for business in ("0", "silent")
    ]
    businesses = [
        {"business_id": str(business)} for business in [*range(1000), "silent"]
    ]
    rows = queries.review_topics(
        spark, make_export(raw_business=businesses, raw_review=reviews).folder
    ).collect()

    assert len({row.business_id for row in rows if row.topic is not None}) == 1000
    assert sum(row.review_count for row in rows) == len(reviews)
    unmatched = {
        (row.business_id, row.topic_words, row.review_count)
        for row in rows
        if row.topic is None
    }
    assert unmatched == {("0", "no topic", 1), ("silent", "no topic", 1)}


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.1), ("sf0.1", 0.75)])
def test_forecast_error_is_bounded_relative_to_prior_year_mean_baseline(
    spark, sample_dir, scale, bound
):
    export_dir = str(Path(sample_dir).with_name(scale))
    monthly_mean_sql = "SELECT state, count(*) / 12 FROM visit_items JOIN raw_business USING (business_id)"
    baseline = dict(
        run_sql(
            with_common_ctes(
                f"{monthly_mean_sql} WHERE year(date) = 2020 GROUP BY ALL"
            ),
            export_dir,
        )[1]
    )
    rows = queries.forecast_state_visits(spark, export_dir).collect()
    error = sum(abs(row.forecast_visits - row.actual_visits) for row in rows)
    assert all(0 <= row.forecast_visits < np.inf for row in rows)
    assert error <= bound * sum(
        abs(baseline.get(row.state, 0) - row.actual_visits) for row in rows
    )


def test_holdout_elite_labels_do_not_leak_into_scores(spark, make_export):
    train = [
        {
            "user_id": str(n),
            "member_since": "2015-01-01",
            "fans": n,
            "elite": "2020" * (n > 9),
        }
        for n in range(20)
    ]

    def predict(elite):
        holdout = [
            {
                "user_id": f"new {n}",
                "member_since": "2018-01-01",
                "fans": n,
                "elite": elite,
            }
            for n in (1, 18)
        ]
        rows = (
            queries.predict_elite_users(
                spark, make_export(raw_user=train + holdout).folder
            )
            .sort("user_id")
            .collect()
        )
        return [row.elite_score for row in rows]

    few_fans_score, many_fans_score = predict("")
    assert few_fans_score < many_fans_score and predict("2019, 2020") == pytest.approx(
        [few_fans_score, many_fans_score]
    )
