"""Test models against holdout data or reference implementations, and estimates against exact values."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import builders as b
from tests.support import (
    NAN,
    assert_same_rows,
    connect_duckdb,
    create_df,
    rows_of,
    get_sample_folder,
)
from tidemark.models import approval, conversion, volume_profiles
from tidemark.models.rates import RateModel, fit_rate_model
from tidemark.operators import ticks
from tidemark.queries import ads_sql, bars_sql, payouts_sql, ticks_sql
from tidemark.queries.catalog import QUERIES
from tidemark.sources.landing import read_table


@pytest.fixture(scope="module")
def sample():
    return get_sample_folder("sf0.1")


def select(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def log_loss(outcomes):
    return -sum(
        successes * math.log(rate) + (trials - successes) * math.log(1 - rate)
        for rate, successes, trials in outcomes
    )


def test_saved_rate_model_recovers_effects_and_handles_unseen_levels(spark, warehouse):
    rates = {("a", "x"): 0.1, ("a", None): 0.25, ("b", "x"): 0.25}
    train_rows = [
        (*levels, round(100_000 * rate), 100_000) for levels, rate in rates.items()
    ]
    schema = "shop STRING, zone STRING"
    train_df = create_df(spark, f"{schema}, hits INT, tries INT", train_rows)
    fit_rate_model(train_df, ["shop", "zone"], "hits", "tries", passes=10).save(
        warehouse.table("model")
    )

    test_df = create_df(spark, schema, [*rates, ("b", None), ("new", "new")])
    scored_df = RateModel.load(warehouse.table("model")).predict(test_df, "rate")
    predicted = {(row.shop, row.zone): row.rate for row in scored_df.collect()}
    assert predicted == pytest.approx(
        {**rates, ("b", None): 0.5, ("new", "new"): 0.2}, abs=0.001
    )


def test_conversion_model_beats_both_baselines_on_holdout(spark, warehouse, sample):
    ad_rows_df = read_table(spark, sample, "ad_rows")
    predictions = conversion.predict_conversion_rates(
        ad_rows_df, warehouse, "2026-06-19"
    ).collect()
    assert_same_rows(
        [row[:5] for row in predictions], select(sample, ads_sql.TEST_SET_PLACEMENTS)
    )

    train_rows = select(sample, ads_sql.TRAINING_SET_CAMPAIGNS)
    global_rate = sum(successes for _, _, successes in train_rows) / sum(
        trials for _, trials, _ in train_rows
    )
    campaign_rates = {
        campaign: (successes + 20 * global_rate) / (trials + 20)
        for campaign, trials, successes in train_rows
    }
    losses = [
        log_loss(
            (predict_rate(row), row.conversions, row.clicks) for row in predictions
        )
        for predict_rate in (
            lambda r: r.predicted_rate,
            lambda r: global_rate,
            lambda r: campaign_rates.get(r.campaign, global_rate),
        )
    ]
    assert losses[0] < min(losses[1:])
    assert warehouse.table("reports/conversion_model").read().first() == pytest.approx(
        losses
    )


def test_approval_model_beats_advertiser_baseline_on_holdout(spark, warehouse, sample):
    records_df = read_table(spark, sample, "payout_records")
    predictions = approval.predict_approvals(
        records_df, warehouse, "2026-05-10"
    ).collect()
    orders = select(sample, payouts_sql.LABELLED_ORDERS)
    assert_same_rows(
        [(row.id, row.label, row.split) for row in predictions],
        [order[:3] for order in orders],
    )

    train_counts = Counter(
        (advertiser, label)
        for _, label, split, advertiser in orders
        if split == "train"
    )
    probabilities = {row.id: row.p_approved for row in predictions}
    test_rows = [
        (order_id, label, advertiser)
        for order_id, label, split, advertiser in orders
        if split == "test"
    ]
    model_loss = log_loss(
        (probabilities[order_id], label, 1) for order_id, label, _ in test_rows
    ) / len(test_rows)
    advertiser_rates = {
        advertiser: (train_counts[advertiser, 1] + 1)
        / (train_counts[advertiser, 0] + train_counts[advertiser, 1] + 2)
        for *_, advertiser in test_rows
    }
    baseline_loss = log_loss(
        (advertiser_rates[advertiser], label, 1) for _, label, advertiser in test_rows
    ) / len(test_rows)
    assert model_loss < baseline_loss
    assert warehouse.table("reports/approval_model").read().first() == pytest.approx(
        (len(test_rows), model_loss, baseline_loss)
    )


def test_approval_model_scores_edge_cases_without_label_leakage(spark, warehouse):
    def score_orders(holdout_status):
        records = [
            b.payout_record("1", status="APPROVED", advertiser=None, sale_amount=NAN),
            b.payout_record("2", status=None, advertiser="unseen", sale_amount=-5.0),
            b.payout_record(
                "3",
                status=holdout_status,
                order_time="2026-05-10 00:00:00",
                sale_amount=math.inf,
            ),
            b.payout_record("4", order_time=None),
        ]
        scored_df = approval.predict_approvals(
            create_df(spark, "payout_records", records), warehouse, "2026-05-10"
        )
        return rows_of(scored_df, "id", "split", "p_approved")

    predictions = score_orders("approved")
    assert [split for _, split, _ in predictions] == ["train", "open", "test"]
    assert all(0 < probability < 1 for *_, probability in predictions)
    assert score_orders("rejected") == predictions


def test_clusters_match_reference_kmeans(spark, warehouse, sample):
    rows = select(sample, bars_sql.VOLUME_BY_PERIOD)
    volumes = np.array([row[1:] for row in rows])
    volume_shares = volumes / volumes.sum(axis=1, keepdims=True)
    centroids = np.eye(5) * 0.5 + 0.1

    def assign_clusters():
        distances = ((volume_shares[:, None] - centroids) ** 2).sum(axis=2)
        return (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )

    for _ in range(20):
        labels = assign_clusters()
        for cluster in set(labels):
            centroids[cluster] = volume_shares[labels == cluster].mean(axis=0)
    labels = assign_clusters().tolist()
    expected = [
        (row[0], sum(row[1:]), label + 1, labels.count(label))
        for row, label in zip(rows, labels)
    ]

    clustered_df = volume_profiles.cluster_symbols(
        read_table(spark, sample, "minute_bars"), warehouse
    )
    assert_same_rows(clustered_df.collect(), expected)
    saved_centroids = [
        centroid
        for _, centroid in rows_of(warehouse.table("models/volume_curves").read())
    ]
    assert np.allclose(saved_centroids, centroids)


def test_distance_tie_resolves_to_lowest_cluster_id(spark, warehouse):
    bars = [
        *(
            b.make_minute_bar("TIE", f"2026-06-15 {time}:00", 1.0)
            for time in ("10:00", "14:00")
        ),
        *(
            b.make_minute_bar("NONE", f"2026-06-15 09:0{minute}:00", 1.0, volume=volume)
            for minute, volume in enumerate((0, NAN, None))
        ),
    ]
    clustered_df = volume_profiles.cluster_symbols(
        create_df(spark, "minute_bars", bars), warehouse
    )
    assert rows_of(clustered_df) == [("TIE", 2, 2, 1)]


def test_approx_delay_quantiles_are_within_rank_error(spark, sample):
    delays_by_symbol = dict(select(sample, ticks_sql.EXACT_TICK_DELAYS))
    rows = QUERIES["approx_tick_delay"](spark, sample).collect()
    assert {row.symbol for row in rows} == set(delays_by_symbol)
    for symbol, count, *quantiles, max_delay in rows:
        exact_delays = np.array(delays_by_symbol[symbol])
        assert (count, max_delay) == (len(exact_delays), exact_delays.max())
        for level, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in exact_delays
            assert (
                (exact_delays < value).mean() - 0.002
                <= level
                <= (exact_delays <= value).mean() + 0.002
            )


def test_delay_quantiles_floor_negative_delays_and_deduplicate_ticks(spark):
    early_tick = b.make_tick(
        "AAA", "2026-06-22 09:00:00.000001", None, received="2026-06-22 09:00:00"
    )
    quantiles_df = ticks.delay_quantiles(
        create_df(spark, "live_ticks", [early_tick, early_tick])
    )
    assert rows_of(quantiles_df) == [("AAA", 1, -1, -1, -1, -1)]
