"""Test analyses that have no reference SQL against brute-force results or held-out data."""

import math
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel

from noticemart import Period, Settings
from noticemart.plans.insights import jobs
from noticemart.runs import Mart, Run
from noticemart.settings import DEFAULT_SETTINGS
from tests.comparison import connect
from tests.hostile_tables import EdgeCaseTables
from tests.tables import collect_sorted_rows


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request, tables) -> str:
    return (
        request.getfixturevalue("sample_dir")
        if request.param == "sample"
        else EdgeCaseTables(seed=2).write(tables)
    )


def run_query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_repost_clusters_match_bfs_connected_components(spark, data_dir):
    columns = "id, company_id, file_id, site_id, key_id, coalesce(hide_flag = 2 AND takeoff_time IS NULL, false)"
    company_by_match = {}
    online_by_match = {}
    matches_by_key = defaultdict(set)
    keys_by_match = defaultdict(set)
    for match_id, company_id, file_id, site_id, key_id, is_online in run_query(
        data_dir, f"SELECT {columns} FROM matched_videos"
    ):
        company_by_match[match_id], online_by_match[match_id] = company_id, is_online
        if file_id and file_id > 0:
            keys_by_match[match_id].add((company_id, file_id))
        if key_id and site_id is not None:
            keys_by_match[match_id].add((company_id, site_id, key_id.lower()))
    for match_id, company_id, url in run_query(
        data_dir, "SELECT match_id, company_id, link_url FROM link_urls"
    ):
        if url and company_by_match.get(match_id) == company_id:
            keys_by_match[match_id].add((company_id, url))
    for match_id, link_keys in keys_by_match.items():
        for link_key in link_keys:
            matches_by_key[link_key].add(match_id)

    expected, unvisited = [], set(company_by_match)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                neighbor
                for link_key in keys_by_match[member]
                for neighbor in matches_by_key[link_key]
            } & unvisited
            unvisited -= neighbors
            cluster.extend(neighbors)
        cluster_stats = (
            min(cluster),
            len(cluster),
            sum(online_by_match[member] for member in cluster),
        )
        expected += [
            (member, company_by_match[member], *cluster_stats) for member in cluster
        ]
    assert collect_sorted_rows(jobs.repost_clusters(spark, data_dir)) == sorted(
        expected
    )


def test_approx_distinct_peers_are_close_to_exact_counts(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """
        SELECT company_id, title_id, period, count(*), count(DISTINCT peer_ip_address)
        FROM (SELECT *, unnest([strftime(created_at - INTERVAL 8 HOUR, '%Y-%m'), 'all']) AS period FROM p2p_sightings)
        WHERE title_id IS NOT NULL AND created_at IS NOT NULL AND peer_ip_address IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(jobs.approx_distinct_peers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4] == pytest.approx(exact_row[4], rel=0.05)


def test_peer_estimates_reuse_stored_sketches_for_earlier_months(
    spark, tables, output_dir
):
    for month, peers in (
        ("2016-03", range(30_000)),
        ("2016-04", range(20_000, 50_000)),
    ):
        tables.set(
            p2p_sightings=[
                {"created_at": f"{month}-15", "peer_ip_address": f"2001:db8::{peer:x}"}
                for peer in peers
            ]
        )
        estimates_df = jobs.approx_distinct_peers(
            spark, tables.path, output_dir, Settings(period=Period.months(month))
        )
    expected = {"2016-03": 30_000, "2016-04": 30_000, "all": 50_000}
    assert dict(collect_sorted_rows(estimates_df, "period", "peers")) == pytest.approx(
        expected, rel=0.05
    )


def test_peer_estimates_are_independent_of_row_order_and_duplicates(spark, tables):
    sightings = [
        {"created_at": "2016-03-15", "peer_ip_address": f"2001:db8::{peer:x}"}
        for peer in range(20_000)
    ]
    baseline = collect_sorted_rows(
        jobs.approx_distinct_peers(spark, tables.set(p2p_sightings=sightings)), "peers"
    )
    assert (
        collect_sorted_rows(
            jobs.approx_distinct_peers(
                spark, tables.add(p2p_sightings=sightings[::-1])
            ),
            "peers",
        )
        == baseline
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """
        SELECT channel, site, list(latency ORDER BY latency) FROM (
            SELECT lower(website_type) AS channel, unnest([site_id::TEXT, 'all']) AS site,
                   date_sub('second', first_send_notice_date, takeoff_time) AS latency
            FROM matched_videos m JOIN sites s ON s.id = m.site_id
            WHERE hide_flag = 2 AND count_send_notice > 0 AND first_send_notice_date < takeoff_time
        ) WHERE channel IN ('ugc', 'hybrid', 'cyberlocker') GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, (channel, site, latencies) in zip(
        collect_sorted_rows(jobs.approx_removal_percentiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        count = len(latencies)
        assert row[:3] == (channel, site, count)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in latencies[max(min_rank - 1, 0) : max_rank]


def test_view_model_outperforms_mean_baseline_on_held_out_days(
    spark, sample_dir, output_dir
):
    scored_rows = collect_sorted_rows(
        jobs.view_estimate_model(spark, sample_dir, output_dir),
        "match_id",
        "report_at",
        "label",
        "predicted",
    )
    examples = run_query(
        sample_dir,
        """
        SELECT match_id, report_at::TEXT, if(max(estimated_viewcount) >= 0, max(estimated_viewcount), NULL)
        FROM daily_views WHERE match_id IN (SELECT id FROM matched_videos) GROUP BY ALL ORDER BY ALL
        """,
    )
    assert [row[:3] for row in scored_rows] == [
        example for example in examples if example[1] >= "2016-03-01"
    ]
    train_log_labels = [
        math.log1p(label)
        for _, day, label in examples
        if day < "2016-03-01" and label is not None
    ]
    log_pairs = [
        (math.log1p(label), math.log1p(predicted))
        for *_, label, predicted in scored_rows
        if label is not None
    ]
    rmsle = math.sqrt(
        sum((label - predicted) ** 2 for label, predicted in log_pairs) / len(log_pairs)
    )
    baseline_rmsle = math.sqrt(
        sum(
            (label - sum(train_log_labels) / len(train_log_labels)) ** 2
            for label, _ in log_pairs
        )
        / len(log_pairs)
    )
    assert rmsle <= 0.75 * baseline_rmsle
    _, report = jobs.get_model_report_journal(
        Run.start(spark, sample_dir, output_dir, DEFAULT_SETTINGS),
        "view_estimate_model",
    ).latest()
    assert (report["error"], report["baseline_error"]) == pytest.approx(
        (rmsle, baseline_rmsle)
    )
    assert PipelineModel.load(report["model"]).stages


def test_view_model_avoids_label_leakage_and_handles_edge_cases(spark, tables):
    def predict_views(holdout_label: int) -> list[tuple]:
        train_rows = [
            {
                "match_id": 1,
                "report_at": date(2016, 2, day),
                "view_count": day,
                "estimated_viewcount": Decimal(3 * day),
            }
            for day in range(1, 30)
        ]
        holdout_rows = [
            {
                "match_id": match_id,
                "report_at": "2016-03-01",
                "view_count": views,
                "estimated_viewcount": Decimal(holdout_label),
            }
            for match_id, views in ((1, 10), (2, None), (3, -5), (4, 2**62), (404, 1))
        ]
        matches = [
            {"id": 1},
            {"id": 2, "site_id": None},
            {"id": 3, "site_id": 404, "clip_duration": -1},
            {"id": 4},
        ]
        tables.set_with_dimensions(
            matched_videos=matches, daily_views=train_rows + holdout_rows
        )
        return collect_sorted_rows(
            jobs.view_estimate_model(spark, tables.path), "match_id", "predicted"
        )

    predictions = dict(predict_views(1))
    assert predictions == pytest.approx(dict(predict_views(10**9)))
    assert list(predictions) == [1, 2, 3, 4] and all(
        0 <= value < math.inf for value in predictions.values()
    )
    assert predictions[1] == pytest.approx(30, rel=0.2)


def test_removal_model_meets_auc_threshold_on_held_out_notices(
    spark, sample_dir, output_dir
):
    scored_rows = collect_sorted_rows(
        jobs.removal_likelihood_model(spark, sample_dir, output_dir)
    )
    assert [row[:2] for row in scored_rows] == run_query(
        sample_dir,
        """
        SELECT id, coalesce(takeoff_time < first_send_notice_date + INTERVAL 7 DAY, false) FROM matched_videos
        WHERE hide_flag = 2 AND first_send_notice_date >= '2016-03-01' AND first_send_notice_date < '2016-05-30'
          AND (takeoff_time <= first_send_notice_date) IS NOT TRUE ORDER BY id
        """,
    )
    positive_scores, negative_scores = (
        [score for _, label, score in scored_rows if label == target]
        for target in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.65
    assert sum(positive_scores + negative_scores) / len(scored_rows) == pytest.approx(
        len(positive_scores) / len(scored_rows), abs=0.1
    )
    _, report = jobs.get_model_report_journal(
        Run.start(spark, sample_dir, output_dir, DEFAULT_SETTINGS),
        "removal_likelihood_model",
    ).latest()
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_removal_model_avoids_label_leakage_and_handles_edge_cases(spark, tables):
    def make_notice(site_id: int | None, sent_at: datetime, is_removed: bool) -> dict:
        outcome = (
            {
                "takeoff_time": sent_at + timedelta(days=1),
                "count_send_notice": 3,
                "view_count": 9,
            }
            if is_removed
            else {}
        )
        return {"site_id": site_id, "first_send_notice_date": sent_at, **outcome}

    def predict_probabilities(future_label: bool) -> dict:
        rng = random.Random(1)
        train_rows = [
            make_notice(site, datetime(2016, 1, 1), rng.random() < rate)
            for site, rate in ((1, 0.9), (2, 0.1)) * 50
        ]
        immature_label_rows = [make_notice(2, datetime(2016, 2, 23), future_label)] * 50
        holdout_rows = [
            {"id": n, **make_notice(site, datetime(2016, 3, 1), future_label)}
            for n, site in enumerate((1, 2, 404, None))
        ]
        tables.set_with_dimensions(
            matched_videos=train_rows + immature_label_rows + holdout_rows
        )
        return dict(
            collect_sorted_rows(
                jobs.removal_likelihood_model(spark, tables.path),
                "match_id",
                "probability",
            )
        )

    probabilities = predict_probabilities(True)
    assert probabilities == pytest.approx(predict_probabilities(False))
    assert (
        probabilities[0] > 0.7
        and probabilities[1] < 0.3
        and all(0 < probabilities[n] < 1 for n in (2, 3))
    )


def test_empty_training_set_saves_no_model_and_alerts_on_fallback(
    spark, tables, output_dir, run
):
    tables.set(
        matched_videos=[{"id": 1, "first_send_notice_date": "2016-03-01"}],
        daily_views=[{"match_id": 1, "report_at": "2016-03-01"}],
    )
    assert collect_sorted_rows(
        jobs.view_estimate_model(spark, tables.path, output_dir), "predicted"
    ) == [(0.0,)]
    assert collect_sorted_rows(
        jobs.removal_likelihood_model(spark, tables.path, output_dir), "probability"
    ) == [(0.0,)]
    for model_name in ("view_estimate_model", "removal_likelihood_model"):
        assert (
            os.listdir(f"{output_dir}/models/{model_name}") == ["reports"]
            and run.alerts(Mart(model_name)).count() == 1
        )
        assert (
            jobs.get_model_report_journal(run, model_name).latest()[1].items()
            >= {"model": None, "fallback": 0.0}.items()
        )
