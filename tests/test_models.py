"""Tests for the ML models, evaluated on held-out data or against an independent reference fit."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from netweir.models.clusters import (
    HOST_FEATURES,
    HostProfiles,
    host_behaviour_clusters,
    compute_host_features,
)
from netweir.models.load_forecast import (
    exporter_load_forecast,
    forecast_day,
    count_hourly_records,
)
from netweir.models.threat_scores import (
    fit_random_forest,
    build_host_features,
    host_threat_classifier,
    score_hosts,
    with_labels_and_split,
)
from netweir.sources.datasets import load
from tests.builders import NOON, make_flow, make_dataframe, write_tables
from tests.compare import as_rows, assert_matches_sql, assert_same_table, query


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def reference_k_means_inertia(points: np.ndarray, rng: np.random.Generator) -> float:
    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < 8:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return compute_inertia(points, labels)


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_cluster_inertia_is_close_to_best_of_ten_reference_fits(spark, data_dir):
    result_df = host_behaviour_clusters(spark, data_dir)
    assert_matches_sql(
        result_df.drop("cluster_id"),
        data_dir,
        """SELECT ip_src, count(*) AS record_count, count(DISTINCT ip_dst) AS destinations,
               count(DISTINCT port_dst) AS ports, coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS sent_bytes
           FROM flow_records WHERE ip_src IS NOT NULL GROUP BY ALL""",
    )
    hosts = result_df.toArrow().to_pandas()
    log_features = np.log1p(hosts[list(HOST_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    rng = np.random.default_rng(0)
    assert set(hosts.cluster_id) == set(range(8))
    best_inertia = min(reference_k_means_inertia(points, rng) for _ in range(10))
    assert compute_inertia(points, hosts.cluster_id.to_numpy()) <= 1.5 * best_inertia


def test_few_distinct_feature_vectors_get_separate_clusters_after_save_and_load(
    spark, workspace
):
    bytes_by_host = {"a": 10, "b": 10, "c": 9000, "d": None, "": -5}
    hosts = compute_host_features(
        make_dataframe(
            spark,
            "flow_records",
            [
                make_flow(ip_src=host, bytes=size)
                for host, size in bytes_by_host.items()
            ],
        )
    )
    HostProfiles.learn(hosts).save(spark, workspace.path("profiles.json"))
    clustered_df = HostProfiles.load(spark, workspace.path("profiles.json")).assign(
        hosts
    )
    assert dict(as_rows(clustered_df.select("ip_src", "cluster_id"))) == {
        "d": 0,
        "": 0,
        "a": 1,
        "b": 1,
        "c": 2,
    }


def test_threat_scores_meet_auc_threshold_on_test_split(spark, large_dir):
    result_df = host_threat_classifier(spark, large_dir)
    assert_matches_sql(
        result_df.drop("score"),
        large_dir,
        """SELECT ip_src, malicious AS verdict,
               if(malicious IS NULL, 'unlabelled', if(labelled_at < '2025-03-12', 'train', 'test')) AS data_split
           FROM (SELECT DISTINCT ip_src FROM flow_records WHERE ip_src IS NOT NULL)
           LEFT JOIN host_verdicts ON host = ip_src""",
    )
    hosts = result_df.toArrow().to_pandas()
    test_set = hosts[hosts.data_split == "test"]
    malicious, benign = (
        test_set.score[test_set.verdict == verdict].to_numpy()
        for verdict in (True, False)
    )
    assert hosts.score.between(0, 1).all()
    assert (np.sign(malicious[:, None] - benign).mean() + 1) / 2 >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir):
    features = build_host_features(load(spark, medium_dir, "flow_records"))
    labels = load(spark, medium_dir, "host_labels")
    flipped_labels = labels.withColumn(
        "malicious", expr("malicious != (DATE(labelled_at) >= '2025-03-12')")
    )

    def fit_and_score(labels_df):
        hosts = with_labels_and_split(features, labels_df, date(2025, 3, 12))
        return (
            score_hosts(hosts, fit_random_forest(hosts))
            .select("ip_src", "score")
            .toArrow()
        )

    assert_same_table(fit_and_score(flipped_labels), fit_and_score(labels))


def test_scores_hosts_with_edge_case_rows(spark, odd_dir):
    scores = dict(
        as_rows(host_threat_classifier(spark, odd_dir).select("ip_src", "score"))
    )
    source_hosts = query(
        odd_dir, "SELECT DISTINCT ip_src FROM flow_records WHERE ip_src IS NOT NULL"
    )
    assert scores.keys() == {host for (host,) in source_hosts}
    assert all(0 <= score <= 1 for score in scores.values())


def test_single_class_training_set_yields_neutral_scores(spark, tmp_path):
    flows = [
        make_flow(ip_src="a"),
        make_flow(ip_src="b", bytes=None, timestamp_start=""),
    ]
    data_dir = write_tables(
        tmp_path,
        flow_records=flows,
        host_labels=[(1, "a", True, NOON), (2, "absent", False, NOON)],
    )
    scored = sorted(as_rows(host_threat_classifier(spark, data_dir)))
    assert scored == [("a", True, "train", 0.5), ("b", None, "unlabelled", 0.5)]


def test_forecast_outperforms_previous_day_and_mean_baselines(spark, large_dir):
    counts = query(
        large_dir,
        """SELECT peer_ip_src, TIMESTAMP '2025-03-09' + to_hours(range),
               count(*) FILTER (flow_day = '2025-03-09' AND hour(ended_at) = range),
               count(*) FILTER (flow_day = '2025-03-08' AND hour(ended_at) = range),
               count(*) FILTER (flow_day < '2025-03-09') / 144 AS level
           FROM typed_flows, range(24)
           WHERE peer_ip_src IS NOT NULL AND flow_day BETWEEN '2025-03-03' AND '2025-03-09'
           GROUP BY ALL HAVING level > 0""",
    )
    reference = pd.DataFrame(
        counts, columns=["peer_ip_src", "hour_start", "actual", "previous_day", "level"]
    )
    hourly = (
        exporter_load_forecast(spark, large_dir)
        .toArrow()
        .to_pandas()
        .merge(reference, how="outer")
    )
    assert (
        len(hourly) == len(reference) and (hourly.actual_records == hourly.actual).all()
    )
    assert (hourly.predicted_records >= 0).all()
    squared_errors = (
        hourly[["predicted_records", "previous_day", "level"]]
        .sub(hourly.actual, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.predicted_records < min(
        squared_errors.previous_day, squared_errors.level
    )


def test_forecast_ignores_rows_outside_history_window(spark, odd_dir):
    day = date(2025, 3, 9)
    flows = load(spark, odd_dir, "flow_records")

    def predict(df):
        return (
            forecast_day(count_hourly_records(df, day), day)
            .drop("actual_records")
            .toArrow()
        )

    assert_same_table(
        predict(flows.where("timestamp_end BETWEEN '2025-03-03' AND '2025-03-09'")),
        predict(flows),
    )
