"""K-means clustering of source hosts into behaviour profiles, such as servers, desktops and scanners."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    expr,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from netweir.functions.draws import DEFAULT_SEED
from netweir.functions.numbers import total
from netweir.plans.stored import MaterializedFrame
from netweir.sources.datasets import load
from netweir.sources.storage import Storage
from netweir.workspace import Workspace

HOST_FEATURES = ("record_count", "destinations", "ports", "sent_bytes")


def compute_host_features(flows: DataFrame) -> DataFrame:
    """Count records, distinct destinations and distinct ports, and sum positive byte counts, per source host."""
    return (
        flows.filter(F.col("ip_src").isNotNull())
        .groupBy("ip_src")
        .agg(
            count("*").alias("record_count"),
            count_distinct("ip_dst").alias("destinations"),
            count_distinct("port_dst").alias("ports"),
            total(when(F.col("bytes") > 0, F.col("bytes"))).alias("sent_bytes"),
        )
    )


@dataclass(frozen=True)
class HostProfiles:
    """Parameters that standardise each log feature to mean 0 and variance 1, and the cluster centres in that space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(
        cls,
        hosts: DataFrame,
        num_clusters: int = 8,
        restarts: int = 3,
        seed: int = DEFAULT_SEED,
    ) -> HostProfiles:
        """Fit k-means with several seeds and keep the lowest-cost model, since one run can hit a poor local optimum."""
        log_features = [log1p(feature) for feature in HOST_FEATURES]
        scales = [
            when(F.max(col) > F.min(col), 1 / stddev_pop(col)).otherwise(0.0)
            for col in log_features
        ]
        means, scales = hosts.agg(
            array(*[zeroifnull(avg(col)) for col in log_features]), array(*scales)
        ).first()

        points = hosts.select(
            array(*_standardise_features(means, scales)).alias("features")
        )
        distinct_sample = points.distinct().take(num_clusters + 1)
        if len(distinct_sample) <= num_clusters:
            return cls(means, scales, sorted(row.features for row in distinct_sample))

        vectors = points.select(array_to_vector(F.col("features")).alias("features"))

        @inheritable_thread_target(hosts.sparkSession)
        def fit(seed_offset: int) -> KMeansModel:
            return KMeans(
                k=num_clusters, seed=seed + seed_offset, initSteps=3, tol=0.01
            ).fit(vectors)

        # Each fit consists of many short jobs, so run the fits concurrently to keep the executors busy.
        with ThreadPoolExecutor(restarts) as pool:
            best_model = min(
                pool.map(fit, range(restarts)),
                key=lambda model: model.summary.trainingCost,
            )
        return cls(
            means,
            scales,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    def assign(self, hosts: DataFrame) -> DataFrame:
        """Add `cluster_id`, the index of the nearest centre. Centres are ordered by ascending record count."""
        scaled_cols = [f"_point{axis}" for axis in range(len(HOST_FEATURES))]
        distances_sql = ", ".join(
            " + ".join(
                f"pow({name} - {value!r}D, 2)"
                for name, value in zip(scaled_cols, centre)
            )
            for centre in self.centres
        )
        return (
            hosts.withColumns(
                dict(zip(scaled_cols, _standardise_features(self.means, self.scales)))
            )
            .withColumn(
                "_distances", expr(f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>)")
            )
            .selectExpr(
                *hosts.columns,
                "INT(array_position(_distances, array_min(_distances))) - 1 AS cluster_id",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Storage(spark).write_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HostProfiles:
        return cls(**json.loads(Storage(spark).read_text(path)))


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(feature) - mean) * scale
        for feature, mean, scale in zip(HOST_FEATURES, means, scales)
    ]


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source host with its features, assigned to one of eight clusters. Save the model for later use."""
    hosts = MaterializedFrame(
        compute_host_features(load(spark, data_dir, "flow_records"))
    ).rows
    profiles = HostProfiles.learn(hosts)
    profiles.save(
        spark, Workspace(spark, "host_behaviour_clusters").path("host_profiles.json")
    )
    return profiles.assign(hosts)
