"""Anomaly scoring of incoming flows by their distance from the typical flow shape of their service.

A flow's shape is the feature pair (log packets, log bytes per packet). A service is identified by the
protocol and the lower port number. Each service's shapes are modelled by their mean and covariance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, ln, var_pop, when
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.flows import service_port
from netweir.operators.payload import decode_messages
from netweir.plans.stored import Lookup
from netweir.schema import POSITION_COLUMNS
from netweir.sources.datasets import load
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.streaming.runner import StreamRun, append_stream
from netweir.workspace import Workspace

MIN_FLOWS = 30

# Added to both variances to keep the covariance matrix invertible when a service's flows are all identical.
_VARIANCE_FLOOR = 0.01
_SERVICE_KEY = ["ip_proto", "service_port"]


def _with_shape_features(flows: DataFrame) -> DataFrame:
    has_positive_counts = (col("packets") > 0) & (col("bytes") > 0)
    return flows.withColumns(
        {
            "service_port": service_port(),
            "x": when(has_positive_counts, ln("packets")),
            "y": when(has_positive_counts, ln(col("bytes") / col("packets"))),
        }
    )


def fit_shape_model(flows: DataFrame, min_flows: int = MIN_FLOWS) -> DataFrame:
    """Compute the mean and covariance of the shape features for each service with at least `min_flows` valid flows."""
    service_stats = (
        _with_shape_features(flows)
        .dropna(subset=[*_SERVICE_KEY, "x"])
        .groupBy(*_SERVICE_KEY)
        .agg(
            count("*").alias("flow_count"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            (var_pop("x") + _VARIANCE_FLOOR).alias("var_x"),
            (var_pop("y") + _VARIANCE_FLOOR).alias("var_y"),
            covar_pop("x", "y").alias("cov_xy"),
        )
    )
    return service_stats.filter(col("flow_count") >= min_flows)


def score_shapes(flows: DataFrame, model: DataFrame) -> DataFrame:
    """Add `service_port` and `score`: 1 plus the squared Mahalanobis distance, or null if it cannot be computed."""
    return (
        Lookup(model)
        .join_spread(_with_shape_features(flows), _SERVICE_KEY, "left")
        .selectExpr(
            "*",
            "x - mean_x AS dx",
            "y - mean_y AS dy",
            "var_x * var_y - cov_xy * cov_xy AS determinant",
        )
        .selectExpr(
            *flows.columns,
            "service_port",
            "1 + (var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy) / determinant AS score",
        )
    )


def start_scoring(
    messages: DataFrame, model_table: Table, scores_table: Table, run: StreamRun
) -> StreamingQuery:
    """Start a stream that scores each message and appends the result. The stream never updates the stored model."""
    records = decode_messages(
        messages,
        POSITION_COLUMNS,
        ["port_src", "port_dst", "ip_proto", "packets", "bytes"],
    )
    scored = score_shapes(records, model_table.read(messages.sparkSession))
    return append_stream(
        scored.select(*POSITION_COLUMNS, *_SERVICE_KEY, "score"), scores_table, run
    )


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Fit the shape model on the flow table and score every message in the flow topic."""
    workspace = Workspace(spark, "stream_anomaly_scores")
    model_table = workspace.table("service_shapes")
    scores_table = workspace.table("scores")
    model_table.append(fit_shape_model(load(spark, data_dir, "flow_records")))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_scoring(
        messages, model_table, scores_table, workspace.catch_up()
    ).awaitTermination()
    return scores_table.read(spark)
