"""A classifier that detects malicious hosts from their traffic, trained on analyst verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    when,
)

from netweir.functions.draws import DEFAULT_SEED
from netweir.functions.flows import is_login, is_probe
from netweir.functions.times import SECOND, parse_time, to_micros
from netweir.models.labels import get_latest_verdicts
from netweir.plans.stored import MaterializedFrame, cached
from netweir.sources.datasets import load
from netweir.workspace import Workspace

NEUTRAL_SCORE = 0.5

_HOSTS_PER_TASK = 100_000


def build_host_features(flows: DataFrame) -> DataFrame:
    """Build a `features` array per source host to detect scanning, beaconing, password guessing and bulk uploads.

    Flows are first aggregated per destination service to measure how similar a host's repeated connections are.
    """
    log_bytes = log1p(greatest("bytes", lit(0)))
    flow_conditions = {
        "probes": is_probe(),
        "logins": is_login(),
        "requests": col("port_dst") < col("port_src"),
        "not_tcp": col("ip_proto") != "tcp",
        "at_night": hour("started_at") < 6,
    }
    service_stats = (
        flows.filter(col("ip_src").isNotNull())
        .withColumn("started_at", parse_time("timestamp_start"))
        .groupBy("ip_src", "ip_dst", "port_dst")
        .agg(
            F.count("*").alias("records"),
            *[
                count_if(condition).alias(name)
                for name, condition in flow_conditions.items()
            ],
            F.min(log_bytes).alias("smallest"),
            F.max(log_bytes).alias("largest"),
            (
                (to_micros(F.max("started_at")) - to_micros(F.min("started_at")))
                / SECOND
            ).alias("seconds"),
        )
    )

    def fraction_of_records(count: Column) -> Column:
        return count / F.sum("records")

    is_repeated = col("records") >= 8
    has_requests = col("requests") > 0
    size_range = col("largest") - col("smallest")
    features = [
        F.sum("records"),
        F.count("*"),
        count_if(has_requests),
        count_if(col("probes") > 0),
        count_if(col("logins") > 0),
        fraction_of_records(F.count("*")),
        fraction_of_records(F.max("records")),
        *[fraction_of_records(F.sum(name)) for name in flow_conditions],
        F.max("requests"),
        F.max("logins"),
        F.min("smallest"),
        F.max("largest"),
        F.max(when(has_requests, col("largest"))),
        F.max(when(size_range < 0.5, col("requests"))),
        F.min(when(is_repeated, size_range)),
        F.min(when(is_repeated, col("seconds") / col("records"))),
    ]
    imputed_features = [
        coalesce(feature.cast("double"), lit(-1.0)) for feature in features
    ]
    return service_stats.groupBy("ip_src").agg(
        array(*imputed_features).alias("features")
    )


def with_labels_and_split(
    hosts: DataFrame, labels: DataFrame, test_from: date
) -> DataFrame:
    """Add `verdict` and `data_split`. A time-based split mirrors real use by testing on hosts labelled later."""
    verdicts = get_latest_verdicts(labels).selectExpr(
        "host AS ip_src", "malicious AS verdict", "DATE(labelled_at) AS judged_on"
    )
    in_training_period = col("judged_on") < test_from
    split = (
        when(col("verdict").isNull(), "unlabelled")
        .when(in_training_period, "train")
        .otherwise("test")
    )
    return (
        hosts.join(verdicts, "ip_src", "left")
        .withColumn("data_split", split)
        .drop("judged_on")
    )


def _select_labeled_split(hosts: DataFrame, split: str) -> DataFrame:
    return hosts.filter(col("data_split") == split).withColumn(
        "label", col("verdict").cast("double")
    )


def _count_classes(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(count_if("verdict"), count_if(~col("verdict"))).first())


def fit_random_forest(
    hosts: DataFrame, seed: int = DEFAULT_SEED
) -> RandomForestClassificationModel | None:
    """Fit a random forest on the training split, or return None if either class is missing."""
    examples = _select_labeled_split(hosts, "train")
    num_malicious, num_benign = _count_classes(examples)
    if not num_malicious or not num_benign:
        return None
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
    sorted_examples = examples.repartition(
        1 + (num_malicious + num_benign) // _HOSTS_PER_TASK, "ip_src"
    ).sortWithinPartitions("ip_src")
    with cached(
        sorted_examples.select(
            "label", array_to_vector(col("features")).alias("features")
        )
    ) as training:
        return RandomForestClassifier(
            numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=seed
        ).fit(training)


def score_hosts(
    hosts: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Replace `features` with a threat `score` between 0 and 1."""
    passthrough_cols = [name for name in hosts.columns if name != "features"]
    if model is None:
        return hosts.select(*passthrough_cols, lit(NEUTRAL_SCORE).alias("score"))
    predictions = model.transform(
        hosts.withColumn("features", array_to_vector(col("features")))
    )
    return predictions.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate_test_split(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts of the test split and, if both classes are present, the area under the ROC curve."""
    examples = _select_labeled_split(scored, "test")
    num_malicious, num_benign = _count_classes(examples)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(examples)
        if num_malicious and num_benign
        else None
    )
    return {
        "malicious_hosts": num_malicious,
        "benign_hosts": num_benign,
        "area_under_roc": auc,
    }


def host_threat_classifier(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 3, 12)
) -> DataFrame:
    """Train and save the classifier, score every source host, and report metrics on the test split."""
    workspace = Workspace(spark, "host_threat_classifier")
    features = build_host_features(load(spark, data_dir, "flow_records"))
    hosts = MaterializedFrame(
        with_labels_and_split(features, load(spark, data_dir, "host_labels"), test_from)
    ).rows
    model = fit_random_forest(hosts)
    if model:
        model.save(workspace.path("model"))
    scored = score_hosts(hosts, model)
    workspace.report_figures("test_quality", evaluate_test_split(scored))
    return scored
