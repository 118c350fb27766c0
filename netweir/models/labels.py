"""Host labels assigned by analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return each host's latest non-null `malicious` verdict and its `labelled_at`. The highest `label_id` breaks ties."""
    verdicts = labels.filter(col("malicious").isNotNull())
    latest = verdicts.groupBy("host").agg(
        F.max(struct("labelled_at", "label_id", "malicious")).alias("latest")
    )
    return latest.select("host", "latest.malicious", "latest.labelled_at")
