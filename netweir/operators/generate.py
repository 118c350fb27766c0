"""Generate any number of reproducible random flow records for load tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when, xxhash64

from netweir.functions.draws import DEFAULT_SEED, UniformSampler
from netweir.functions.flows import PROTOCOLS
from netweir.functions.numbers import trunc_div
from netweir.functions.times import MILLISECOND, add_micros
from netweir.operators.address_plan import AddressPool
from netweir.operators.drafts import complete_partial_records
from netweir.plans.expand import repeat_rows
from netweir.sources.datasets import SCHEMAS, load, create_local_table
from netweir.workspace import Workspace

# Values and ranges that generated fields are sampled from. Ranges are inclusive.
PORTS = (20, 21, 22, 23, 53, 80, 194, 443, 989, 990, 8080)
FIELD_CHOICES = {
    "port_src": PORTS,
    "port_dst": PORTS,
    "ip_proto": PROTOCOLS,
    "export_proto_seqno": PORTS,
}
FIELD_RANGES = {"tcp_flags": (0, 255), "packets": (1, 100), "bytes": (1, 1000)}

# Defaults for unset load request fields, and the naming scheme for producer client IDs.
DEFAULT_RECORD_COUNT = 10
DEFAULT_CYCLES = 1
CLIENT_PREFIX = "Kafka-P"
FIRST_CLIENT_NUMBER = 101

FINITE = "finite"
ENDLESS = "endless"


def build_load_request(
    spark: SparkSession,
    topic: str,
    started_at: datetime,
    producers: int = 1,
    record_count: int = DEFAULT_RECORD_COUNT,
    cycles: int = DEFAULT_CYCLES,
) -> DataFrame:
    """Build a load request as a single-row DataFrame with the `producer_runs` schema."""
    return create_local_table(
        spark,
        [(1, topic, producers, record_count, cycles, started_at)],
        SCHEMAS["producer_runs"],
    )


def classify_runs(runs: DataFrame) -> DataFrame:
    """Fill in load request defaults and add `kind`: `FINITE`, `ENDLESS`, or the reason the run is a no-op."""
    filled = runs.fillna(
        {"record_count": DEFAULT_RECORD_COUNT, "cycles": DEFAULT_CYCLES}
    )
    kind = (
        when(coalesce("producers", lit(0)) < 1, "no producers")
        .when(col("record_count") < 1, "no records")
        .when(col("cycles") < 0, "negative cycles")
        .when(col("cycles") == 0, ENDLESS)
        .otherwise(FINITE)
    )
    return filled.withColumn("kind", kind)


def filter_runs_by_kind(runs: DataFrame, kind: str) -> DataFrame:
    return classify_runs(runs).filter(col("kind") == kind)


def get_noop_runs(runs: DataFrame) -> DataFrame:
    """Return the load requests that produce no messages."""
    return classify_runs(runs).filter(~col("kind").isin(FINITE, ENDLESS))


def generate_random_records(
    df: DataFrame,
    pool: AddressPool,
    key_cols: Sequence[str],
    keep: Sequence[str],
    seed: int,
) -> DataFrame:
    """Generate one record per row, sampling its values deterministically from `key_cols` and `seed`.

    Each flow ends `record_no` milliseconds after `started_at`.
    """
    sampler = UniformSampler(["_key"], seed)
    partial_records = pool.draw_addresses(
        df.withColumn("_key", xxhash64(*key_cols)), sampler
    ).withColumns(
        {
            "observed_at": add_micros("started_at", col("record_no") * MILLISECOND),
            **{
                name: sampler.choice(name, values)
                for name, values in FIELD_CHOICES.items()
            },
            **{
                name: sampler.between(name, low, high)
                for name, (low, high) in FIELD_RANGES.items()
            },
        }
    )
    return complete_partial_records(partial_records, [*key_cols, *keep])


def generate_records(
    runs: DataFrame, pool: AddressPool, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `record_count` records per classified run, keyed by `run_id` and a 1-based `record_no`."""
    key_cols = ["run_id", "record_no"]
    expanded = repeat_rows(runs, "record_count", "place").withColumn(
        "record_no", col("place") + 1
    )
    return generate_random_records(expanded, pool, key_cols, [], seed)


def generate_batches(
    runs: DataFrame, pool: AddressPool, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one batch per producer for each classified run, including the run's `topic` and `cycles`.

    Each batch is sampled independently. Records are keyed by `run_id`, `client_id` and `record_no`.
    """
    key_cols = ["run_id", "client_id", "record_no"]
    client_no = trunc_div("place", col("record_count")) + FIRST_CLIENT_NUMBER
    expanded = repeat_rows(
        runs, col("record_count") * col("producers"), "place"
    ).withColumns(
        {
            "client_id": concat(lit(CLIENT_PREFIX), client_no.cast("string")),
            "record_no": col("place") % col("record_count") + 1,
        }
    )
    return generate_random_records(expanded, pool, key_cols, ["topic", "cycles"], seed)


def generate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write random records for every finite load request to a table, for tests that don't need a topic."""
    runs = filter_runs_by_kind(load(spark, data_dir, "producer_runs"), FINITE)
    table = Workspace(spark, "generate_flows").table("flows")
    table.append(
        generate_records(runs, AddressPool(load(spark, data_dir, "address_blocks")))
    )
    return table.read(spark)
