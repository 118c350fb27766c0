"""Tests that deterministic jobs match their reference SQL and that every job handles empty input."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from netweir.jobs import JOBS
from netweir.sql import get_job_sql
from tests.builders import LARGE_SCALE_SETTINGS
from tests.compare import assert_same_table, run_sql

JOBS_WITH_STATEMENT = [name for name, job in JOBS.items() if get_job_sql(job)]
PARTIAL_AGGREGATION_JOBS = ["consumer_lag", "batch_throughput", "delivery_audit"]
JOBS_REQUIRING_HOSTS = [
    "address_sample",
    "generate_flows",
    "publish_flow_load",
    "replay_endless_stream",
    "load_test_round_trip",
]
EMPTY_IN_EMPTY_OUT = [
    name
    for name in JOBS
    if name not in (*JOBS_REQUIRING_HOSTS, "ingest_settings_benchmark")
]


class JobCase(NamedTuple):
    job: str
    folder: str
    as_at_scale: bool = False

    def __str__(self) -> str:
        return f"{self.job}-{self.folder}" + "-as_at_scale" * self.as_at_scale


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[JobCase, Future]]:
    """Run the selected cases concurrently in separate sessions, since one small job leaves most cores idle."""

    def run_case(case: JobCase, data_dir: str) -> pa.Table:
        session = spark.newSession()
        for key, value in LARGE_SCALE_SETTINGS.items() if case.as_at_scale else ():
            session.conf.set(key, value)
        return JOBS[case.job](session, data_dir).toArrow()

    cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    thread_pool = ThreadPoolExecutor(5)
    yield {
        case: thread_pool.submit(run_case, case, request.getfixturevalue(case.folder))
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case",
    [
        *(JobCase(name, "small_dir") for name in JOBS_WITH_STATEMENT),
        *(JobCase(name, "odd_dir", as_at_scale=True) for name in JOBS_WITH_STATEMENT),
        *(JobCase(name, "odd_dir") for name in PARTIAL_AGGREGATION_JOBS),
    ],
    ids=str,
)
def test_job_matches_reference_sql(request, results, case):
    expected = run_sql(
        request.getfixturevalue(case.folder), get_job_sql(JOBS[case.job])
    )
    assert_same_table(results[case].result(), expected)
    assert expected.num_rows or case.folder != "odd_dir"


@pytest.mark.parametrize(
    "case", [JobCase(name, "empty_dir") for name in EMPTY_IN_EMPTY_OUT], ids=str
)
def test_empty_input_returns_no_rows(results, case):
    assert results[case].result().num_rows == 0


@pytest.mark.parametrize(
    "case", [JobCase(name, "empty_dir") for name in JOBS_REQUIRING_HOSTS], ids=str
)
def test_sampling_from_empty_address_pool_raises(results, case):
    with pytest.raises(ValueError, match="no valid block"):
        results[case].result()
