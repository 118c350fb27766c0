"""Interfaces for reading and publishing to topics, whether backed by a Kafka cluster or a directory of files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

EARLIEST = "earliest"
LATEST = "latest"
MAX_BATCH_MESSAGES = 5_000_000

# A stream's starting offsets: EARLIEST, LATEST, or a DataFrame of topic, msg_partition and next_offset.
# Partitions without a row are read from their earliest offset.
StartingOffsets = str | DataFrame


class SendRejectedError(RuntimeError):
    """Raised when some clients' messages are rejected. Messages from all other clients were delivered."""

    def __init__(self, clients: Sequence[str]):
        super().__init__(f"the messages of {', '.join(clients)} were refused")
        self.clients = list(clients)


class Publisher(Protocol):
    def send(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish rows with `topic` and `msg_value` columns, and optionally `msg_key` and `msg_timestamp`.

        If present, `cycles` sets how many times a row is sent and `client_id` sets the sending client.
        `label` is an idempotency key: destinations that support it can ignore duplicate sends.
        """

    def repeating(self, messages: DataFrame) -> Callable[[], None]:
        """Return a function that sends `messages` each time it is called."""


class TopicStore(Protocol):
    # Whether the source itself enforces `max_messages` on every trigger.
    limit_is_exact: ClassVar[bool]

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        starting_offsets: StartingOffsets = EARLIEST,
        max_messages: int = MAX_BATCH_MESSAGES,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream message envelopes from one topic, or all topics, in micro-batches of up to `max_messages`.

        `starting_offsets` only applies the first time a stream runs with its `checkpoint`.
        """

    def publisher(self, spark: SparkSession) -> Publisher:
        """Return a publisher for this store's topics."""


def validate_starting_offsets(offsets: StartingOffsets) -> None:
    if isinstance(offsets, str) and offsets not in (EARLIEST, LATEST):
        raise ValueError(
            f"a stream starts at {EARLIEST!r}, at {LATEST!r} or at given offsets, not at {offsets!r}"
        )
