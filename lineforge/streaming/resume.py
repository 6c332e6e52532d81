"""Where a consumer group starts to read: the offsets of its commits in force.

The commit in force per partition is the group's latest commit. Reading starts at that offset; a
partition without a usable commit is read from its earliest offset. ``streaming.backlog`` works off a
stored topic from such starts and commits as it goes. For Kafka they become the ``startingOffsets``
option.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from lineforge.operators.topic_stats import commits_in_force

DEFAULT_GROUP = "layer-writer-v1"

# Kafka's code for "the earliest offset" in a startingOffsets document.
EARLIEST = -2


def known_starts(commits: DataFrame, group_id: str, topic: str | None = None) -> dict[int, int]:
    """Per partition, the offset to start from; partitions to read from their beginning are left out."""
    force = commits_in_force(commits, group_id=group_id, topic=topic).where("committed_offset is not null")
    return {row.partition: row.committed_offset for row in force.collect()}


def kafka_starting_offsets(starts: dict[int, int], topic: str, partitions: int) -> str:
    """The ``startingOffsets`` JSON for Kafka: committed offsets, earliest elsewhere."""
    return json.dumps({topic: {str(p): starts.get(p, EARLIEST) for p in range(partitions)}})
