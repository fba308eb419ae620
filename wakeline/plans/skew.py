"""Detect skewed groups by sampling.

The sample only affects how work is partitioned. No result depends on it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SKEW_THRESHOLD_SETTING = "spark.wakeline.longGroupRows"
"""Row count above which a group is skewed. Defaults to half the mean shuffle partition size, within the bounds below."""

MIN_SKEW_THRESHOLD_ROWS = 20_000
MAX_SKEW_THRESHOLD_ROWS = 10_000_000
SAMPLES_PER_SKEWED_GROUP = 128
_N_BUCKETS = 1024

SLICES_PER_SKEWED_GROUP = 8
"""Slice count for a group at the skew threshold. Many small slices balance partitions better than a few large ones."""


class GroupSample(NamedTuple):
    """A sample of a table's `rows`. A group is skewed if it has more than `long_count` sampled rows."""

    rows: DataFrame
    long_count: int


def sample_groups(
    df: DataFrame, min_skew_threshold: int = MIN_SKEW_THRESHOLD_ROWS
) -> GroupSample | None:
    """Sample `df` to identify skewed groups by their `_group` hash, or return None if no group can be skewed.

    Rows are counted in a fixed number of hash buckets, so a bucket's size is an upper bound for its groups. Unless
    the session config overrides the threshold, a group of up to `min_skew_threshold` rows is never skewed.
    """
    bucket_counts = [
        count
        for _, count in df.groupBy(expr(f"pmod(_group, {_N_BUCKETS})"))
        .count()
        .collect()
    ]
    conf = df.sparkSession.conf
    total_rows = sum(bucket_counts)
    half_partition_rows = total_rows // (
        2 * int(conf.get("spark.sql.shuffle.partitions"))
    )
    default_threshold = min(
        max(half_partition_rows, min_skew_threshold), MAX_SKEW_THRESHOLD_ROWS
    )
    skew_threshold = int(conf.get(SKEW_THRESHOLD_SETTING, str(default_threshold)))
    if max(bucket_counts, default=0) <= skew_threshold:
        return None
    sample_threshold = min(SAMPLES_PER_SKEWED_GROUP, skew_threshold)
    return GroupSample(
        df.sample(sample_threshold / skew_threshold, seed=0), sample_threshold
    )
