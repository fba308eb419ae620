"""Join potentially skewed data to a lookup table that grows with the input."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize, materialize_and_check_size
from wakeline.plans.skew import SLICES_PER_SKEWED_GROUP, sample_groups

MAX_HOT_KEYS = 1 << 20
"""The maximum number of salted keys, which caps the hot key list at 16 MB. Exceeding it takes ten trillion rows."""


class LookupTable:
    """A materialized table with few rows per key. Uses a broadcast join if small, and a salted join otherwise."""

    def __init__(self, df: DataFrame) -> None:
        self.rows, self.is_small = materialize_and_check_size(df)

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: Literal["inner", "left", "left_semi"] = "inner",
        *,
        salt_by: Sequence[str],
    ) -> DataFrame:
        """Join `df` to this table on `join_keys`. `df` may be scanned more than once, so it should be cheap to read.

        Rows with a hot key are salted by their `salt_by` columns, with more salt buckets for more frequent
        keys. Only the lookup rows for hot keys are replicated across buckets.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), list(join_keys), how)
        key_hash = f"xxhash64({', '.join(join_keys)}) AS _group"
        sample = sample_groups(df.selectExpr(key_hash))
        if sample is None:
            return df.join(self.rows, list(join_keys), how)

        # Materialize the hot keys so that both sides of the join use the same list.
        buckets = aggregate(
            sample.rows,
            ["_group"],
            _pieces=f"count(*) * {SLICES_PER_SKEWED_GROUP} div {sample.long_count}",
        )
        top_keys = (
            buckets.where(f"_pieces >= {SLICES_PER_SKEWED_GROUP}")
            .orderBy(desc("_pieces"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = broadcast(materialize(top_keys))

        def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
            with_bucket_count = (
                side.selectExpr("*", key_hash)
                .join(hot_keys, "_group", "left")
                .fillna(1, ["_pieces"])
            )
            return with_bucket_count.selectExpr("*", f"{salt_sql} AS _salt").drop(
                "_group", "_pieces"
            )

        salted = add_salt(df, f"pmod(xxhash64({', '.join(salt_by)}), _pieces)")
        replicated_lookup = add_salt(self.rows, "explode(sequence(0L, _pieces - 1))")
        return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
