"""The map-side step that streaming deduplication lacks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per `keys` in each Arrow batch, so that a flood of copies is not shuffled into a single task."""
    names = list(keys)

    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.table(batch.select(names)).append_column(
                "place", [np.arange(batch.num_rows)]
            )
            firsts = numbered.group_by(names, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(firsts["place_min"].combine_chunks())

    return rows.mapInArrow(first_of_each, rows.schema)
