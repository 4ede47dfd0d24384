"""Ordered per-key folds for rules whose outcome depends on every earlier
accepted request of the same key (order state machines, settlement with
rounding at each step).

The rows are hash-partitioned on the key and sorted by (key, order) inside
each partition, then streamed through a small Python step function with
``mapInPandas``.  Only the state of the current key is held, so a key with
a very large share of the rows streams through its task instead of being
collected into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_in_order(df: DataFrame, key: list[str], order: list[Column], init: Callable[[dict], Any],
                  step: Callable[[Any, dict], tuple[Any, dict]], schema: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Apply ``step(state, row) -> (state, output_row)`` to the rows of each
    key in ``order``; ``init(first_row)`` gives the starting state.

    Rows reach ``step`` as dicts with pandas missing values turned to None.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, *key).sortWithinPartitions(*[F.col(k) for k in key], *order)
    out_cols = T.StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple | None = None
        state: Any = None
        for pdf in batches:
            rows = []
            # One vectorised pass turns NaN / NaT into None for the batch.
            plain = pdf.astype(object).where(pdf.notna(), None)
            for rec in plain.to_dict("records"):
                k = tuple(rec[c] for c in key)
                if k != current:
                    current, state = k, init(rec)
                state, out = step(state, rec)
                rows.append(out)
            yield pd.DataFrame(rows, columns=out_cols)

    return ordered.mapInPandas(run, schema)
