"""Order-dependent folds per key.

Some state machines are not prefix sums: a rejected command or an illegal
transition changes what every later event does. They are folded per key in
event order. Rows are hash-partitioned by key and sorted within partitions, then
streamed through ``mapInPandas`` one Arrow batch at a time, carrying the
current key's state across batches. Memory stays bounded by one batch plus one
state, however many events a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[Any, dict], tuple[Any, dict | None]]


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], init: Callable[[], Any],
                 step: Step, schema: StructType | str, partitions: int | None = None,
                 finish: Callable[[tuple, Any], dict | None] | None = None) -> DataFrame:
    """Fold rows of each key in ``order``.

    ``step(state, row) -> (state, out)`` sees rows as dicts; ``out`` (a dict of
    output columns, or None for no row) is emitted per input row. When
    ``finish(key, state)`` is given, it is called once per key after its last
    row and its dict (if any) is emitted too.
    """
    keys, order = list(keys), list(order)
    part = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    part = part.sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, StructType) else None
    names = out_schema.fieldNames() if out_schema is not None else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, started = None, None, False
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                if not started or k != current:
                    if started and finish is not None:
                        done = finish(current, state)
                        if done is not None:
                            rows.append(done)
                    current, state, started = k, init(), True
                state, out = step(state, rec)
                if out is not None:
                    rows.append(out)
            if rows:
                yield pd.DataFrame(rows, columns=names) if names else pd.DataFrame(rows)
        if started and finish is not None:
            done = finish(current, state)
            if done is not None:
                yield pd.DataFrame([done], columns=names) if names else pd.DataFrame([done])

    return part.mapInPandas(run, schema)
