"""Looking into a running pipeline: counts taken while the rows pass, not by reading them again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def watch(df: DataFrame, counts: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, and the number of its rows that meet each condition of ``counts``.

    The counts come from the first action over the returned rows; asking for them before it has ended waits.
    """
    seen = Observation()
    return df.observe(seen, *[F.count_if(condition).alias(name) for name, condition in counts.items()]), seen
