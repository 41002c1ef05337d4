"""A total order over rows that holds for null and repeated ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Columns that name a row and sort by id, rows without an id last. Rows that repeat both id and
    text share a key."""
    return {"_no_id": F.col(id_col).isNull(), "_id": F.coalesce(id_col, F.lit(0)),
            "_text": F.xxhash64(F.coalesce(text_col, F.lit("")), F.col(text_col).isNull())}
