"""Tables with versions: readers keep theirs while writers go on.

Rows are dealt to parts by a hash of their key. A version is a list of folders, one per part, stored as a small
table of its own; a change writes new folders for the parts that it touches and a new list that names them
beside the untouched old ones. Nothing is overwritten or deleted, so whoever has read a list sees exactly
its rows for as long as they need, and a change appears as a whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.folders import complete_folders, folder_names

PARTS = 64


def latest(spark: SparkSession, table: str) -> int:
    """The number of the current version; 0 before the first."""
    versions = complete_folders(spark, f"{table}/versions", "v=")
    return int(versions[-1][2:]) if versions else 0


def _folders(spark: SparkSession, table: str, version: int) -> dict[int, str]:
    if not version:
        return {}
    return dict(spark.read.parquet(f"{table}/versions/v={version:012d}").select("part", "folder").collect())


def read_version(spark: SparkSession, table: str, version: int, parts: list[int] | None = None) -> DataFrame | None:
    """The rows of ``version`` (of some ``parts``, if given); None if there are none."""
    folders = _folders(spark, table, version)
    chosen = [f"{table}/data/{folder}" for part, folder in folders.items() if parts is None or part in parts]
    return spark.read.parquet(*chosen) if chosen else None


def change(spark: SparkSession, table: str, key: str, rows: DataFrame | None = None, deleted: DataFrame | None = None) -> int:
    """Add or replace ``rows`` by ``key``, remove the keys in ``deleted``, and return the new version's number.

    Only the parts that hold these keys are read and written. Of two changes to the same version the later one
    fails and can be tried again. Keys are unique and not null.
    """
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    version = latest(spark, table)
    folders = _folders(spark, table, version)
    keys = [df.select(key) for df in (rows, deleted) if df is not None]
    touched_keys = keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1])
    touched = [r[0] for r in touched_keys.select(part).distinct().collect()]
    old = read_version(spark, table, version, touched)
    new = rows
    if old is not None:
        kept = old.join(touched_keys.distinct(), key, "left_anti").select(old.columns)
        new = kept if rows is None else kept.unionByName(rows)
    folders = {p: f for p, f in folders.items() if p not in touched}
    if new is not None:
        name = uuid.uuid4().hex
        # Rebalancing joins small parts in one task and spreads large ones over several.
        new.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{table}/data/{name}")
        folders |= {int(f[6:]): f"{name}/{f}" for f in folder_names(spark, f"{table}/data/{name}", "_part=")}
    listing = spark.createDataFrame(sorted(folders.items()), "part int, folder string")
    listing.coalesce(1).write.parquet(f"{table}/versions/v={version + 1:012d}")
    return version + 1


def export(spark: SparkSession, table: str, version: int, path: str, steps: int = 4) -> None:
    """Write the rows of ``version`` to the new folder ``path``, in ``steps`` appends of several files each.

    The version is named when the export begins; what others change meanwhile doesn't show.
    """
    parts = sorted(_folders(spark, table, version))
    for step in range(steps):
        rows = read_version(spark, table, version, parts[step::steps])
        if rows is not None and parts[step::steps]:
            rows.write.mode("append").parquet(path)
