"""Growing log files, tables with versions, tables stored by key, counts in passing and exact percentiles."""

import math
import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tessera.operators.quantiles import nearest_ranks
from tessera.operators.watch import watch
from tessera.sources import keyed_table, log_tail, versioned


def test_log_lines_arrive_once_over_restarts(spark, scratch_dir):
    """Appends of any size, also within a line, and tasks that begin anywhere; new and empty files."""
    rng = random.Random(4)
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(os.path.join(logs, "app"))
    bodies = {name: "".join(rng.choice(["a", "ü", " ", "\r", "\x0b", "\n", "\n", "{}"]) for _ in range(400)) + "end\n"
              for name in ("one.log", "app/two.log", "late.log")} | {"empty.log": "", "open.log": "never ended"}
    sizes = {name: 0 for name in bodies}
    for step in range(3):
        for name, body in bodies.items():
            data = body.encode()
            end = len(data) if step == 2 else rng.randrange(sizes[name], len(data) + 1)
            if name != "late.log" or step:
                with open(os.path.join(logs, name), "ab") as file:
                    file.write(data[sizes[name]:end])
                sizes[name] = end
        lines = log_tail.log_tail(spark, logs, split_bytes=70)
        log_tail.start_log_collection(lines, f"{scratch_dir}/out", f"{scratch_dir}/progress").awaitTermination()
    got = sorted(map(tuple, log_tail.collected_lines(spark, f"{scratch_dir}/out").collect()))
    assert got == sorted((name, i, line) for name, body in bodies.items() for i, line in enumerate(body.split("\n")[:-1], 1))


def test_line_beginning_in_small_blocks(scratch_dir):
    path = os.path.join(scratch_dir, "x")
    with open(path, "wb") as file:
        file.write(b"abcdefghij\nklm\n\nn")
    with open(path, "rb") as file:
        assert [log_tail.line_beginning(file, at, block=3) for at in (0, 5, 10, 11, 14, 15, 16, 17)] == [0, 0, 0, 11, 11, 15, 16, 16]


def test_readers_keep_their_version(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, n int")
    first = versioned.change(spark, table, "k", rows)
    pinned = versioned.read_version(spark, table, first)
    with ThreadPoolExecutor(1) as pool:
        export = pool.submit(versioned.export, spark, table, first, f"{scratch_dir}/export")
        second = versioned.change(spark, table, "k", rows.where("n < 50").withColumn("n", F.col("n") + 1000), rows.where("n >= 150"))
        third = versioned.change(spark, table, "k", spark.createDataFrame([("new", 1)], "k string, n int"))
        export.result()
    old = {(f"k{i}", i) for i in range(200)}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/export").collect()} == old == {tuple(r) for r in pinned.collect()}
    want = {(f"k{i}", i + 1000 if i < 50 else i) for i in range(150)}
    assert sorted(map(tuple, versioned.read_version(spark, table, second).collect())) == sorted(want)
    assert sorted(map(tuple, versioned.read_version(spark, table, third).collect())) == sorted(want | {("new", 1)})
    assert versioned.latest(spark, table) == third == 3
    emptied = versioned.change(spark, table, "k", deleted=versioned.read_version(spark, table, third))
    assert versioned.read_version(spark, table, emptied) is None


def rows_scanned(df):
    """Rows that the scans of a finished query handed on."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    out, scans = 0, [leaves.apply(i) for i in range(leaves.size())]
    for scan in scans:
        plan = scan.plan().collectLeaves().apply(0) if "QueryStage" in scan.getClass().getName() else scan
        out += plan.metrics().apply("numOutputRows").value()
    return out


def test_lookup_reads_few_row_groups(spark, scratch_dir):
    rows = spark.range(200_000).select(F.format_string("u-%09d", "id").alias("id"), F.rand(1).alias("value"))
    keyed_table.store_by_key(rows, "id", f"{scratch_dir}/t", row_group_bytes=64 << 10)
    stored = spark.read.parquet(f"{scratch_dir}/t")
    assert stored.count() == 200_000
    found = keyed_table.lookup(spark, f"{scratch_dir}/t", "id", ["u-000123456", "u-1", "U-000000001"])
    assert [r.id for r in found.collect()] == ["u-000123456"]
    assert 0 < rows_scanned(found) < 20_000
    many = [f"u-{i:09d}" for i in range(0, 200_000, 9000)]
    assert sorted(r.id for r in keyed_table.lookup(spark, f"{scratch_dir}/t", "id", [*many, "none", many[0]]).collect()) == many


def test_counts_in_passing(spark, scratch_dir):
    rows, seen = watch(spark.range(1000), {"all": F.lit(True), "even": F.col("id") % 2 == 0, "unknown": F.lit(None).cast("boolean")})
    rows.where("id < 10").write.parquet(f"{scratch_dir}/x")
    assert seen.get == {"all": 1000, "even": 500, "unknown": 0}


@pytest.mark.parametrize("seed", [1, 2])
def test_percentiles_equal_sorted_values(spark, seed):
    rng = random.Random(seed)
    values = [0.0, -0.0, 1e-300, -5e-324, 1e300, 7.0, 7.0, 7.5, None]
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([rng.choice(values), rng.gauss(100, 30), rng.gauss(-1, 1)])) for _ in range(900)]
    rows += [("none", None), ("one", 3.0)]
    shares = {"low": 0.01, "mid": 0.5, "high": 0.95, "top": 1.0}
    want = {}
    for key in {k for k, _ in rows}:
        own = sorted(v for k, v in rows if k == key and v is not None)
        if own:
            want[key] = tuple(own[math.ceil(len(own) * p) - 1] for p in shares.values())
    got = nearest_ranks(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", shares).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
