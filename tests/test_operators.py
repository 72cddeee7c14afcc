"""Building blocks: running sums, scaling, the exact split and the regressor kernel."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators import mlp
from courtline.operators.running import month_bucket, running_sums
from courtline.operators.split import CONTENT, PLACE, exact_split, row_identity


def test_running_sums_equal_one_window(spark):
    rnd = random.Random(7)
    # A skewed key: key 0 holds about a third of the rows.
    rows = [(0 if rnd.random() < 0.34 else rnd.randint(1, 5), rnd.randint(0, 400), i, rnd.choice([None, 1, 2, 3]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, id int, v int")
    got = running_sums(df, ["k"], ["t", "id"], {"s": F.col("v"), "n": F.lit(1)}, bucket=(F.col("t") / 37).cast("int"))
    got_prior = running_sums(df, ["k"], ["t", "id"], {"s": F.col("v")}, bucket=(F.col("t") / 37).cast("int"),
                             inclusive=False)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    w_prior = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.count(F.lit(1)).over(w).alias("n"),
                     F.coalesce(F.sum("v").over(w_prior), F.lit(0)).alias("p"))
    a = {r["id"]: (r["s"], r["n"]) for r in got.collect()}
    b = {r["id"]: (r["s"], r["n"]) for r in want.collect()}
    assert a == b
    p = {r["id"]: r["s"] for r in got_prior.collect()}
    assert p == {r["id"]: r["p"] for r in want.collect()}


def test_exact_split_size_and_repeatability(spark):
    rows = [(i, f"f{i % 3}") for i in range(11)]
    df = spark.createDataFrame(rows, "id long, f string")
    first = exact_split(df, ["id", "f"], seed=42)
    counts = {r["side"]: r["count"] for r in first.groupBy("side").count().collect()}
    assert counts == {"test": 3, "train": 8}
    big = spark.createDataFrame([(i, "x") for i in range(5003)], "id long, f string")
    a = {r["id"]: r["side"] for r in exact_split(big.repartition(7), ["id", "f"], seed=42).collect()}
    b = {r["id"]: r["side"] for r in exact_split(big.coalesce(1), ["id", "f"], seed=42).collect()}
    c = {r["id"]: r["side"] for r in exact_split(big, ["id", "f"], seed=43).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 5003)
    assert a != c


def test_split_by_content_does_not_depend_on_files(spark, scratch):
    df = spark.createDataFrame([(i % 70 if i % 3 else 0, i % 7) for i in range(500)], "id long, v long")
    sides = []
    for files in (1, 4, 9):
        df.repartition(files).write.parquet(f"{scratch}/{files}")
        split = exact_split(row_identity(spark.read.parquet(f"{scratch}/{files}")), CONTENT, ties=PLACE)
        sides.append(sorted((r["id"], r["v"], r["side"]) for r in split.collect()))
    assert sides[0] == sides[1] == sides[2]
    assert sum(side == "test" for *_, side in sides[0]) == 100


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    state = mlp.MLPState.init(5, 7, seed=3)
    x, y = rng.normal(size=(9, 5)), rng.normal(size=9)
    _, g = mlp._grad(state, state.w, x, y)
    eps = 1e-6
    for i in rng.choice(len(state.w), 12, replace=False):
        w_plus, w_minus = state.w.copy(), state.w.copy()
        w_plus[i] += eps
        w_minus[i] -= eps
        numeric = (mlp._grad(state, w_plus, x, y)[0] - mlp._grad(state, w_minus, x, y)[0]) / (2 * eps)
        assert abs(numeric - g[i]) < 1e-5 * max(1.0, abs(numeric))


def test_training_lowers_loss(spark, scratch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = x @ np.array([0.5, -1.0, 0.2, 0.0]) + 0.3
    rows = [([float(v) for v in x[i]], float(y[i]), int(i)) for i in range(len(y))]
    spark.createDataFrame(rows, "features array<double>, target double, key bigint").repartition(3) \
        .write.parquet(f"{scratch}/train")
    state, losses = mlp.train(spark, f"{scratch}/train", 4, hidden=16, epochs=5, batch=32, lr=0.01, seed=5)
    assert losses[-1] < losses[0] * 0.2
    pred = mlp.predict(state, x)
    assert np.mean((pred - y) ** 2) < np.var(y) * 0.1
    restored = mlp.state_from_rows(mlp.state_to_rows(state))
    assert np.allclose(mlp.predict(restored, x), pred)


def test_training_does_not_depend_on_files_and_comes_close_to_one_worker(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 3))
    y = np.maximum(x[:, 0], 0) - 0.5 * x[:, 1] + rng.normal(scale=0.1, size=len(x))
    rows = [([float(v) for v in x[i]], float(y[i]), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "features array<double>, target double, key bigint")
    errors, models = {}, {}
    for name, files, workers in (("few", 1, 4), ("many", 23, 4), ("one", 1, 1)):
        table.repartition(files).write.parquet(f"{scratch}/{name}")
        state, _ = mlp.train(spark, f"{scratch}/{name}", 3, hidden=16, epochs=6, batch=16, lr=0.01, workers=workers,
                              sync_every=30 if workers > 1 else 1000)
        models[name], errors[name] = state, np.mean((mlp.predict(state, x[3000:]) - y[3000:]) ** 2)
    assert np.array_equal(models["few"].w, models["many"].w)
    assert errors["few"] < 1.2 * errors["one"] < 0.03


def test_one_worker_takes_the_steps_of_a_plain_loop(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [([float(v) for v in rng.normal(size=2)], float(rng.normal()), i) for i in range(101)]
    table = spark.createDataFrame(rows, "features array<double>, target double, key bigint")
    table.write.parquet(f"{scratch}/rows")
    plain = mlp.MLPState.init(2, 4, 42)
    ordered = table.orderBy(F.xxhash64("key", F.lit(42), F.lit(0))).collect()
    for start in range(0, 101, 8):
        part = ordered[start:start + 8]
        mlp.adam_step(plain, np.array([r.features for r in part]), np.array([r.target for r in part]), 1e-3)
    state, _ = mlp.train(spark, f"{scratch}/rows", 2, hidden=4, epochs=1, batch=8, workers=1)
    assert state.step == plain.step == 13 and np.allclose(state.w, plain.w)


def test_exchanges_and_workers_do_not_grow_with_the_rows():
    for n in (10**5, 10**7, 10**9):
        workers, sync_every, exchanges = mlp.schedule(n, 4, 64, 1000)
        assert workers == 4 and exchanges <= mlp.EXCHANGES and n / (4 * 64) < sync_every * (exchanges + 1.01)
    assert mlp.schedule(2000, 4, 64, 1000)[0] == 1


def test_blocks_keep_all_rows(monkeypatch):
    monkeypatch.setattr(mlp, "BLOCK", 10)
    rows = [pa.RecordBatch.from_pydict({"features": pa.array([[float(i), 0.5] for i in part], pa.list_(pa.float32())), "target": pa.array([float(-i) for i in part], pa.float32())})
            for part in (range(0, 7), range(7, 33), range(33, 34))]
    blocks = list(mlp._blocks(rows, 2))
    for rng in (None, np.random.default_rng(1)):
        parts = list(mlp.mini_batches(blocks, 2, 4, rng))
        assert [len(y) for _, y in parts] == [4] * 8 + [2]
        seen = [(x[0], -t) for xs, ys in parts for x, t in zip(xs, ys)]
        assert sorted(seen) == [(i, i) for i in range(34)] and (seen == sorted(seen)) == (rng is None)


def test_training_without_rows(spark, scratch):
    spark.createDataFrame([], "features array<double>, target double, key bigint").write.parquet(f"{scratch}/none")
    state, losses = mlp.train(spark, f"{scratch}/none", 2, hidden=4, epochs=2)
    assert losses == [] and np.array_equal(state.w, mlp.MLPState.init(2, 4, 42).w)


def test_running_sums_keep_rows_without_key_or_date(spark):
    rows = [(1, "2020-01-05", 2), (1, "2020-02-01", 3), (1, None, 5), (None, "2020-01-05", 7), (1, "2020-02-03", None)]
    df = spark.createDataFrame(rows, "team long, day string, n long").withColumn("day", F.col("day").cast("timestamp"))
    out = running_sums(df, ["team"], ["day"], {"total": F.col("n")}, bucket=month_bucket("day"))
    assert sorted((str(r.day)[:10], r.team or 0, r.total) for r in out.collect() if r.total is not None) == [
        ("2020-01-05", 1, 2), ("2020-02-01", 1, 5), ("2020-02-03", 1, 5)]
    assert out.count() == 5


def test_training_needs_no_slot_per_worker(spark, scratch):
    workers = 2 * spark.sparkContext.defaultParallelism
    n = workers * mlp.LEAST_STEPS * 2
    spark.range(n).selectExpr("array(id / 100D) features", "id / 50D target", "id key").write.parquet(f"{scratch}/many")
    state, losses = mlp.train(spark, f"{scratch}/many", 1, hidden=4, epochs=2, batch=2, workers=workers, sync_every=10)
    assert len(losses) == 2 and losses[1] < losses[0] and state.step > 0
