"""Properties checked against brute force on generated inputs."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.operators.ordering import numbered, ordered_positions, running_sums
from txnrisk.plans import review
from txnrisk.sources.tables import with_row_key

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50),
                                   st.integers(0, 10 ** 6)), min_size=1, max_size=60, unique_by=lambda r: r[2])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 1000]))
def test_positions_match_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, v int, id int")
    out = ordered_positions(df, [F.col("v").asc(), F.col("id").asc()], F.floor(F.col("v") / width),
                            partition_by=["g"], pos_col="pos", total_col="n").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount()
    got = dict(zip(out.id, out.pos))
    assert got == dict(zip(pdf.id, pdf.pos))
    sizes = pdf.groupby("g").size()
    assert all(sizes[g] == n for g, n in zip(out.g, out.n))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_running_sums_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, id int")
    out = running_sums(df, [F.col("v").desc(), F.col("id").asc()], -F.floor(F.col("v") / 7), ["v"],
                       partition_by=["g"], inclusive=False, suffix="_before").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["before"] = pdf.groupby("g").v.cumsum() - pdf.v
    assert dict(zip(out.id, out.v_before)) == dict(zip(pdf.id, pdf.before))


def test_roc_points_monotone(spark, data_root):
    pts = review.roc_points(spark, f"{data_root}/sf0.01").orderBy("point").toPandas()
    assert pts.fpr.is_monotonic_increasing and pts.tpr.is_monotonic_increasing
    assert pts.threshold.iloc[1:].is_monotonic_decreasing
    assert (pts.fpr.iloc[-1], pts.tpr.iloc[-1]) == (1.0, 1.0)


def test_threshold_recall_at_least_queue_detection(spark, data_root):
    folder = f"{data_root}/sf0.01"
    det = review.detection_rate(spark, folder).toPandas().set_index("period")
    met = review.threshold_metrics(spark, folder).toPandas().set_index("period")
    for p, row in det.iterrows():
        if row["frauds"] > 0:
            assert 100 * met.loc[p, "recall"] >= row["detection_rate"] - 1e-9


crowded_strategy = st.lists(st.tuples(st.sampled_from([True, False, None]), st.integers(0, 3), st.sampled_from(["x", "y", None])),
                            min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=crowded_strategy)
def test_numbers_match_brute_force(spark, rows):
    # Few distinct values, so that most rows have identical copies.
    df = spark.createDataFrame(rows, "g boolean, v int, k string").repartition(3)
    out = numbered(df, [F.col("v").asc(), F.col("k").asc_nulls_last()], by=["g"], total_col="n").collect()
    for g in {r[0] for r in rows}:
        expected = sorted((r[1:] for r in rows if r[0] is g), key=lambda r: (r[0], r[1] is None, r[1] or ""))
        own = sorted((r for r in out if r.g is g), key=lambda r: r.pos)
        assert [(r.v, r.k) for r in own] == expected
        assert [r.pos for r in own] == list(range(len(expected))) and {r.n for r in own} == {len(expected)}


def test_copies_are_spread_over_partitions(spark, tmp_path):
    spark.range(20_000).select(F.lit("E1").alias("eventId"), F.lit(5).alias("v")).write.parquet(str(tmp_path / "t"))
    rows = with_row_key(spark.read.parquet(str(tmp_path / "t")))
    placed = rows.repartitionByRange(8, "eventId", "v", "row_key").groupBy(F.spark_partition_id()).count().collect()
    assert len(placed) == 8 and max(r["count"] for r in placed) < 10_000
    out = numbered(rows, [F.col("eventId").asc(), F.col("v").asc()])
    assert out.columns == ["eventId", "v", "pos"]
    assert out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (0, 19_999, 20_000)
