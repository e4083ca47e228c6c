"""Hand-sized tables with fixed expected values, read through the CSV readers."""

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import explore, features, labelling, ordering, profile, sampling
from txnrisk.sources import read_reports_csv, read_transactions_csv, write_table

# Made-up payments and reports, small enough to check by hand.
PAYMENTS_CSV = """transactionTime,eventId,accountNumber,merchantId,mcc,merchantCountry,merchantZip,posEntryMode,transactionAmount,availableCash
2017-01-01T00:00:00Z,e01,a1,m1,5411,826,Z1,5,10.00,500
2017-02-01T00:00:00Z,e02,a1,m2,5999,840,,81,400.00,500
2017-03-01T00:00:00Z,e03,a1,m2,5999,840,0,81,600.00,500
2017-04-01T00:00:00Z,e04,a2,m1,5411,826,Z1,05,20.00,1500
2017-05-01T00:00:00Z,e05,a2,m3,5812,826,Z2,81,999.99,1500
2017-06-01T00:00:00Z,e06,a3,m1,5411,826,Z1,5,30.00,10500
2017-07-01T00:00:00Z,e07,a3,m4,4722,250,NA,1,9500.00,10500
2017-08-01T00:00:00Z,e09,a4,m3,5812,826,Z2,5,15.00,2500
2017-08-01T00:00:00Z,e08,a4,m1,5411,826,Z1,5,-5.00,2500
2017-10-01T00:00:00Z,e10,a4,m2,5999,840,0,81,25.00,2500
2017-11-01T00:00:00Z,e11,a5,m1,5411,826,Z1,5,35.00,4500
2017-12-01T00:00:00Z,e12,a5,m5,7011,826,Z3,5,45.00,4500
"""

REPORTS_CSV = """reportedTime,eventId
2017-02-05T00:00:00Z,e02
2017-03-05T00:00:00Z,e03
2017-05-05T00:00:00Z,e05
2017-12-20T00:00:00Z,e07
2017-12-21T00:00:00Z,e99
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("hand")
    (d / "payments.csv").write_text(PAYMENTS_CSV)
    (d / "reports.csv").write_text(REPORTS_CSV)
    pay = read_transactions_csv(spark, str(d / "payments.csv"))
    rep = read_reports_csv(spark, str(d / "reports.csv"))
    return pay, rep


def test_csv_typing(tables):
    pay, _ = tables
    rows = {r["eventId"]: r for r in pay.collect()}
    assert rows["e04"]["posEntryMode"] == "5"
    assert rows["e02"]["merchantZip"] is None and rows["e07"]["merchantZip"] is None
    assert rows["e01"]["availableCash"] == 500
    assert dict(pay.dtypes)["transactionTime"] == "timestamp"


def test_zip_profiles(tables):
    pay, _ = tables
    n = {r["column"]: r["n"] for r in profile.distinct_counts(pay, ["merchantZip"], "payments").collect()}
    assert n["merchantZip"] == 4
    nulls = {r["column"]: (r["n"], r["pct"]) for r in profile.null_profile(pay).collect()}
    assert nulls["merchantZip"][0] == 2 and round(nulls["merchantZip"][1], 1) == 16.7
    u = profile.unknown_share(pay).first()
    assert u["n"] == 4 and round(u["pct"], 2) == 33.33


def test_two_label_definitions(spark, tables):
    pay, rep = tables
    lab = labelling.label_payments(pay, rep)
    assert lab.count() == 12 and lab.where("fraudCase").count() == 4
    flags = labelling.flag_reported(pay, rep)
    assert flags.count() == 12 and flags.where("fraudCase = 1").count() == 4
    twice = rep.unionByName(spark.createDataFrame([("e02",)], "eventId string")
                            .withColumn("reportedTime", F.to_timestamp(F.lit("2017-03-01T00:00:00Z"))))
    lab2 = labelling.label_payments(pay, twice)
    assert lab2.count() == 13 and lab2.where("fraudCase").count() == 5
    assert labelling.flag_reported(pay, twice).where("fraudCase = 1").count() == 4
    untimed = rep.unionByName(spark.createDataFrame([("e01", None)], "eventId string, reportedTime timestamp"))
    assert labelling.label_payments(pay, untimed).where("fraudCase").count() == 4
    assert labelling.flag_reported(pay, untimed).where("fraudCase = 1").count() == 5


def test_account_exposure(tables):
    pay, rep = tables
    fraud = labelling.reported_payments(pay, rep)
    loss = {r["accountNumber"]: r["amount"] for r in explore.fraud_amount_by_account(fraud).collect()}
    assert loss == pytest.approx({"a1": 1000.0, "a2": 999.99, "a3": 9500.0})
    s = profile.account_summary(labelling.label_payments(pay, rep)).first()
    assert (s["accounts"], s["defrauded"]) == (5, 3)
    assert round(s["pct_fraud_rows"], 2) == 33.33 and s["pct_defrauded"] == 60.0
    assert round(s["pct_under_limit"], 2) == 33.33


def test_mutual_information_of_unique_id_is_label_entropy(tables):
    pay, rep = tables
    lab = labelling.fill_unknown(profile.read_values(labelling.label_payments(pay, rep)), "merchantZip")
    mi = {r["column"]: r["mi"] for r in profile.mutual_information(lab, ["eventId", "mcc"]).collect()}
    assert math.isclose(mi["eventId"], 0.636514, abs_tol=1e-6)


def test_histograms(tables):
    pay, rep = tables
    fraud = labelling.reported_payments(pay, rep)
    h = {r["bin"]: r["n"] for r in explore.loss_histogram(fraud).collect()}
    assert len(h) == 19 and {b for b, n in h.items() if n} == {1, 2, 18}
    t = {r["bin"]: r["n"] for r in explore.time_histogram(fraud).collect()}
    assert {b for b, n in t.items() if n} == {0, 2, 7, 11}


def test_top_zip(tables):
    pay, rep = tables
    fraud = labelling.reported_payments(pay, rep)
    z = F.when(F.col("merchantZip") != "0", F.col("merchantZip"))
    assert [(r["value"], r["n"]) for r in explore.ranked_counts(fraud, z, n=10).collect()] == [("Z2", 1)]


def test_chronological_split(tables):
    pay, rep = tables
    split = ordering.chronological_split(labelling.label_payments(pay, rep))
    got = {r["eventId"]: r["split"] for r in split.collect()}
    assert {e for e, s in got.items() if s == "train"} == {f"e0{i}" for i in range(1, 9)}
    assert {e for e, s in got.items() if s == "validation"} == {"e09", "e10"}
    assert got["e11"] == "test1" and got["e12"] == "test2"


def test_undersample_all_rows(tables):
    pay, rep = tables
    pos = ordering.time_position(labelling.label_payments(pay, rep))
    out = sampling.undersample(pos, "fraudCase", "pos").collect()
    assert len(out) == 8 and sum(r["fraudCase"] for r in out) == 4


def test_feature_width(tables):
    pay, rep = tables
    assert features.feature_names(labelling.label_payments(pay, rep)).count() == 22


def test_write_round_trip(spark, tables, tmp_path):
    pay, _ = tables
    for fmt in ("parquet", "csv"):
        path = write_table(pay, str(tmp_path / fmt), fmt=fmt)
        back = spark.read.format(fmt).option("header", True).load(path)
        assert back.count() == 12
