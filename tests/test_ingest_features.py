import pytest

from tests.oracle import assert_matches
from txnrisk.plans import ingest, labelling

CASES = [
    (labelling.encode_features, labelling.ENCODE_FEATURES_SQL),
    (labelling.feature_names, labelling.FEATURE_NAMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_payments(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    out = ingest.ingest_payments(spark, folder, str(tmp_path))
    assert_matches(out, ingest.INGEST_PAYMENTS_SQL, folder)
    bad = spark.read.parquet(str(tmp_path / "payments_quarantine"))
    assert bad.where("reason IS NULL").count() == 0
    common = out.join(bad.drop("reason"), out.columns, "left_semi").count()
    assert common == 0
    first = sorted(map(tuple, out.collect()), key=repr)
    again = ingest.ingest_payments(spark, folder, str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=repr) == first


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_reports(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    assert_matches(ingest.ingest_reports(spark, folder, str(tmp_path)), ingest.INGEST_REPORTS_SQL, folder)
