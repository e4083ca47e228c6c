import pytest

from tests.oracle import assert_matches
from txnrisk.plans import exploration as ex

CASES = [
    (ex.fraud_amount_by_account, ex.FRAUD_AMOUNT_BY_ACCOUNT_SQL),
    (ex.fraud_count_by_account, ex.FRAUD_COUNT_BY_ACCOUNT_SQL),
    (ex.fraud_accounts, ex.FRAUD_ACCOUNTS_SQL),
    (ex.loss_histogram, ex.LOSS_HISTOGRAM_SQL),
    (ex.fraud_count_histogram, ex.FRAUD_COUNT_HISTOGRAM_SQL),
    (ex.fraud_time_histogram, ex.FRAUD_TIME_HISTOGRAM_SQL),
    (ex.account_timeline, ex.ACCOUNT_TIMELINE_SQL),
    (ex.fraud_by_entry_mode, ex.FRAUD_BY_ENTRY_MODE_SQL),
    (ex.top_fraud_mcc, ex.TOP_FRAUD_MCC_SQL),
    (ex.top_fraud_country, ex.TOP_FRAUD_COUNTRY_SQL),
    (ex.top_fraud_zip, ex.TOP_FRAUD_ZIP_SQL),
    (ex.top_fraud_accounts, ex.TOP_FRAUD_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), sql, folder)
