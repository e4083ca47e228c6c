import pytest

from tests.oracle import assert_matches
from txnrisk.plans import profiling

CASES = [
    (profiling.account_summary, profiling.ACCOUNT_SUMMARY_SQL),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.value_shares, profiling.VALUE_SHARES_SQL),
    (profiling.unknown_zip_share, profiling.UNKNOWN_ZIP_SHARE_SQL),
    (profiling.class_balance, profiling.CLASS_BALANCE_SQL),
    (profiling.mutual_information, profiling.MUTUAL_INFORMATION_SQL),
    (profiling.amount_cash_correlation, profiling.AMOUNT_CASH_CORRELATION_SQL),
    (profiling.column_roles, profiling.COLUMN_ROLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), sql, folder)
