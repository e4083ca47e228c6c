import math

import pytest
from txnrisk.operators.drift import base_edges, feature_drift

SCHEMA = ("period string, accountNumber string, mcc string, merchantCountry string, merchantZip string, posEntryMode string, "
          "transactionAmount double, availableCash bigint")


def test_hand_sized_months(spark):
    row = lambda period, account, amount: (period, account, "05", None, "0", "NA", amount, None)
    rows = [row("2020-01", "A", float(i)) for i in range(1, 21)] + [row("2020-02", "A", 1.0), row("2020-02", "B", None), row(None, "C", 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert base_edges(df.where("period = '2020-01'")) == {"transactionAmount": [float(x) for x in range(2, 20, 2)], "availableCash": []}
    out = {(r.period, r.feature): r for r in feature_drift(df).collect()}
    assert len(out) == 14 and all(r.psi == 0 for (p, _), r in out.items() if p == "2020-01")
    account = out["2020-02", "accountNumber"]
    part = lambda p, b: (p - b) * math.log(p / b)
    assert account.rows == 2 and account.unseen_share == 0.5
    assert math.isclose(account.psi, part(0.5, 1) + part(0.5, 0.0001))
    amount = out["2020-02", "transactionAmount"]  # one value in the first bin, one missing, nine bins empty
    assert amount.unseen_share is None and math.isclose(amount.psi, part(0.5, 0.1) + part(0.5, 0.0001) + 9 * part(0.0001, 0.1))
    assert feature_drift(df.where("false")).count() == 0
