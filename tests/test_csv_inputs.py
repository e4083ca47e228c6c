import csv

import pytest
from pyspark.sql import functions as F

from txnrisk.plans import profiling, splits
from txnrisk.plans.inputs import Inputs
from txnrisk.sources import read_transactions_csv


def test_jobs_read_csv_exports(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables = Inputs(spark, folder)
    for name in ("payments", "reports"):
        getattr(tables, name).write.csv(str(tmp_path / f"{name}.csv"), header=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    assert profiling.account_summary(spark, str(tmp_path)).collect() == profiling.account_summary(spark, folder).collect()
    columns = ["pos", "eventId", "transactionTime", "fraudCase"]
    positions = lambda source: sorted(map(tuple, splits.time_position(spark, source).select(*columns).collect()))
    assert positions(str(tmp_path)) == positions(folder)


HEADER = ["eventId", "transactionTime", "accountNumber", "merchantId", "mcc", "merchantCountry", "merchantZip", "posEntryMode",
          "transactionAmount", "availableCash"]


def export(path, rows, header=HEADER, **style):
    """A CSV export as a spreadsheet or pandas writes it."""
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, **style)
        writer.writerow(header)
        writer.writerows([[row[HEADER.index(c)] for c in header] for row in rows])
    return str(path)


def payment(**values):
    """A made-up payment."""
    row = dict(zip(HEADER, ["e1", "2017-01-01T00:00:00.000001Z", "a", "m", "05", "0", "Z", " 081 ", "1.5", "7"])) | values
    return [row[c] for c in HEADER]


def test_any_text_comes_back_unchanged(spark, tmp_path):
    texts = ['say "hi", ok', "ends in \\", 'a\\"b', "two\nlines", "old\r\nlines", "\r", " spaces ", "é 日本 😀", ",", '"', "'", "#x", "\\N", "null", "x" * 50_000]
    rows = [payment(eventId=str(k), merchantId=t) for k, t in enumerate(texts)]
    for k, (header, style) in enumerate([(HEADER, {}), (HEADER[::-1], {"lineterminator": "\n"}), (HEADER, {"quoting": csv.QUOTE_ALL})]):
        found = read_transactions_csv(spark, export(tmp_path / f"{k}.csv", rows, header, **style)).orderBy(F.col("eventId").cast("int")).collect()
        assert [r.merchantId for r in found] == texts
        assert {(r.mcc, r.merchantCountry, r.posEntryMode, r.transactionAmount, r.availableCash) for r in found} == {("5", "0", "81", 1.5, 7)}


def test_numbers_are_exact(spark, tmp_path):
    cash = {"9007199254740993": 9007199254740993, "-9223372036854775808": -(1 << 63), "500.0": 500, "": None, "NA": None}
    rows = [payment(eventId=text, availableCash=text) for text in cash]
    assert [r.availableCash for r in read_transactions_csv(spark, export(tmp_path / "a.csv", rows)).collect()] == list(cash.values())


@pytest.mark.parametrize("column, text", [("availableCash", "12x"), ("availableCash", "1.5"), ("availableCash", "9223372036854775808"),
                                          ("transactionAmount", "1,5"), ("transactionAmount", "12d"), ("transactionTime", "yesterday")])
def test_malformed_values_fail(spark, tmp_path, column, text):
    path = export(tmp_path / "a.csv", [payment(), payment(**{column: text})])
    with pytest.raises(Exception, match=column):
        read_transactions_csv(spark, path).collect()
