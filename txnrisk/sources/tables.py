"""Typed scans of the three input tables.

Columns are bound by name, never by position, and cast to the declared types,
so a file with reordered or extra columns reads the same. Parquet scans keep
Spark's column pruning and filter pushdown because the projection is a plain
``select`` of casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAYMENTS_SCHEMA = StructType([
    StructField("eventId", StringType()),
    StructField("transactionTime", TimestampType()),
    StructField("accountNumber", StringType()),
    StructField("merchantId", StringType()),
    StructField("mcc", StringType()),
    StructField("merchantCountry", StringType()),
    StructField("merchantZip", StringType()),
    StructField("posEntryMode", StringType()),
    StructField("transactionAmount", DoubleType()),
    StructField("availableCash", LongType()),
])

REPORTS_SCHEMA = StructType([
    StructField("eventId", StringType()),
    StructField("reportedTime", TimestampType()),
])

SCORE_FEED_SCHEMA = StructType([
    StructField("scoreId", LongType()),
    StructField("eventId", StringType()),
    StructField("modelName", StringType()),
    StructField("scoredAt", TimestampType()),
    StructField("score", DoubleType()),
])

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

ROW_KEY = "row_key"


def table_path(source_dir: str, name: str) -> str:
    """Path of a table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """A scanned table with a hash of each row's place in its files.

    It tells identical rows apart and is the same whenever the scan is repeated.
    Text files don't count their rows; there it tells only their splits apart.
    """
    place = "row_index" if "row_index" in df.select("_metadata").schema[0].dataType.names else "file_block_start"
    return df.withColumn(name, F.xxhash64("_metadata.file_path", f"_metadata.{place}"))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return bind_by_name(spark.read.parquet(path), schema)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment export as stored, one row per exported row."""
    return _read(spark, path, PAYMENTS_SCHEMA)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Fraud reports as stored."""
    return _read(spark, path, REPORTS_SCHEMA)


def read_score_feed(spark: SparkSession, path: str) -> DataFrame:
    """Model scores in the order the models wrote them."""
    return _read(spark, path, SCORE_FEED_SCHEMA)


CSV_CODE_COLUMNS = ("mcc", "merchantCountry", "posEntryMode")


INTEGER_AS_DECIMAL = "decimal(38,18)"  # holds every bigint, and shows a fraction
DECIMAL_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _parsed(text: Column, field: StructField) -> Column:
    """The typed value of a CSV field; text that is no such value fails the job."""
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, LongType):
        exact = text.try_cast(INTEGER_AS_DECIMAL)
        value = F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    elif isinstance(field.dataType, DoubleType):
        value = F.when(text.rlike(DECIMAL_NUMBER) | text.isin(*NOT_FINITE), text.try_cast("double"))
    else:
        value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text))
    return F.when(text.isNotNull() & value.isNull(), wrong.cast(field.dataType)).otherwise(value)


def _read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV export typed by ``schema``, its columns found by their header names.

    Fields may be quoted and then hold commas, line breaks, backslashes and doubled
    quotes; text comes back as it was written. 'NA' and empty fields are null. Integer
    codes are read as numbers would be, so '05' and '5' are one code. A field that may hold
    line breaks can't be cut apart, so each file is read by one task: export large
    tables as many files. All files of a folder need the same header and line ends.
    """
    from txnrisk.functions import missing_to_null, normalise_code
    options = dict(header=True, inferSchema=False, multiLine=True, quote='"', escape='"', enforceSchema=False,
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    windows = spark.read.csv(path, lineSep="\n", **options).columns[-1:]  # reads the header alone
    raw = spark.read.csv(path, lineSep="\r\n" if windows and windows[0].endswith("\r") else "\n", **options)
    read = lambda f: normalise_code(F.col(f.name)) if f.name in CSV_CODE_COLUMNS else missing_to_null(F.col(f.name))
    return raw.select([_parsed(read(f), f).alias(f.name) for f in schema.fields])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV payment export with a header row, typed like ``read_payments``."""
    return _read_csv_by_header(spark, path, PAYMENTS_SCHEMA)


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV fraud report export with a header row."""
    return _read_csv_by_header(spark, path, REPORTS_SCHEMA)
