"""Declared schemas of the three datasets, applied on read instead of inference."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bank customer export columns, in CSV header order.
BANK_COLUMNS = [
    "RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age",
    "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
    "Exited",
]
BANK_INTEGER_COLUMNS = [
    "RowNumber", "CustomerId", "CreditScore", "Age", "Tenure", "NumOfProducts",
    "HasCrCard", "IsActiveMember", "Exited",
]
BANK_DOUBLE_COLUMNS = ["Balance", "EstimatedSalary"]
BANK_TEXT_COLUMNS = ["Surname", "Geography", "Gender"]


def _bank_type(name):
    if name in BANK_INTEGER_COLUMNS:
        return LongType()
    if name in BANK_DOUBLE_COLUMNS:
        return DoubleType()
    return StringType()


BANK_CSV_SCHEMA = StructType([StructField(c, _bank_type(c)) for c in BANK_COLUMNS])
BANK_SCHEMA = StructType(BANK_CSV_SCHEMA.fields + [StructField("snapshot_date", DateType())])

# Power readings table: column name -> declared type.
POWER_SCHEMA = StructType([
    StructField("site_id", LongType()),
    StructField("datetime", TimestampNTZType()),
    StructField("temperature", DecimalType(8, 3)),
    StructField("humidity", DecimalType(6, 2)),
    StructField("wind_speed", DecimalType(8, 3)),
    StructField("general_diffuse_flows", DecimalType(10, 3)),
    StructField("diffuse_flows", DecimalType(10, 3)),
    StructField("power_consumption_zone1", DecimalType(12, 5)),
    StructField("power_consumption_zone2", DecimalType(12, 5)),
    StructField("power_consumption_zone3", DecimalType(12, 5)),
    StructField("received_at", TimestampNTZType()),
])
POWER_COLUMNS = [f.name for f in POWER_SCHEMA.fields]
ZONES = ["power_consumption_zone1", "power_consumption_zone2", "power_consumption_zone3"]

# Repository record as scraped.
REPO_SCHEMA = StructType([
    StructField("owner", StringType()),
    StructField("name", StringType()),
    StructField("full_name", StringType()),
    StructField("url", StringType()),
    StructField("description", StringType()),
    StructField("language", StringType()),
    StructField("topics", ArrayType(StringType())),
    StructField("stars", StringType()),
    StructField("updated_at", StringType()),
    StructField("fetched_at", StringType()),
])
REPO_COLUMNS = [f.name for f in REPO_SCHEMA.fields]
REPO_TEXT_COLUMNS = [c for c in REPO_COLUMNS if c != "topics"]

# Stored listing page.
PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("html", StringType()),
    StructField("fetched_at", StringType()),
])
