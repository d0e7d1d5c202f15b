"""JSON readers and writers with declared schemas.

JSON Lines is the splittable default for writing. A JSON array file must be
parsed whole (``multiLine``), so it is one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def scan_json_array(spark: SparkSession, path, schema: StructType) -> DataFrame:
    """Records from files that each hold one JSON array of objects.

    Missing fields are null; an empty array gives no rows. A missing path raises, and so does
    a file that isn't whole JSON, since its records can't be told apart.
    """
    damaged = "_damaged"
    df = (
        spark.read.schema(StructType([*schema.fields, StructField(damaged, StringType())]))
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", damaged)
        .json(path)
    )
    nothing_read = F.coalesce(*[F.col(c).cast("string") for c in schema.fieldNames()]).isNull()
    message = F.concat(F.lit("damaged JSON array: "), F.input_file_name())
    whole = F.when(F.col(damaged).isNotNull() & nothing_read, F.raise_error(message)).otherwise(True)
    return df.where(whole).select(*schema.fieldNames())


def scan_json_lines(spark: SparkSession, path, schema: StructType) -> DataFrame:
    """Records stored one JSON object per line; blank lines are skipped.

    Decimal fields are parsed exactly into their declared precision and scale.
    """
    df = (
        spark.read.schema(schema)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("prefersDecimal", True)
        .json(path)
    )
    return df.select(*schema.fieldNames())


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines with every field present (nulls written) and ISO times without zone."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .json(path)
    )
