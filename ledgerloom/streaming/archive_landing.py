"""Land bank archives as they arrive in a watched folder.

``binaryFile`` streaming lists new ``*.zip`` files; each micro-batch joins them
to the download catalog (archive_id, member name, export day, by file name),
extracts the named CSV member on the executors and appends the typed lines to
bronze. Exactly-once comes from Spark's offset log plus an idempotent sink:
micro-batch ``N`` always overwrites ``.../batch=N``, so a batch replayed after
a crash or restart replaces its own output instead of adding to it.
Archives lacking the member are written to a side table the same way. An archive
that arrives before its catalog row waits: each batch hands such archives on to the
next, under its own id as well, until the catalog knows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.session import hadoop_path
from ledgerloom.sources.delimited import type_bank_fields
from ledgerloom.sources.zip_csv import archive_member_status, scan_zip_csv

LANDED_COLUMNS = ["archive_id", "line_no", "snapshot_date"]
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


def _arrived(batch: DataFrame, batch_id: int, waiting_dir: str) -> DataFrame:
    """The archives of this batch and those that the batch before it left waiting."""
    files = batch.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"), "content")
    before = f"{waiting_dir}/batch={batch_id - 1}"
    fs, path = hadoop_path(batch.sparkSession, before)
    return files.unionByName(batch.sparkSession.read.parquet(before)) if fs.exists(path) else files


def land_batch(
    batch: DataFrame, batch_id: int, catalog: DataFrame, landed_dir: str, missing_dir: str, waiting_dir: str
) -> None:
    known = catalog.select("archive_id", "archive_name", "member_name", "snapshot_date")
    arrived = _arrived(batch, batch_id, waiting_dir).join(known, "archive_name", "left").cache()
    try:
        waiting = arrived.where("archive_id IS NULL").select("archive_name", "content")
        waiting.write.mode("overwrite").parquet(f"{waiting_dir}/batch={batch_id}")
        archives = arrived.where("archive_id IS NOT NULL")
        lines = scan_zip_csv(archives, carry=["snapshot_date"])
        typed = type_bank_fields(lines, keep=["archive_id", "line_no", "snapshot_date"])
        typed.write.mode("overwrite").parquet(f"{landed_dir}/batch={batch_id}")
        missing = archive_member_status(archives).where(~F.col("has_member")).drop("has_member")
        missing.write.mode("overwrite").parquet(f"{missing_dir}/batch={batch_id}")
    finally:
        arrived.unpersist()


def start_archive_landing(
    spark: SparkSession,
    watch_dir: str,
    catalog: DataFrame,
    landed_dir: str,
    missing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (or resume, from ``checkpoint_dir``) the landing query and return it.

    Archives without a catalog row wait in a folder beside ``landed_dir``.
    """
    waiting_dir = f"{landed_dir.rstrip('/')}-waiting"
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(watch_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: land_batch(df, bid, catalog, landed_dir, missing_dir, waiting_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All landed lines: archive_id, line_no, snapshot_date and the typed bank columns."""
    from ledgerloom.schemas import BANK_COLUMNS

    df = spark.read.parquet(landed_dir)
    return df.select(*LANDED_COLUMNS, *BANK_COLUMNS)
