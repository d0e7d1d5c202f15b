from ledgerloom.llm.tables import saved


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_shuffle_files_go_once_the_rows_are_saved(spark):
    before = shuffle_files(spark)
    counts = saved(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    assert shuffle_files(spark) <= before
    assert counts.count() == 7
