"""Churn probability per customer, trained with Spark ML on earlier snapshots.

Training uses every labelled line dated before the scored day; the model only
sees customer attributes (never ids, names or line numbers). Missing numbers
are imputed with training medians plus a missing flag, text categories are
normalised (case, surrounding space) and one-hot encoded with an "unseen"
slot, and age and product count get one-hot bands so a linear model can follow
their non-linear effect. Logistic regression is fitted distributedly
(L-BFGS over tree aggregation), so training cost grows with the data, not
with the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.shapes import day_value
from ledgerloom.plans.bank import load

NUMERIC = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary"]
CATEGORICAL = ["Geography", "Gender"]
# Age band edges in years, for the one-hot age bands.
AGE_BANDS = [-float("inf"), 30.0, 35.0, 40.0, 45.0, 50.0, 55.0, 60.0, 65.0, float("inf")]
PRODUCT_BANDS = [-float("inf"), 1.5, 2.5, 3.5, float("inf")]


def _features(df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(f"{c}_x") for c in NUMERIC]
    cols += [F.when(F.col(c).isNull(), 1.0).otherwise(0.0).alias(f"{c}_missing") for c in NUMERIC]
    cols += [F.coalesce(F.lower(F.trim(F.col(c))), F.lit("?")).alias(f"{c}_t") for c in CATEGORICAL]
    cols += [F.when(F.col("Balance") == 0, 1.0).otherwise(0.0).alias("zero_balance")]
    keep = [c for c in ("CustomerId", "Exited") if c in df.columns]
    return df.select(*keep, *cols)


def churn_pipeline() -> Pipeline:
    numeric = [f"{c}_x" for c in NUMERIC]
    imputed = [f"{c}_i" for c in NUMERIC]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        Bucketizer(splits=AGE_BANDS, inputCol="Age_i", outputCol="age_band"),
        Bucketizer(splits=PRODUCT_BANDS, inputCol="NumOfProducts_i", outputCol="product_band"),
    ]
    stages += [StringIndexer(inputCol=f"{c}_t", outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    onehot_in = [f"{c}_ix" for c in CATEGORICAL] + ["age_band", "product_band"]
    onehot_out = [f"{c}_oh" for c in onehot_in]
    stages.append(OneHotEncoder(inputCols=onehot_in, outputCols=onehot_out, handleInvalid="keep"))
    assembled = imputed + [f"{c}_missing" for c in NUMERIC] + ["zero_balance"] + onehot_out
    stages.append(VectorAssembler(inputCols=assembled, outputCol="raw_features"))
    stages.append(LogisticRegression(
        featuresCol="raw_features", labelCol="label", maxIter=100, regParam=0.001, standardization=True,
    ))
    return Pipeline(stages=stages)


def churn_prediction(df: DataFrame, day=None) -> DataFrame:
    """One row per customer of day ``day`` (default: latest) with its churn probability."""
    if day is None:
        day_col = df.select(F.max("snapshot_date")).scalar()
    else:
        day_col = day_value(day)
    train = _features(
        df.where((F.col("snapshot_date") < day_col) & F.col("Exited").isNotNull())
    ).withColumn("label", F.col("Exited").cast("double"))
    # Every pipeline stage and optimizer pass reads the training set again; keep it materialised.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = churn_pipeline().fit(train)
    finally:
        train.unpersist()
    todays = df.where(F.col("snapshot_date") == day_col)
    latest_line = todays.groupBy("CustomerId").agg(
        F.max(F.struct("RowNumber", *[F.col(c) for c in NUMERIC + CATEGORICAL])).alias("l")
    ).select("CustomerId", *[F.col(f"l.{c}").alias(c) for c in NUMERIC + CATEGORICAL])
    scored = model.transform(_features(latest_line))
    return scored.select(
        "CustomerId", vector_to_array("probability")[1].alias("churn_probability")
    )


def run_churn_prediction(spark, tables_dir):
    return churn_prediction(load(spark, tables_dir))
