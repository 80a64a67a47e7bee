"""Default-risk model: the chance that a closed loan ends charged off, from what is known at issue.

A Spark ML pipeline (distributed training and scoring): numeric features with
NaN and nulls imputed, categorical features one-hot encoded, and a regularised
logistic regression. Training uses loans whose id is not a multiple of five; the
rest are scored, so the reported quality is on held-out loans.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import percent_fraction, strip_spaces
from starmart.plans.listings import latest_versions
from starmart.sources.tables import read_table

#: Columns the model must never see: the outcome and what is only known after issue.
EXCLUDED = {"loan_status", "next_pymnt_d", "last_pymnt_d", "settlement_status", "funded_amnt_inv", "id"}
CATEGORICAL = ["grade", "sub_grade", "home_ownership", "verification_status", "purpose", "application_type", "addr_state", "emp_length"]


def default_label() -> F.Column:
    """1 for charged off or default, 0 for fully paid, null for loans still open."""
    status = F.lower(strip_spaces("loan_status"))
    return (
        F.when(status.endswith("charged off") | (status == "default"), 1)
        .when(status.endswith("fully paid"), 0)
        .cast("int")
    )


def _number(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def features(latest: DataFrame) -> tuple[DataFrame, list[str]]:
    numeric = {
        "loan_amnt": _number("loan_amnt"),
        "funded_amnt": _number("funded_amnt"),
        "installment": _number("installment"),
        "annual_inc": _number("annual_inc"),
        "dti": _number("dti"),
        "delinq_2yrs": _number("delinq_2yrs"),
        "int_rate_value": percent_fraction("int_rate"),
        "revol_util_value": percent_fraction("revol_util"),
        "term_months": F.regexp_extract(F.col("term"), r"([0-9]+)", 1).try_cast("double"),
        "payment_to_income": F.try_divide(_number("installment") * 12, _number("annual_inc")),
        "loan_to_income": F.try_divide(_number("loan_amnt"), _number("annual_inc")),
        "has_delinquency_history": _number("mths_since_last_delinq").isNotNull().cast("double"),
        "has_public_record": _number("mths_since_last_record").isNotNull().cast("double"),
    }
    cats = {c: F.coalesce(F.upper(strip_spaces(c)), F.lit("<none>")) for c in CATEGORICAL}
    out = latest.select(
        "id", default_label().alias("label"), *[v.cast("double").alias(k) for k, v in numeric.items()], *[v.alias(k) for k, v in cats.items()]
    )
    return out, list(numeric)


def risk_pipeline(numeric: list[str]) -> Pipeline:
    imputed = [f"{c}_imp" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL],
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw", handleInvalid="keep"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on closed loans with id % 5 != 0 and score the held-out closed loans."""
    used = ["id", *loans.FILE_ORDER, "loan_status", "loan_amnt", "funded_amnt", "installment", "annual_inc", "dti",
            "delinq_2yrs", "int_rate", "revol_util", "term", "mths_since_last_delinq", "mths_since_last_record",
            *CATEGORICAL]
    latest = latest_versions(read_table(spark, source_dir, loans.LISTINGS).select(*used))
    data, numeric = features(latest)
    closed = data.where(F.col("label").isNotNull()).cache()
    train = closed.where(F.pmod(F.col("id"), F.lit(5)) != 0)
    test = closed.where(F.pmod(F.col("id"), F.lit(5)) == 0)
    model = risk_pipeline(numeric).fit(train)
    scored = model.transform(test)
    return scored.select(
        "id", F.col("label").cast("int"), vector_to_array("probability")[1].cast("double").alias("default_probability")
    )
