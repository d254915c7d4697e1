"""Declared schemas and feature lists of the two application feeds."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "application_id"
LABEL = "label"

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("dependents", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("education", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("residence_type", T.StringType()),
        T.StructField("months_in_residence", T.IntegerType()),
        T.StructField("months_in_company", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BUREAU_SCHEMA = T.StructType(
    [T.StructField("application_id", T.LongType())]
    + [
        T.StructField(name, T.IntegerType())
        for name in (
            "dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m",
            "utilization", "trades_6m", "trades_12m", "pl_trades_6m", "pl_trades_12m",
            "inquiries_6m", "inquiries_12m", "home_loan",
        )
    ]
    + [
        T.StructField("balance", T.LongType()),
        T.StructField("total_trades", T.IntegerType()),
        T.StructField("auto_loan", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

FEATURE_BREAKS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("breaks", T.ArrayType(T.DoubleType())),
    ]
)

# The ten application-form features and the seventeen bureau features, in
# table order; together they are the 27 model features.
DEMOGRAPHIC_FEATURES = [
    "age", "gender", "marital_status", "dependents", "income", "education",
    "profession", "residence_type", "months_in_residence", "months_in_company",
]
BUREAU_FEATURES = [
    "dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m",
    "utilization", "trades_6m", "trades_12m", "pl_trades_6m", "pl_trades_12m",
    "inquiries_6m", "inquiries_12m", "home_loan", "balance", "total_trades", "auto_loan",
]
FEATURES = DEMOGRAPHIC_FEATURES + BUREAU_FEATURES
TEXT_FEATURES = ["gender", "marital_status", "education", "profession", "residence_type"]
NUMERIC_FEATURES = [f for f in FEATURES if f not in TEXT_FEATURES]

WOE_COLUMNS = [f"{f}_woe" for f in FEATURES]

# Repairs of the modelling base: floors, and markers that fill nulls.
FLOORS = {"age": 18, "income": 0.0}
TEXT_FILLS = {
    "gender": "M",
    "marital_status": "Married",
    "education": "Not Captured",
    "profession": "SAL",
    "residence_type": "Rented",
}
BUREAU_FILLS = {"utilization": 199, "home_loan": 99, "balance": 0}
MEDIAN_FILLS = {"demographics": "dependents", "bureau": "trades_6m"}

# Feature sets of the standard models: the four-feature logistic scorecard and the demographic-only model.
LOGISTIC_FEATURES = ["dpd30_12m_woe", "utilization_woe", "inquiries_12m_woe", "balance_woe"]
DEMOGRAPHIC_WOE = [f"{f}_woe" for f in DEMOGRAPHIC_FEATURES]
