"""Access to the named Parquet tables of a data folder, with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORE_STRUCT = T.StructType([
    T.StructField("core", T.StringType()),
    T.StructField("flight", T.LongType()),
    T.StructField("gridfins", T.BooleanType()),
    T.StructField("reused", T.BooleanType()),
    T.StructField("legs", T.BooleanType()),
    T.StructField("landpad", T.StringType()),
    T.StructField("landing_attempt", T.BooleanType()),
    T.StructField("landing_success", T.BooleanType()),
    T.StructField("landing_type", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "mobile_txns": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("score_id", T.LongType()),
        T.StructField("subject_kind", T.StringType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "borrowers": T.StructType([
        T.StructField("borrower_id", T.LongType()),
        T.StructField("serious_dlqin2yrs", T.IntegerType()),
        T.StructField("revolving_utilization_of_unsecured_lines", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("number_of_time_30_59_days_past_due_not_worse", T.IntegerType()),
        T.StructField("debt_ratio", T.DoubleType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("number_of_open_credit_lines_and_loans", T.IntegerType()),
        T.StructField("number_of_times_90_days_late", T.IntegerType()),
        T.StructField("number_real_estate_loans_or_lines", T.IntegerType()),
        T.StructField("number_of_time_60_89_days_past_due_not_worse", T.IntegerType()),
        T.StructField("number_of_dependents", T.IntegerType()),
    ]),
    "credit_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("borrower_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "applicant_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
    "launches": T.StructType([
        T.StructField("launch_id", T.StringType()),
        T.StructField("flight_number", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_utc", T.StringType()),
        T.StructField("rocket", T.StringType()),
        T.StructField("launchpad", T.StringType()),
        T.StructField("payloads", T.ArrayType(T.StringType())),
        T.StructField("cores", T.ArrayType(CORE_STRUCT)),
        T.StructField("success", T.BooleanType()),
        T.StructField("upcoming", T.BooleanType()),
        T.StructField("details", T.StringType()),
    ]),
    "payloads": T.StructType([
        T.StructField("payload_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("mass_kg", T.DoubleType()),
        T.StructField("orbit", T.StringType()),
        T.StructField("customers", T.ArrayType(T.StringType())),
        T.StructField("launch", T.StringType()),
    ]),
    "cores": T.StructType([
        T.StructField("core_id", T.StringType()),
        T.StructField("serial", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("reuse_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]),
    "rockets": T.StructType([
        T.StructField("rocket_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("stages", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]),
    "launchpads": T.StructType([
        T.StructField("launchpad_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]),
    "launch_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("launch_date", T.StringType()),
        T.StructField("launch_time_utc", T.StringType()),
        T.StructField("booster_version", T.StringType()),
        T.StructField("launch_site", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("payload_mass_kg", T.LongType()),
        T.StructField("orbit", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("mission_outcome", T.StringType()),
        T.StructField("landing_outcome", T.StringType()),
    ]),
    "launch_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "geo_features": T.StructType([
        T.StructField("feature_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Declaring the schema keeps the job independent of file footers and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
