"""Declared schemas and the fixed vocabularies of the warehouse.

Raw exports are always read with these schemas, never inferred.  Every field
is nullable and no key is enforced: ids repeat, rows repeat.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 9)

RAW_CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("company_name", StringType()),
    StructField("country", StringType()),
    StructField("signup_date", DateType()),
])

RAW_SUBSCRIPTIONS = StructType([
    StructField("sub_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("plan_type", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("amount", MONEY),
])

RAW_TRANSACTIONS = StructType([
    StructField("tx_id", LongType()),
    StructField("sub_id", LongType()),
    StructField("tx_date", DateType()),
    StructField("status", StringType()),
])

TRANSACTION_UPDATES = StructType([
    StructField("tx_id", LongType()),
    StructField("sub_id", LongType()),
    StructField("tx_date", DateType()),
    StructField("status", StringType()),
    StructField("exported_at", TimestampType()),
])

PAYMENT_RECEIPTS = StructType([
    StructField("tx_id", LongType()),
    StructField("received_on", DateType()),
    StructField("amount", MONEY),
])

ALERTS = StructType([
    StructField("alert_id", LongType()),
    StructField("check_name", StringType()),
    StructField("source_table", StringType()),
    StructField("record_id", LongType()),
    StructField("description", StringType()),
])

DIM_PLANS = StructType([
    StructField("plan_type", StringType()),
    StructField("billing_cycle", StringType()),
    StructField("monthly_value", MONEY),
])

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_transactions": RAW_TRANSACTIONS,
}

# Plans that staging accepts, compared exactly (case and white space matter).
VALID_PLANS = ("Monthly", "Annual")

# Payment statuses that staging accepts, compared exactly.
VALID_STATUSES = ("Success", "Failed", "Refunded")

# Plan lookup rows: plan type, billing cycle, normalised monthly value.
PLAN_ROWS = (
    ("Monthly", "Every month", "100.00"),
    ("Annual", "Every year", "100.00"),
)

# Data-quality check names, in the order their alerts are numbered.
CHECK_EARLY_PAYMENT = "transaction_before_subscription_start"
CHECK_END_BEFORE_START = "end_before_start"
CHECK_DUPLICATE = "duplicate_transaction"
CHECK_ORDER = (CHECK_EARLY_PAYMENT, CHECK_END_BEFORE_START, CHECK_DUPLICATE)
