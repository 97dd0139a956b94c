"""Schemas for all input tables. All double columns hold masked monetary amounts."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

USERS = "t_user"
LOANS = "t_loan"
CLICKS = "t_click"
ORDERS = "t_order"
LOAN_SUMS = "t_loan_sum"
DELIVERIES = "t_csv_file"

# Source tables for features. Each is also a feed for CSV deliveries.
FEEDS = (USERS, LOANS, CLICKS, ORDERS, LOAN_SUMS)

# The event time column of each event table.
EVENT_TIME_COLUMNS = {LOANS: "loan_time", CLICKS: "click_time", ORDERS: "buy_time"}

# Optional partition columns for event tables: the event date or the first day of its month.
TIME_PARTITION_COLUMNS = ("event_date", "event_month")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    USERS: _build_schema(
        uid=LongType(),
        age=IntegerType(),
        sex=IntegerType(),
        active_date=DateType(),
        credit_limit=DoubleType(),
    ),
    LOANS: _build_schema(
        uid=LongType(),
        loan_time=TimestampNTZType(),
        loan_amount=DoubleType(),
        plannum=IntegerType(),
    ),
    CLICKS: _build_schema(
        uid=LongType(),
        click_time=TimestampNTZType(),
        pid=IntegerType(),
        param=IntegerType(),
    ),
    ORDERS: _build_schema(
        uid=LongType(),
        buy_time=DateType(),
        price=DoubleType(),
        qty=IntegerType(),
        cate_id=IntegerType(),
        discount=DoubleType(),
    ),
    LOAN_SUMS: _build_schema(
        uid=LongType(),
        loan_month=IntegerType(),
        loan_sum=DoubleType(),
    ),
    DELIVERIES: _build_schema(
        file_id=LongType(),
        feed=StringType(),
        delivered_at=TimestampNTZType(),
        csv_text=StringType(),
    ),
}

# Alternative header names in full-table CSV exports, mapped to their canonical column names.
EXPORT_ALIASES = {"limit": "credit_limit", "month": "loan_month"}
