"""The declared schema of every input table. Types are never inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_FLAG = BooleanType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Flow row schema used by databases and exports. `flows` counts one customer's connections that
# started in the 15-minute bucket `bucket_ts` and had the same outcome.
FLOW_ROW = StructType(
    _fields(
        bucket_ts=_TIME,
        customer_id=_LONG,
        flows=_LONG,
        error=_FLAG,
        drop_reason=_TEXT,
        modules=_TEXT,
        region_code=_TEXT,
    )
)

TABLE_SCHEMAS = {
    "flow_agg": StructType(FLOW_ROW.fields + _fields(loaded_ts=_TIME)),
    "customers": StructType(_fields(config_id=_LONG, account=_TEXT)),
    "drop_reasons": StructType(_fields(drop_reason=_TEXT, category=_TEXT)),
    "regions": StructType(_fields(region_id=_LONG, region_name=_TEXT, geo=_TEXT)),
    "metric_rules": StructType(
        _fields(
            rule_id=_LONG,
            rule_set=_TEXT,
            metric=_TEXT,
            category_text=_TEXT,
            reason_equals=_TEXT,
            modules_text=_TEXT,
        )
    ),
    "report_requests": StructType(
        _fields(
            request_id=_LONG,
            start_epoch=_TEXT,
            end_epoch=_TEXT,
            ticket=_TEXT,
            time_zone=_TEXT,
        )
    ),
    "breakdown_requests": StructType(
        _fields(
            request_id=_LONG, start_epoch=_LONG, end_epoch=_LONG, customer_ids=_TEXT
        )
    ),
    "flow_exports": StructType(_fields(line_id=_LONG, file_name=_TEXT, line=_TEXT)),
    "flow_records": StructType(
        _fields(
            conn_id=_LONG,
            client_ts=_TIME,
            customer_id=_LONG,
            error=_FLAG,
            drop_reason=_TEXT,
            modules=_TEXT,
            region_code=_TEXT,
            received_ts=_TIME,
        )
    ),
    "comment_drafts": StructType(
        _fields(draft_id=_LONG, ticket=_TEXT, saved_ts=_TIME, content=_TEXT)
    ),
    "post_attempts": StructType(
        _fields(
            attempt_id=_LONG,
            draft_id=_LONG,
            attempted_ts=_TIME,
            http_status=IntegerType(),
        )
    ),
}
