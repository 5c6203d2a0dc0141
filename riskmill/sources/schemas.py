"""Explicit schemas for all inputs, so reads never need a schema inference scan."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_WHOLE = LongType()
_MONEY = DoubleType()
_TEXT = StringType()


def _record(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# A payment as exported by the service. The inconsistent Org/Orig spelling comes from the source.
RAW_TRANSACTIONS = _record(
    step=_WHOLE,
    type=_TEXT,
    amount=_MONEY,
    nameOrig=_TEXT,
    oldbalanceOrg=_MONEY,
    newbalanceOrig=_MONEY,
    nameDest=_TEXT,
    oldbalanceDest=_MONEY,
    newbalanceDest=_MONEY,
    isFraud=_WHOLE,
    isFlaggedFraud=_WHOLE,
)

TRANSACTION_FEED = StructType(
    _record(message_id=_WHOLE, arrival_hour=_WHOLE).fields + RAW_TRANSACTIONS.fields
)

LANDING_LINES = _record(
    line_id=_WHOLE, file_name=_TEXT, line_no=_WHOLE, line_text=_TEXT
)

LABEL_REVIEWS = _record(
    review_id=_WHOLE,
    message_id=_WHOLE,
    review_hour=_WHOLE,
    verdict=_WHOLE,
    analyst_note=_TEXT,
)

_HIT = _record(
    hitNumber=_WHOLE, type=_TEXT, page=_record(pagePath=_TEXT, pageTitle=_TEXT)
)

WEB_SESSIONS = _record(
    session_id=_WHOLE, shard_day=_TEXT, visitor_id=_WHOLE, hits=ArrayType(_HIT)
)

# A daily export. The date is encoded in the shard name rather than stored as a column.
SESSION_SHARD = StructType(
    [field for field in WEB_SESSIONS if field.name != "shard_day"]
)
