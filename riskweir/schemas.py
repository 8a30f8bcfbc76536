"""Record schemas and the allowed values of their categorical columns."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The accepted transaction types and currencies.
TRANSACTION_TYPES = ("TRANSFER", "PAYMENT", "WITHDRAWAL", "DEPOSIT")
CURRENCIES = ("USD", "EUR", "COP", "GBP", "MXN", "BRL")
DEFAULT_CURRENCY = "USD"

# Statuses and probability columns for the three classes, indexed by label.
STATUSES = ("APPROVED", "FLAGGED", "BLOCKED")
PROBABILITIES = ("p_approved", "p_flagged", "p_blocked")
LABELS = (0, 1, 2)

TEXT = StringType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
BYTES = BinaryType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FIELD_TYPES = {
    "user_id": TEXT,
    "amount": DOUBLE,
    "transaction_type": TEXT,
    "currency": TEXT,
    "destination_id": TEXT,
    "ip_address": TEXT,
    "created_at": TIME,
}
FIELDS = tuple(FIELD_TYPES)

DECISION_TYPES = {
    "recent_tx_count": LONG,
    "rules_score": INT,
    "ml_score": DOUBLE,
    "final_score": DOUBLE,
    "risk_level": TEXT,
    "status": TEXT,
    "blocked": FLAG,
    "alert": FLAG,
    "risk_reasons": TEXT,
}
DECISION_COLUMNS = tuple(DECISION_TYPES)

TRANSACTION = layout(tx_id=LONG, **FIELD_TYPES, received_at=TIME)
REQUEST = layout(request_id=LONG, **dict.fromkeys(FIELDS, TEXT), received_at=TIME)
MESSAGE = layout(message_id=LONG, value=BYTES, published_at=TIME)
LABELLED = layout(**FIELD_TYPES, label=DOUBLE)
FEEDBACK = layout(**FIELD_TYPES, label=DOUBLE, hour=INT)
UPLOAD = layout(
    upload_id=LONG,
    original_filename=TEXT,
    content_type=TEXT,
    file_bytes=BYTES,
    uploaded_at=TIME,
)
FOREST_NODE = layout(
    model_version=TEXT,
    tree_no=INT,
    node_no=INT,
    feature=TEXT,
    threshold=DOUBLE,
    left_types=ArrayType(TEXT),
    left_no=INT,
    right_no=INT,
    class_counts=ArrayType(DOUBLE),
)
USER_WINDOW = layout(
    user_id=TEXT,
    window_start=TIME,
    window_end=TIME,
    tx_count=LONG,
    map_score_sum=LONG,
    ml_score_avg=DOUBLE,
    score_frequency=INT,
    rules_score=LONG,
    total_score=DOUBLE,
    risk_level=TEXT,
)
