"""Explicit schemas for the source, silver, gold and control tables. Types are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for base in bases for field in base] + extra_fields)


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return schema(**dict.fromkeys(names, TEXT))


MONEY_COLUMNS = (
    "ingredient_cost",
    "dispensing_fee",
    "copay_amount",
    "plan_paid_amount",
    "total_paid_amount",
)

_FILL_KEYS = text_schema(
    "fill_id", "patient_id", "prescriber_id", "pharmacy_id", "plan_id", "ndc"
)

# The fields of a claim file, in file order.
RAW_FILLS = text_schema(
    *_FILL_KEYS.names,
    "drug_name",
    "fill_date",
    "days_supply",
    "quantity_dispensed",
    "refill_number",
    "is_refill",
    "channel",
    "reject_code",
    *MONEY_COLUMNS,
    "_source_system",
    "_ingested_at",
)

CLEAN_FILLS = schema(
    _FILL_KEYS,
    drug_name=TEXT,
    fill_date_parsed=TIMESTAMP,
    days_supply=INT,
    quantity_dispensed=INT,
    refill_number=INT,
    is_refill=BOOLEAN,
    channel=TEXT,
    reject_code=TEXT,
    **dict.fromkeys(MONEY_COLUMNS, MONEY),
    _source_system=TEXT,
    _ingested_at=TIMESTAMP,
)

QUARANTINED_FILLS = schema(CLEAN_FILLS, quarantine_reason=TEXT)

DRUG_ATTRIBUTES = schema(
    drug_class=TEXT,
    is_opioid=BOOLEAN,
    is_controlled_substance=BOOLEAN,
    is_generic=BOOLEAN,
)

FACT_FILLS = schema(CLEAN_FILLS, DRUG_ATTRIBUTES, date_key=INT)

DATES = schema(date=DATE, date_key=INT, year=INT, month=INT, day_of_week=INT)

PATIENTS = schema(
    patient_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    state=TEXT,
    plan_id=TEXT,
)

PATIENT_SNAPSHOTS = schema(PATIENTS, snapshot_at=TIMESTAMP)

VERSION_COLUMNS = schema(
    _row_hash=TEXT,
    effective_start_date=TIMESTAMP,
    effective_end_date=TIMESTAMP,
    is_current=BOOLEAN,
)

PATIENT_HISTORY = schema(PATIENTS, VERSION_COLUMNS)

PRESCRIBERS = text_schema(
    "prescriber_id", "npi", "first_name", "last_name", "specialty", "state"
)

PHARMACIES = text_schema(
    "pharmacy_id", "pharmacy_name", "npi", "channel", "state", "city"
)

HEALTH_PLANS = schema(
    text_schema("plan_id", "plan_name", "payer", "plan_type"), formulary_tier_count=INT
)

DRUGS = schema(
    text_schema("ndc", "drug_name", "generic_name", "drug_class", "strength", "form"),
    is_opioid=BOOLEAN,
    is_controlled_substance=BOOLEAN,
    dea_schedule=TEXT,
    is_generic=BOOLEAN,
    awp_unit_price=MONEY,
)

LABEL_PAGES = schema(
    pull_id=LONG, pulled_at=TIMESTAMP, page_skip=INT, http_status=INT, body=TEXT
)

LABELS = schema(
    text_schema(
        "ndc", "brand_name", "generic_name", "manufacturer_name", "route", "warnings"
    ),
    _raw_json=TEXT,
    _ingested_at=TIMESTAMP,
)

LANDED_LABELS = schema(schema(pull_id=LONG, page_skip=INT, page_index=INT), LABELS)

ENVELOPE = schema(message_id=LONG, enqueued_at=TIMESTAMP)

MESSAGES = schema(ENVELOPE, body=TEXT)

EVENTS = schema(
    text_schema("event_id", "event_type", "fill_id", "pharmacy_id", "status"),
    event_timestamp=TIMESTAMP,
)

FILL_DROPS = schema(drop_name=TEXT, modified_at=TIMESTAMP, arrived_at=TIMESTAMP)

FILE_ORIGIN = schema(drop_name=TEXT, modified_at=TIMESTAMP, source_file=TEXT)

# The fields of the control table, in file order.
LOAD_CONFIG = text_schema(
    "entity_name",
    "source_type",
    "source_path_or_table",
    "connection_name",
    "file_format",
    "sink_lakehouse",
    "sink_table",
    "load_type",
    "watermark_column",
    "primary_key",
    "is_active",
    "notebook_path",
)

WATERMARKS = schema(entity_name=TEXT, last_watermark_utc=TIMESTAMP)

RUN_LOG = schema(
    text_schema("run_id", "job_name", "entity_name", "status"),
    rows_processed=LONG,
    error_message=TEXT,
    run_timestamp=TIMESTAMP,
)

SOURCE_TABLES = {
    "fills_raw": schema(RAW_FILLS, drop_name=TEXT),
    "fill_drops": FILL_DROPS,
    "patient_snapshots": PATIENT_SNAPSHOTS,
    "prescribers": PRESCRIBERS,
    "pharmacies": PHARMACIES,
    "health_plans": HEALTH_PLANS,
    "drugs": DRUGS,
    "label_pages": LABEL_PAGES,
    "pos_messages": MESSAGES,
    "load_config": LOAD_CONFIG,
    "load_watermarks": WATERMARKS,
    "run_log": RUN_LOG,
}
