"""Declared schemas for the twelve source tables and the two result sets."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
CODE = IntegerType()
FLAG = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SOURCE_SCHEMAS = {
    "providers": build_schema(
        provider_id=ID,
        display_name=TEXT,
        active=FLAG,
        occupation=TEXT,
        account_expires_at=TIME,
        account_active=FLAG,
    ),
    "provider_ids": build_schema(
        provider_id=ID, id_code=TEXT, id_type=TEXT, active=FLAG
    ),
    "user_groups": build_schema(user_id=ID, group_id=ID, expires_at=TIME),
    "signature_groups": build_schema(group_id=ID, description=TEXT),
    "visits": build_schema(
        visit_id=ID,
        patient_id=ID,
        chart_id=ID,
        visit_number=TEXT,
        mrn=TEXT,
        patient_name=TEXT,
        visit_status=TEXT,
        discharged_at=TIME,
        closed_at=TIME,
        archive_type=CODE,
    ),
    "notes": build_schema(
        note_id=ID,
        patient_id=ID,
        chart_id=ID,
        visit_id=ID,
        template_id=ID,
        author_id=ID,
        note_name=TEXT,
        authored_at=TIME,
        service_at_utc=TIME,
        archive_type=CODE,
        is_canceled=FLAG,
        entry_type=CODE,
        to_be_signed=FLAG,
    ),
    "note_templates": build_schema(template_id=ID, category_id=ID),
    "review_categories": build_schema(
        category_id=ID, sub_category=TEXT, master_category=TEXT, active=FLAG
    ),
    "note_history": build_schema(
        note_id=ID,
        patient_id=ID,
        user_id=ID,
        history_at=TIME,
        created_at=TIME,
        archive_type=CODE,
        status_code=CODE,
        signature_status=CODE,
    ),
    "observation_items": build_schema(item_id=ID, item_name=TEXT),
    "observations": build_schema(
        observation_id=ID,
        note_id=ID,
        patient_id=ID,
        chart_id=ID,
        item_id=ID,
        observation_doc_id=ID,
        recorded_at=TIME,
        is_canceled=FLAG,
    ),
    "observation_values": build_schema(
        observation_doc_id=ID, patient_id=ID, item_value=TEXT, active=FLAG
    ),
}

# Unique key column by table. Every job assumes uniqueness; `source_key_check` verifies it.
UNIQUE_KEYS = {
    "providers": "provider_id",
    "signature_groups": "group_id",
    "visits": "visit_id",
    "notes": "note_id",
    "note_templates": "template_id",
    "review_categories": "category_id",
    "observation_items": "item_id",
}

_NOTE_CHANGE = build_schema(
    note_id=ID,
    visit_number=TEXT,
    mrn=TEXT,
    patient_name=TEXT,
    authored_at=TIME,
    signed_at=TIME,
    service_at=TIME,
    note_type=TEXT,
    note_name=TEXT,
    template_id=ID,
    author_code=TEXT,
    author_name=TEXT,
    attending_code=TEXT,
    attending_name=TEXT,
    resident_involvement=TEXT,
    status_label=TEXT,
)

ACTIVITY_SCHEMA = build_schema(
    _NOTE_CHANGE, division=TEXT, patient_id=ID, chart_id=ID, visit_id=ID, author_id=ID
)

REPORT_SCHEMA = build_schema(
    _NOTE_CHANGE,
    attestation_present=TEXT,
    service=TEXT,
    window_start=TIME,
    window_end=TIME,
    division=TEXT,
)

DATED_ACTIVITY_SCHEMA = build_schema(build_schema(report_date=DATE), ACTIVITY_SCHEMA)
DATED_REPORT_SCHEMA = build_schema(build_schema(report_date=DATE), REPORT_SCHEMA)

# Join keys between observations and notes.
NOTE_KEYS = ("note_id", "patient_id", "chart_id")
