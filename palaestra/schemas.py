"""Declared schemas and rules of the club tables.

Every table is read with the schema below; nothing is inferred. The rules
(length limits, required columns, keys, enumerations) are kept here as data so
the validation jobs and the write jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "positions": _schema(
        ("position_id", ID), ("title", T.StringType()), ("access_level", T.IntegerType())
    ),
    "subscription_types": _schema(
        ("subscription_type_id", ID),
        ("title", T.StringType()),
        ("duration_days", T.IntegerType()),
        ("price", MONEY),
    ),
    "halls": _schema(
        ("hall_id", ID),
        ("title", T.StringType()),
        ("capacity", T.IntegerType()),
        ("description", T.StringType()),
    ),
    "employees": _schema(
        ("employee_id", ID),
        ("position_id", ID),
        ("last_name", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("login", T.StringType()),
        ("password_hash", T.BinaryType()),
        ("phone", T.StringType()),
        ("deleted_at", TS),
    ),
    "members": _schema(
        ("member_id", ID),
        ("last_name", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("birth_date", T.DateType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("passport_data", T.StringType()),
        ("deleted_at", TS),
    ),
    "payments": _schema(
        ("payment_id", ID),
        ("amount", MONEY),
        ("payment_date", TS),
        ("payment_type", T.StringType()),
        ("status", T.StringType()),
    ),
    "contracts": _schema(
        ("contract_id", ID),
        ("member_id", ID),
        ("subscription_type_id", ID),
        ("employee_id", ID),
        ("payment_id", ID),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("status", T.StringType()),
    ),
    "training_schedule": _schema(
        ("training_id", ID),
        ("member_id", ID),
        ("employee_id", ID),
        ("hall_id", ID),
        ("payment_id", ID),
        ("training_date_time", TS),
        ("training_name", T.StringType()),
        ("status", T.StringType()),
    ),
    "equipment": _schema(
        ("equipment_id", ID),
        ("title", T.StringType()),
        ("type", T.StringType()),
        ("status", T.StringType()),
        ("purchase_date", T.DateType()),
        ("description", T.StringType()),
    ),
    "visits": _schema(
        ("visit_id", ID),
        ("contract_id", ID),
        ("member_id", ID),
        ("check_in_time", TS),
        ("check_out_time", TS),
    ),
    "gate_events": _schema(
        ("seq", ID),
        ("member_id", ID),
        ("kind", T.StringType()),
        ("ts", TS),
        ("gate", T.StringType()),
        ("received_at", TS),
    ),
    "service_requests": _schema(
        ("seq", ID),
        ("received_at", TS),
        ("method", T.StringType()),
        ("payload", T.StringType()),
    ),
}

# The audit trail written by the write jobs.
SYSTEM_LOG = _schema(
    ("log_id", ID),
    ("employee_id", ID),
    ("operation_time", TS),
    ("operation_type", T.StringType()),
    ("table_name", T.StringType()),
    ("record_id", ID),
    ("description", T.StringType()),
)

# The ten stored tables that carry integrity rules (the two feeds do not).
STORED_TABLES = (
    "positions",
    "subscription_types",
    "halls",
    "employees",
    "members",
    "payments",
    "contracts",
    "training_schedule",
    "equipment",
    "visits",
)

# Small tables whose size does not grow with the club: safe to broadcast.
FIXED_TABLES = ("positions", "subscription_types", "halls")

# Column a fact table is partitioned by, as the day of this timestamp.
DAY_PARTITION_SOURCE = {
    "payments": "payment_date",
    "training_schedule": "training_date_time",
    "visits": "check_in_time",
    "gate_events": "ts",
    "service_requests": "received_at",
}


def primary_key(table: str) -> str:
    """The first column of a table is its key."""
    return SCHEMAS[table].fieldNames()[0]


# Enumerated values in their canonical spelling. Stored and requested values
# match them ignoring case and trailing spaces.
PAYMENT_TYPES = ("Cash", "Cashless", "Card", "Online")
PAYMENT_STATUSES = ("Completed", "Pending", "Cancelled")
CONTRACT_STATUSES = ("Active", "Completed", "Terminated", "Suspended")
TRAINING_STATUSES = ("Scheduled", "Completed", "Cancelled", "Rescheduled")
EQUIPMENT_TYPES = ("Machine", "SportsEquipment", "Furniture", "Other")
EQUIPMENT_STATUSES = ("InUse", "UnderRepair", "WrittenOff", "InStock")
LOG_OPERATIONS = ("INSERT", "UPDATE", "DELETE", "SELECT", "LOGIN", "LOGOUT")
GATE_KINDS = ("in", "out")
SERVICE_METHODS = (
    "register_member",
    "create_contract",
    "book_training",
    "set_equipment_status",
    "update_member",
    "delete_member",
    "delete_employee",
    "set_contract_status",
    "delete_contract",
    "login",
)

# Which enumeration each enumerated column of each table uses.
ENUMERATED_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "payments": {"payment_type": PAYMENT_TYPES, "status": PAYMENT_STATUSES},
    "contracts": {"status": CONTRACT_STATUSES},
    "training_schedule": {"status": TRAINING_STATUSES},
    "equipment": {"type": EQUIPMENT_TYPES, "status": EQUIPMENT_STATUSES},
    "gate_events": {"kind": GATE_KINDS},
    "service_requests": {"method": SERVICE_METHODS},
}

# Maximum lengths in characters (bytes for password_hash), by column name.
LENGTH_LIMITS = {
    "last_name": 100,
    "first_name": 100,
    "middle_name": 100,
    "title": 100,
    "email": 100,
    "training_name": 100,
    "login": 50,
    "passport_data": 50,
    "payment_type": 50,
    "type": 50,
    "phone": 20,
    "status": 20,
    "description": 500,
    "password_hash": 64,
}

# Columns allowed to be null; every other stored column is required.
NULLABLE_COLUMNS = frozenset(
    {"middle_name", "email", "deleted_at", "description", "purchase_date", "check_out_time"}
)

# Unique keys besides the first column, by table.
UNIQUE_KEYS = {
    "positions": ("title",),
    "subscription_types": ("title",),
    "halls": ("title",),
    "employees": ("login", "phone"),
    "members": ("phone", "passport_data"),
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = (
    ("employees", "position_id", "positions"),
    ("contracts", "member_id", "members"),
    ("contracts", "subscription_type_id", "subscription_types"),
    ("contracts", "employee_id", "employees"),
    ("contracts", "payment_id", "payments"),
    ("training_schedule", "member_id", "members"),
    ("training_schedule", "employee_id", "employees"),
    ("training_schedule", "hall_id", "halls"),
    ("training_schedule", "payment_id", "payments"),
    ("visits", "contract_id", "contracts"),
    ("visits", "member_id", "members"),
)
