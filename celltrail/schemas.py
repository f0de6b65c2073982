"""Schema definitions and schema validation for the input feeds."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
TEXT = StringType()

# Values of `event_id` that open and close a radio bearer.
ACTIVATE = "l_bearer_activate"
DEACTIVATE = "l_bearer_deactivate"


class SchemaError(ValueError):
    """Raised when data lacks the columns, types or keys that a job requires."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given nullable columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


@dataclass(frozen=True)
class Feed:
    """A named input dataset and its schema."""

    name: str
    schema: StructType
    #: Integer column used to partition a remote read into parallel fetches.
    split_column: str
    #: String column that starts with the row's partition date, if the feed has one.
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


EVENTS = Feed(
    "ebs",
    build_schema(
        event_id=TEXT, msisdn=TEXT, imsi=LONG, eci=LONG, event_time=LONG, date_hour=TEXT
    ),
    split_column="event_time",
    date_column="date_hour",
)
LATE_EVENTS = replace(
    EVENTS, name="ebs_late", schema=extend(EVENTS.schema, batch_no=LONG)
)

CALLS = Feed(
    "sip_invite",
    build_schema(
        call_id=LONG,
        start_ts=LONG,
        response_ts=LONG,
        ringing_ts=LONG,
        answer_ts=LONG,
        end_call_ts=LONG,
        stop_method=TEXT,
        stop_reason=TEXT,
        to_phone_enc=TEXT,
        from_phone_enc=TEXT,
        call_state=TEXT,
        call_type=TEXT,
        part_date=TEXT,
        part_hour=LONG,
    ),
    split_column="start_ts",
    date_column="part_date",
)
CALL_UPDATES = replace(
    CALLS,
    name="sip_invite_updates",
    schema=extend(CALLS.schema, ts=LONG, batch_no=LONG),
)
CALL_PARTITION = ("part_date", "part_hour")

CSV_LINES = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
EVENT_LINES = Feed("ebs_csv", CSV_LINES, "line_no")
CALL_LINES = Feed("sip_invite_csv", CSV_LINES, "line_no")

USERS = Feed(
    "user_profiles",
    build_schema(user_id=LONG, name=TEXT, email=TEXT, ts=LONG),
    "user_id",
)
USER_UPDATES = Feed("user_updates", extend(USERS.schema, batch_no=LONG), "user_id")

FEEDS = (
    EVENTS,
    LATE_EVENTS,
    CALLS,
    CALL_UPDATES,
    EVENT_LINES,
    CALL_LINES,
    USERS,
    USER_UPDATES,
)

DETECTED_CELLS = build_schema(
    call_id=LONG,
    start_ts=LONG,
    end_call_ts=LONG,
    activate_time=LONG,
    deactivate_time=LONG,
    event_id=TEXT,
    eci=LONG,
    msisdn=TEXT,
    event_time=LONG,
    date_hour=TEXT,
)


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Validate `df` against `schema` and select its columns in the declared order and case.

    Names are matched case-insensitively, since many databases report them in upper case. Narrow
    integer types are widened to long. No other types are cast: a phone number that arrives as an
    integer has already lost its leading zeros.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, columns_to_widen = [], []
    for field in schema:
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != field.dataType == LONG and isinstance(actual, IntegralType):
            columns_to_widen.append(field.name)
        elif actual != field.dataType:
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(
            f"{dataset_name} does not match its declared schema: {'; '.join(errors)}"
        )
    names = schema.fieldNames()
    df = df if df.columns == names else df.select(*names).toDF(*names)
    return (
        df.withColumns({name: df[name].cast(LONG) for name in columns_to_widen})
        if columns_to_widen
        else df
    )
