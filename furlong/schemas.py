"""Schema definitions for the stored tables."""

from pyspark.sql.types import (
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

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each entity kind to its name column in race_starts.
NAME_COLUMNS = {
    "horse": "horse_name",
    "jockey": "jockey_name",
    "trainer": "teacher_name",
}
KINDS = tuple(NAME_COLUMNS)

# Result counts that a roster reports for each entity: lifetime first, then for the last year.
COUNTERS = tuple(
    f"{period}_{result}"
    for period in ("total", "yearly")
    for result in ("appearances", "first_place", "second_place", "third_place")
)

RACE_STARTS_SCHEMA = schema(
    id=BIGINT,
    round=INT,
    round_detail=BIGINT,
    distance=INT,
    humidity=INT,
    grade=INT,
    goal_number=INT,
    start_number=INT,
    horse_name=STRING,
    horse_birth=STRING,
    horse_sex=STRING,
    horse_age=INT,
    burden_weight=INT,
    jockey_name=STRING,
    teacher_name=STRING,
    rating=INT,
    horse_weight=INT,
    horse_weight_diff=INT,
    record=STRING,
    current_day=DATE,
    win_odd=DOUBLE,
    place_odd=DOUBLE,
)

_IDENTITY_FIELDS = {"id": BIGINT, "round": INT, "name": STRING, "birth_date": DATE}
_PERSON_FIELDS = {**_IDENTITY_FIELDS, "age": INT, "debut_date": DATE}
_COUNTER_FIELDS = dict.fromkeys(COUNTERS, INT)

SNAPSHOT_SCHEMAS = {
    "horse": schema(
        **_IDENTITY_FIELDS,
        birth_place=STRING,
        gender=STRING,
        grade=STRING,
        **_COUNTER_FIELDS,
        age_day=INT,
        current_day=DATE,
        rating=INT,
    ),
    "jockey": schema(
        **_PERSON_FIELDS,
        weight_1=INT,
        weight_2=INT,
        **_COUNTER_FIELDS,
        carrer_day=INT,
        current_day=DATE,
    ),
    "trainer": schema(
        **_PERSON_FIELDS, **_COUNTER_FIELDS, carrer_day=INT, current_day=DATE
    ),
}

RACE_REPORTS_SCHEMA = schema(
    report_id=BIGINT, meet=BIGINT, report_date=DATE, fetched_at=TIMESTAMP, body=STRING
)
ROSTER_REPORTS_SCHEMA = schema(
    report_id=BIGINT,
    meet=BIGINT,
    kind=STRING,
    report_date=DATE,
    fetched_at=TIMESTAMP,
    body=STRING,
)

TREE_NODES_SCHEMA = schema(
    stage=STRING,
    model=INT,
    tree=INT,
    node=INT,
    feature=STRING,
    threshold=DOUBLE,
    leaf_value=DOUBLE,
)

TABLE_SCHEMAS = {
    "race_starts": RACE_STARTS_SCHEMA,
    **{
        f"{kind}_snapshots": table_schema
        for kind, table_schema in SNAPSHOT_SCHEMAS.items()
    },
    "race_reports": RACE_REPORTS_SCHEMA,
    "roster_reports": ROSTER_REPORTS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
}
