"""Schemas and constraints for the warehouse tables and raw inputs.

Parquet does not enforce constraints, so they are declared once here. Readers derive their schemas
from these definitions, and loads, validation checks and cascades derive their constraints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
SCORE = DecimalType(5, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    default: bool | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and `natural_key` is also unique."""

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so validation can detect missing values."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


ELEMENT_TYPES = Table(
    "dim_element_types",
    (
        Field("type_id", ID, required=True),
        Field("type_name", TEXT, required=True, max_length=50),
        Field("description", TEXT, max_length=255),
    ),
    natural_key=("type_name",),
)

TOPICS = Table(
    "dim_topics",
    (
        Field("topic_id", ID, required=True),
        Field("topic_name", TEXT, required=True, max_length=255),
        Field("description", TEXT),
        Field("parent_topic_id", ID, parent="dim_topics"),
    ),
    natural_key=("topic_name",),
)

STUDENTS = Table(
    "dim_students",
    (
        Field("student_id", ID, required=True),
        Field("first_name", TEXT, required=True, max_length=100),
        Field("last_name", TEXT, required=True, max_length=100),
        Field("email", TEXT, required=True, max_length=255),
        Field("registration_date", TIME, required=True),
        Field("last_login", TIME),
    ),
    natural_key=("email",),
)

COURSES = Table(
    "dim_courses",
    (
        Field("course_id", ID, required=True),
        Field("course_name", TEXT, required=True, max_length=255),
        Field("description", TEXT),
        Field("creation_date", TIME, required=True),
        Field("is_active", FLAG, default=True),
    ),
)

MODULES = Table(
    "dim_modules",
    (
        Field("module_id", ID, required=True),
        Field("course_id", ID, required=True, parent=COURSES.name),
        Field("module_name", TEXT, required=True, max_length=255),
        Field("module_order", INT, required=True),
    ),
)

LESSONS = Table(
    "dim_lessons",
    (
        Field("lesson_id", ID, required=True),
        Field("module_id", ID, required=True, parent=MODULES.name),
        Field("lesson_name", TEXT, required=True, max_length=255),
        Field("lesson_order", INT, required=True),
        Field("topic_id", ID, required=True, parent=TOPICS.name),
    ),
)

ELEMENTS = Table(
    "dim_learning_elements",
    (
        Field("element_id", ID, required=True),
        Field("lesson_id", ID, required=True, parent=LESSONS.name),
        Field("element_type_id", ID, required=True, parent=ELEMENT_TYPES.name),
        Field("difficulty_level", INT, bounds=(1, 5)),
        Field("element_order", INT, required=True),
        Field("title", TEXT, required=True, max_length=255),
        Field("is_required", FLAG, default=False),
        Field("content_url", TEXT),
    ),
)

REGISTRATIONS = Table(
    "dim_course_registrations",
    (
        Field("registration_id", ID, required=True),
        Field("student_id", ID, required=True, parent=STUDENTS.name),
        Field("course_id", ID, required=True, parent=COURSES.name),
        Field("registration_date", TIME, required=True),
        Field("completion_date", TIME),
        Field("is_active", FLAG, default=True),
    ),
    natural_key=("student_id", "course_id"),
)

DATES = Table(
    "dim_dates",
    (
        Field("date_id", ID, required=True),
        Field("full_date", DAY, required=True),
        Field("day_of_week", INT, required=True),
        Field("day_name", TEXT, required=True, max_length=10),
        Field("day_of_month", INT, required=True),
        Field("day_of_year", INT, required=True),
        Field("week_of_year", INT, required=True),
        Field("month_number", INT, required=True),
        Field("month_name", TEXT, required=True, max_length=10),
        Field("quarter", INT, required=True),
        Field("year", INT, required=True),
        Field("is_weekend", FLAG, required=True),
    ),
    natural_key=("full_date",),
)

PROGRESS = Table(
    "fact_student_progress",
    (
        Field("progress_id", ID, required=True),
        Field("student_id", ID, required=True, parent=STUDENTS.name),
        Field("course_id", ID, required=True, parent=COURSES.name),
        Field("module_id", ID, required=True, parent=MODULES.name),
        Field("lesson_id", ID, required=True, parent=LESSONS.name),
        Field("element_id", ID, required=True, parent=ELEMENTS.name),
        Field("start_time", TIME, required=True),
        Field("end_time", TIME),
        Field("duration_seconds", INT),
        Field("score", SCORE),
        Field("is_completed", FLAG, default=False),
        Field("is_required", FLAG, default=False),
    ),
)

# Parent tables precede their children. The date dimension is generated, so it is never exported.
EXPORTED_TABLES = (
    ELEMENT_TYPES,
    TOPICS,
    STUDENTS,
    COURSES,
    MODULES,
    LESSONS,
    ELEMENTS,
    REGISTRATIONS,
    PROGRESS,
)
WAREHOUSE_TABLES = (*EXPORTED_TABLES, DATES)

# Join keys from an attempt to its enrollment and to its progress record.
ENROLLMENT_KEY = ["student_id", "course_id"]
RECORD_KEY = ["student_id", "element_id"]

# The only element type whose attempts are scored, and its score range.
SCORED_TYPE = "test"
SCORE_SCALE = (0, 100)


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(*field) for field in fields.items()]))


ATTEMPT_FEED = Table(
    "attempt_feed",
    (
        Field("attempt_id", ID, required=True),
        Field("batch_id", ID, required=True),
        Field("received_at", TIME, required=True),
        Field("student_id", ID, parent=STUDENTS.name),
        Field("element_id", ID, parent=ELEMENTS.name),
        Field("start_time", TIME),
        Field("end_time", TIME),
        Field("score", TEXT),
        Field("is_completed", FLAG),
    ),
)

_OUTLINE_ELEMENTS = _array_of_structs(
    title=TEXT, type_name=TEXT, difficulty_level=INT, is_required=FLAG, content_url=TEXT
)
_OUTLINE_LESSONS = _array_of_structs(
    lesson_name=TEXT, topic_name=TEXT, elements=_OUTLINE_ELEMENTS
)
_OUTLINE_MODULES = _array_of_structs(module_name=TEXT, lessons=_OUTLINE_LESSONS)

DIMENSION_FEED = Table(
    "dimension_feed",
    (
        Field("feed_id", ID, required=True),
        Field("record_type", TEXT, required=True),
        Field("received_at", TIME, required=True),
        Field("topic_name", TEXT),
        Field("parent_name", TEXT),
        Field("description", TEXT),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("email", TEXT),
        Field("registration_date", TIME),
        Field("last_login", TIME),
        Field("course_name", TEXT),
        Field("creation_date", TIME),
        Field("modules", _OUTLINE_MODULES),
        Field("student_id", ID, parent=STUDENTS.name),
        Field("course_id", ID, parent=COURSES.name),
        Field("completion_date", TIME),
    ),
)

KV_DUMP = Table(
    "kv_dump",
    (
        Field("store_key", TEXT, required=True),
        Field("kind", TEXT, required=True),
        Field("text_value", TEXT),
        Field("hash_fields", _array_of_structs(field_name=TEXT, field_value=TEXT)),
        Field("members", ArrayType(TEXT)),
    ),
)


def _later_export_table(
    name: str, table: Table, *extra_fields: Field, lacking: str | None = None
) -> Table:
    """Define a later, unvalidated export of `table`, omitting the column named by `lacking`.

    Rows with the same id are duplicates, and all non-key columns are nullable.
    """
    key_field, *other_fields = (
        field for field in table.fields if field.name != lacking
    )
    return Table(
        name,
        (
            key_field,
            *(Field(field.name, field.type) for field in other_fields),
            *extra_fields,
        ),
    )


LATER_ELEMENTS = _later_export_table(
    "later_learning_elements", ELEMENTS, Field("updated_at", TIME)
)
LATER_REGISTRATIONS = _later_export_table(
    "later_course_registrations", REGISTRATIONS, lacking="is_active"
)
LATER_PROGRESS = _later_export_table(
    "later_student_progress", PROGRESS, lacking="is_required"
)

_INPUT_TABLES = (
    ATTEMPT_FEED,
    DIMENSION_FEED,
    KV_DUMP,
    LATER_ELEMENTS,
    LATER_REGISTRATIONS,
    LATER_PROGRESS,
)
TABLES = {table.name: table for table in (*WAREHOUSE_TABLES, *_INPUT_TABLES)}


def _incoming_table(table: Table, *fields: str | Field) -> Table:
    """Define the feed schema of `table`: no surrogate key, and names for some foreign keys."""
    incoming_fields = tuple(
        table[field] if isinstance(field, str) else field for field in fields
    )
    return replace(table, fields=incoming_fields)


_PARENT_NAME = replace(TOPICS["topic_name"], name="parent_name", required=False)

INCOMING_TOPICS = _incoming_table(TOPICS, "topic_name", _PARENT_NAME, "description")
INCOMING_STUDENTS = _incoming_table(STUDENTS, *STUDENTS.columns[1:])
INCOMING_REGISTRATIONS = _incoming_table(
    REGISTRATIONS, "student_id", "course_id", "registration_date", "completion_date"
)
INCOMING_COURSES = _incoming_table(
    COURSES, "course_name", "description", "creation_date"
)
INCOMING_MODULES = _incoming_table(MODULES, "module_name")
INCOMING_LESSONS = _incoming_table(LESSONS, "lesson_name", TOPICS["topic_name"])
INCOMING_ELEMENTS = _incoming_table(
    ELEMENTS,
    "title",
    ELEMENT_TYPES["type_name"],
    "difficulty_level",
    "is_required",
    "content_url",
)
INCOMING_ATTEMPTS = _incoming_table(
    PROGRESS, "student_id", "element_id", "start_time", "end_time", "is_completed"
)
INCOMING_TABLES = (
    INCOMING_TOPICS,
    INCOMING_STUDENTS,
    INCOMING_REGISTRATIONS,
    INCOMING_COURSES,
    INCOMING_MODULES,
    INCOMING_LESSONS,
    INCOMING_ELEMENTS,
    INCOMING_ATTEMPTS,
)


def get_dependent_tables(table: Table) -> list[Table]:
    """Return the other warehouse tables that reference `table`, directly or transitively."""
    reachable = {table.name: table}
    for candidate in WAREHOUSE_TABLES:
        if any(field.parent in reachable for field in candidate.foreign_keys):
            reachable[candidate.name] = candidate
    return list(reachable.values())[1:]


def load_order(tables: Sequence[Table]) -> list[list[Table]]:
    """Group `tables` by dependency depth, in load order. Tables in a group can load in parallel."""
    depths: dict[str, int] = {}
    for table in tables:
        parent_depths = [
            depths[fk.parent] for fk in table.foreign_keys if fk.parent in depths
        ]
        depths[table.name] = max(parent_depths, default=-1) + 1
    return [
        [t for t in tables if depths[t.name] == depth]
        for depth in sorted({*depths.values()})
    ]
