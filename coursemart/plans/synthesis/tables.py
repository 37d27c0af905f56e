"""Generate synthetic rows for each table from its parent tables.

Random values are keyed by row ID, so the same seed produces the same tables on any cluster. Text
is derived from IDs and contains no personal data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.functions.dates import elapsed, timestamp_literal
from coursemart.functions.draws import KeyedRandom
from coursemart.operators import sampling
from coursemart.operators.constraints import conform_to_schema
from coursemart.operators.numbering import with_row_numbers, with_running_totals
from coursemart.plans.catalog.lookups import elements_with_fact_attributes
from coursemart.plans.loads.people import is_active_enrollment
from coursemart.sources.warehouse import Warehouse

# Synthetic data distribution. Tuples are the (min, max) bounds of a uniform distribution.
MODULES_PER_COURSE = (3, 5)
LESSONS_PER_MODULE = (3, 8)
ELEMENTS_PER_LESSON = (3, 10)
COURSES_PER_STUDENT = (1, 3)
ACTIVE_COURSE_SHARE = 5 / 6
REQUIRED_SHARE = 0.5
FINISHED_SHARE = 0.3
MIN_ATTEMPTED_SHARE = 0.5


def _months_before(now: dt.date, months: int) -> Column:
    return timestamp_literal(now) - F.make_ym_interval(months=F.lit(months))


def _numbered_label(prefix: str, number_column: str, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), F.col(number_column).cast("string"), F.lit(suffix))


def students(spark: SparkSession, count: int, now: dt.date, seed: int) -> DataFrame:
    """Generate students with unique emails, a sign-up in the last two years and a later login."""
    rng = KeyedRandom(seed, "student_id")
    df = spark.range(1, count + 1).select(
        F.col("id").alias("student_id"),
        F.lit("Student").alias("first_name"),
        _numbered_label("No. ", "id").alias("last_name"),
        _numbered_label("student", "id", "@example.com").alias("email"),
    )
    sign_up = rng.moment("sign-up", _months_before(now, 24), timestamp_literal(now))
    last_login = rng.moment("login", "registration_date", timestamp_literal(now))
    return df.withColumn("registration_date", sign_up).withColumn(
        "last_login", last_login
    )


def courses(spark: SparkSession, count: int, now: dt.date, seed: int) -> DataFrame:
    """Generate courses created 6 to 36 months before `now`, most of them active."""
    rng = KeyedRandom(seed, "id")
    creation_date = rng.moment(
        "creation", _months_before(now, 36), _months_before(now, 6)
    )
    df = spark.range(1, count + 1).select(
        F.col("id").alias("course_id"),
        _numbered_label("Course ", "id").alias("course_name"),
        creation_date.alias("creation_date"),
        rng.chance("active", ACTIVE_COURSE_SHARE).alias("is_active"),
    )
    return conform_to_schema(df, schema.COURSES)


def expand_children(
    parents: DataFrame,
    parent_key: str,
    child_key: str,
    order_column: str,
    bounds: tuple[int, int],
    seed: int,
) -> DataFrame:
    """Generate a random number of child rows per parent, with 1-based IDs and per-parent order."""
    child_count = (
        KeyedRandom(seed, parent_key).integer(order_column, *bounds).cast("int")
    )
    positions = F.when(child_count > 0, F.sequence(F.lit(1), child_count))
    children = parents.select(parent_key, F.explode(positions).alias(order_column))
    return with_row_numbers(children, [parent_key, order_column], child_key)


def modules(courses_df: DataFrame, seed: int) -> DataFrame:
    """Generate modules for each course."""
    df = expand_children(
        courses_df, "course_id", "module_id", "module_order", MODULES_PER_COURSE, seed
    )
    modules_df = df.withColumn(
        "module_name", _numbered_label("Module ", "module_order")
    )
    return conform_to_schema(modules_df, schema.MODULES)


def lessons(modules_df: DataFrame, topics: DataFrame, seed: int) -> DataFrame:
    """Generate lessons for each module, with uniformly sampled topics."""
    df = expand_children(
        modules_df, "module_id", "lesson_id", "lesson_order", LESSONS_PER_MODULE, seed
    )
    df = sampling.sample_one_value(
        df, topics.select("topic_id"), KeyedRandom(seed, "lesson_id")
    )
    lessons_df = df.withColumn(
        "lesson_name", _numbered_label("Lesson ", "lesson_order")
    )
    return conform_to_schema(lessons_df, schema.LESSONS)


def elements(lessons_df: DataFrame, element_types: DataFrame, seed: int) -> DataFrame:
    """Generate elements for each lesson, with uniformly sampled type and difficulty."""
    rng = KeyedRandom(seed, "element_id")
    df = expand_children(
        lessons_df,
        "lesson_id",
        "element_id",
        "element_order",
        ELEMENTS_PER_LESSON,
        seed,
    )
    type_ids = element_types.select(F.col("type_id").alias("element_type_id"))
    difficulty_bounds = schema.ELEMENTS["difficulty_level"].bounds
    elements_df = sampling.sample_one_value(df, type_ids, rng).withColumns(
        {
            "difficulty_level": rng.integer("difficulty", *difficulty_bounds),
            "title": _numbered_label("Element ", "element_order"),
            "is_required": rng.chance("required", REQUIRED_SHARE),
            "content_url": _numbered_label(
                "https://example.com/content/", "element_id"
            ),
        }
    )
    return conform_to_schema(elements_df, schema.ELEMENTS)


def registrations(
    students_df: DataFrame, courses_df: DataFrame, now: dt.date, seed: int
) -> DataFrame:
    """Generate each student's enrollments in distinct courses, in the last year, after sign-up."""
    accounts = students_df.select(
        "student_id", F.col("registration_date").alias("sign_up")
    )
    student_courses = sampling.sample_values(
        accounts,
        courses_df.select("course_id"),
        *COURSES_PER_STUDENT,
        KeyedRandom(seed, "student_id"),
    )
    rng = KeyedRandom(seed, "registration_id")
    latest = timestamp_literal(now) - F.lit(dt.timedelta(seconds=1))
    earliest = F.least(F.greatest("sign_up", _months_before(now, 12)), latest)
    completion_date = rng.moment(
        "completion", "registration_date", timestamp_literal(now)
    )
    df = (
        with_row_numbers(student_courses, schema.ENROLLMENT_KEY, "registration_id")
        .withColumn("registration_date", rng.moment("enrollment", earliest, latest))
        .withColumn(
            "completion_date",
            F.when(rng.chance("finished", FINISHED_SHARE), completion_date),
        )
        .withColumn("is_active", is_active_enrollment())
    )
    return conform_to_schema(df, schema.REGISTRATIONS)


def _sample_attempted_elements(warehouse: Warehouse, seed: int) -> DataFrame:
    """Sample 50-100% of each enrollment's elements and assign them a contiguous range of IDs."""
    elements = elements_with_fact_attributes(warehouse)
    rng = KeyedRandom(seed, "registration_id")
    enrollments = warehouse.registrations.drop("completion_date", "is_active")
    sample_sizes = sampling.with_sample_size(
        enrollments, elements, "course_id", MIN_ATTEMPTED_SHARE, rng
    )
    id_ranges = with_running_totals(
        sample_sizes, ["registration_id"], {"last_id": F.col("sample_size")}
    )
    sample = sampling.sample_group_members(id_ranges, elements, "course_id", rng)
    progress_id = F.col("last_id") - F.col("sample_size") + F.col("draw_no")
    return sample.withColumn("progress_id", progress_id)


def attempts(warehouse: Warehouse, now: dt.date, seed: int) -> DataFrame:
    """Generate completed attempts between each enrollment date and `now`. Only tests are scored."""
    rng = KeyedRandom(seed, "progress_id")
    min_score, max_score = schema.SCORE_SCALE
    score = (rng.integer("score", min_score * 100, max_score * 100) / 100).cast(
        schema.SCORE
    )
    df = (
        _sample_attempted_elements(warehouse, seed)
        .withColumn(
            "start_time",
            rng.moment("start", "registration_date", timestamp_literal(now)),
        )
        .withColumn("end_time", rng.moment("end", "start_time", timestamp_literal(now)))
        .withColumn("duration_seconds", elapsed("start_time", "end_time").cast("int"))
        .withColumn("score", F.when(F.col("scored"), score))
        .withColumn("is_completed", F.lit(True))
    )
    return conform_to_schema(df, schema.PROGRESS)
