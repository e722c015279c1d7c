"""Rendering rows as sentences: the three NULL rules and the exact formats."""

from decimal import Decimal

from pyspark.sql import functions as F

from lumenvec.functions.text import course_label, field, list_or_none, render
from lumenvec.operators import rollup
from lumenvec.plans import presets
from tests.helpers import frame, getter


def test_comment_sentences_keep_fields_verbatim(spark):
    # Made-up survey answers, including NULL, empty and padded fields.
    rows = [
        (1, None, "Pace?", "Too fast", "General", None, True),
        (2, None, "Pace?", None, "General", None, None),
        (3, None, "Pace?", "", "General", None, True),
        (4, None, None, "  Spät \t 课程 ", None, None, True),
        (5, None, "Pace?", "Too fast", "General", None, False),
    ]
    t = getter({"comments": frame(spark, "comments", rows)})
    got = {r.id: r.text for r in presets.COMMENTS.texts(t).collect()}
    assert got == {
        1: "Question: Pace?. Comment: Too fast. Category: General",
        2: "Question: Pace?. Comment: None. Category: General",
        3: "Question: Pace?. Comment: . Category: General",
        4: "Question: None. Comment:   Spät \t 课程 . Category: None",
    }


def test_rating_scores_keep_their_scale(spark):
    rows = [
        (1, None, "Clear", "Prep", Decimal("4.70"), True),
        (2, None, "Clear", "Prep", None, None),
        (3, None, "Clear", "Prep", Decimal("0.00"), True),
        (4, None, "Clear", "Prep", Decimal("3.05"), False),
    ]
    t = getter({"ratings": frame(spark, "ratings", rows)})
    got = {r.id: r.text for r in presets.RATINGS.texts(t).collect()}
    assert got == {
        1: "Question: Clear. Category: Prep. Score: 4.70/5.0",
        2: "Question: Clear. Category: Prep. Score: None/5.0",
        3: "Question: Clear. Category: Prep. Score: 0.00/5.0",
    }


def test_double_scores_print_shortest_form(spark):
    df = spark.createDataFrame([(4.7,)], "s double")
    assert df.select(render("Score: {s}/5.0").alias("t")).first().t == "Score: 4.7/5.0"


def _survey(spark):
    # Made-up instructors, sections and links with namesakes, repeats and missing rows.
    instructors = frame(spark, "instructors", [
        (1, "John Smith", True), (2, "Jane Doe", None), (3, "Sam Lee", True),
        (4, "Ana Ruiz", False), (5, None, True), (6, "John Smith", False), (7, " John Smith", False),
    ])
    courses = frame(spark, "courses", [
        (10, "CS101", "Intro to Programming", "CS", "001", "Fall", 2023, 150, 120, True),
        (11, "CS201", "Data Structures", "CS", "001", "Spring", 2024, 80, 60, False),
        (12, "CS101", "Intro to Programming", "CS", "002", "Fall", 2023, 40, None, None),
        (13, "MA100", "Calculus", "Math", "001", None, 2024, 30, 10, True),
        (14, "PH100", "Mechanics", "Physics", "001", "Fall", 2024, 20, 5, True),
        (15, "BI100", "Biology", "Bio", "001", "Fall", 2024, 20, 5, True),
    ])
    bridge = frame(spark, "course_instructors", [
        (1, 10), (1, 10), (1, 11), (1, 12), (2, 10), (2, 13), (3, 99), (4, 12), (5, 13),
        (1, 15), (6, 15), (7, 15),
    ])
    return getter({"instructors": instructors, "courses": courses, "course_instructors": bridge})


def test_instructor_and_course_sentences(spark):
    t = _survey(spark)
    ins = {r.id: r.text for r in presets.INSTRUCTORS.texts(t).collect()}
    assert ins == {
        1: "Instructor: John Smith. Teaches courses: BI100: Biology (Fall 2024) | "
           "CS101: Intro to Programming (Fall 2023) | CS201: Data Structures (Spring 2024)",
        2: "Instructor: Jane Doe. Teaches courses: CS101: Intro to Programming (Fall 2023)",
        3: "Instructor: Sam Lee. Teaches courses: None",
        5: "Instructor: None. Teaches courses: None",
    }
    crs = {r.id: r.text for r in presets.COURSES.texts(t).collect()}
    assert crs[10] == (
        "Course code: CS101 Course name: Intro to Programming. Subject: CS. Section: 001. "
        "Term: Fall 2023. Enrollment: 150 students, 120 responses. Instructors: Jane Doe, John Smith"
    )
    assert crs[12].endswith("Enrollment: 40 students, None responses. Instructors: Ana Ruiz, John Smith")
    assert "Term: None 2024." in crs[13] and crs[13].endswith("Instructors: Jane Doe")
    assert crs[14].endswith("Instructors: None")
    # Namesakes collapse; a leading space makes a different name, sorted by code point.
    assert crs[15].endswith("Instructors:  John Smith, John Smith")
    assert set(crs) == {10, 12, 13, 14, 15}


def test_rollup_counts_and_nulls(spark):
    t = _survey(spark)
    out = {r.id: (r.courses, r.n_courses) for r in rollup.instructor_courses(
        t("instructors"), t("course_instructors"), t("courses")).collect()}
    assert out[3] == (None, 0)
    assert out[4] == ("CS101: Intro to Programming (Fall 2023)", 1)
    assert out[1][1] == 3
    names = {r.id: (r.instructors, r.n_instructors) for r in rollup.course_instructors(
        t("courses"), t("course_instructors"), t("instructors")).collect()}
    assert names[11] == ("John Smith", 1)
    assert names[14] == (None, 0)


def test_field_rules(spark):
    df = spark.createDataFrame([(None, "", None)], "a string, b string, c string")
    row = df.select(field("a").alias("a"), field("b").alias("b"), list_or_none("b").alias("l"),
                    list_or_none("c").alias("m")).first()
    assert (row.a, row.b, row.l, row.m) == ("None", "", "None", "None")
    lab = spark.createDataFrame([("CS1", "X", None, 2020)], "course_id string, course_name string, semester string, year int")
    assert lab.select(course_label().alias("l")).first().l is None
