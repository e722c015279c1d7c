"""Entity specs: how each survey table becomes text and where its vectors live.

One :class:`EntitySpec` replaces four near-identical generators.  The sentence formats add
their own full stops (even after a question mark), end without one, and print a NULL field
or an empty list as ``None``; the course format has no full stop after the code.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.text import list_or_none, render
from lumenvec.operators import rollup as rollups
from lumenvec.operators.flags import pending
from lumenvec.schemas import FLAG

# Sentence formats of the four entities, as the encoder receives them.
COMMENT_TEMPLATE = "Question: {question_text}. Comment: {comment_text}. Category: {category}"
RATING_TEMPLATE = "Question: {question_text}. Category: {category}. Score: {course_mean}/5.0"
INSTRUCTOR_TEMPLATE = "Instructor: {name}. Teaches courses: {courses}"
COURSE_TEMPLATE = (
    "Course code: {course_id} Course name: {course_name}. Subject: {subject}. "
    "Section: {catalog_section}. Term: {semester} {year}. "
    "Enrollment: {enrollment} students, {responses} responses. Instructors: {instructors}"
)


@dataclass(frozen=True)
class EntitySpec:
    name: str
    vector_table: str
    vector_key: str
    template: str
    #: (entity rows, table getter) -> rows with the rolled-up list column added.
    rollup: Callable[[DataFrame, Callable[[str], DataFrame]], DataFrame] | None = None
    list_column: str | None = None
    key: str = "id"
    flag: str = FLAG

    def texts(
        self, table: Callable[[str], DataFrame], rows: DataFrame | None = None, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """``id, text`` and the columns ``keep`` of the pending rows (or of ``rows`` when given)."""
        base = pending(table(self.name), self.flag) if rows is None else rows
        overrides = {}
        if self.rollup is not None:
            base = self.rollup(base, table)
            overrides[self.list_column] = list_or_none(self.list_column)
        return base.select(F.col(self.key).alias("id"), render(self.template, overrides).alias("text"), *keep)


def _instructor_rollup(rows: DataFrame, table) -> DataFrame:
    return rollups.instructor_courses(rows, table("course_instructors"), table("courses"))


def _course_rollup(rows: DataFrame, table) -> DataFrame:
    return rollups.course_instructors(rows, table("course_instructors"), table("instructors"))


COMMENTS = EntitySpec("comments", "comment_embeddings", "comment_id", COMMENT_TEMPLATE)
RATINGS = EntitySpec("ratings", "rating_embeddings", "rating_id", RATING_TEMPLATE)
INSTRUCTORS = EntitySpec(
    "instructors", "instructor_embeddings", "instructor_id", INSTRUCTOR_TEMPLATE,
    rollup=_instructor_rollup, list_column="courses",
)
COURSES = EntitySpec(
    "courses", "course_embeddings", "course_id", COURSE_TEMPLATE,
    rollup=_course_rollup, list_column="instructors",
)

#: The four entities in refresh order.
ENTITIES: tuple[EntitySpec, ...] = (COMMENTS, RATINGS, INSTRUCTORS, COURSES)
BY_NAME: dict[str, EntitySpec] = {e.name: e for e in ENTITIES}
