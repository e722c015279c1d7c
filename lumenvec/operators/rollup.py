"""Roll up many-to-many links into one sorted, distinct list per parent row.

The bridge rows are first joined to the child values and aggregated per parent key with
``collect_set`` (partial aggregation on the map side, so a parent with very many links is
merged from per-task sets instead of arriving as one group), and only then joined to the
parents.  Parents without a link keep a NULL list and a count of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenvec.functions.text import course_label, sorted_distinct_join


def rollup(
    parent: DataFrame,
    bridge: DataFrame,
    child: DataFrame,
    parent_key: str,
    bridge_parent: str,
    bridge_child: str,
    child_key: str,
    value: Column,
    separator: str,
    list_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add ``list_col`` (distinct non-NULL ``value`` of linked children, sorted by code point
    and joined with ``separator``; NULL when none) and optionally ``count_col`` to ``parent``.

    Repeated links and links to missing children add nothing.
    """
    values = child.select(F.col(child_key).alias("__ck"), value.alias("__v")).where(
        F.col("__v").isNotNull()
    )
    links = bridge.select(F.col(bridge_parent).alias("__pk"), F.col(bridge_child).alias("__ck"))
    per_parent = (
        links.join(values, "__ck")
        .groupBy("__pk")
        .agg(F.collect_set("__v").alias("__set"))
    )
    out = parent.join(per_parent, parent[parent_key] == per_parent["__pk"], "left")
    cols = [parent[c] for c in parent.columns] + [
        sorted_distinct_join(F.col("__set"), separator).alias(list_col)
    ]
    if count_col:
        cols.append(F.coalesce(F.size("__set"), F.lit(0)).cast("bigint").alias(count_col))
    return out.select(*cols)


def instructor_courses(instructors: DataFrame, bridge: DataFrame, courses: DataFrame) -> DataFrame:
    """Instructors with ``courses``: their distinct course labels joined with `` | ``."""
    return rollup(
        instructors, bridge, courses,
        parent_key="id", bridge_parent="instructor_id", bridge_child="course_id", child_key="id",
        value=course_label(), separator=" | ", list_col="courses", count_col="n_courses",
    )


def course_instructors(courses: DataFrame, bridge: DataFrame, instructors: DataFrame) -> DataFrame:
    """Courses with ``instructors``: their instructors' distinct names joined with ``, ``."""
    return rollup(
        courses, bridge, instructors,
        parent_key="id", bridge_parent="course_id", bridge_child="instructor_id", child_key="id",
        value=F.col("name"), separator=", ", list_col="instructors", count_col="n_instructors",
    )
