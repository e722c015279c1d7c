"""Column functions that render rows as the sentences that get embedded.

Three NULL rules meet in one sentence and all stay JVM-side:

* a scalar field prints ``None`` when NULL (``field``), an empty string prints as nothing;
* a course label is NULL when any of its parts is NULL (``course_label``), so the
  roll-up skips it;
* a rolled-up list prints ``None`` when NULL or empty (``list_or_none``).
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_TEXT = "None"


def field(c: Column | str) -> Column:
    """A value as text; NULL becomes ``None``.  Decimals keep their scale (``4.70``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NONE_TEXT))


def list_or_none(c: Column | str) -> Column:
    """A rolled-up list as text; a NULL or empty list becomes ``None``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(NONE_TEXT))


def course_label(
    code: str = "course_id",
    name: str = "course_name",
    semester: str = "semester",
    year: str = "year",
) -> Column:
    """``CODE: Name (Semester Year)``; NULL when any part is NULL."""
    return F.concat(
        F.col(code),
        F.lit(": "),
        F.col(name),
        F.lit(" ("),
        F.col(semester),
        F.lit(" "),
        F.col(year).cast("string"),
        F.lit(")"),
    )


def render(template: str, overrides: Mapping[str, Column] | None = None) -> Column:
    """Render a ``str.format``-style template as one ``concat`` of literals and fields.

    Each ``{name}`` becomes :func:`field` of column ``name`` unless ``overrides`` gives a
    ready column for it (used for rolled-up lists).  The result is never NULL.
    """
    overrides = dict(overrides or {})
    parts: list[Column] = []
    for literal, name, spec, conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        if spec or conv:
            raise ValueError(f"format specs are not supported: {{{name}}}")
        parts.append(overrides[name] if name in overrides else field(name))
    return F.concat(*parts) if parts else F.lit("")


def sorted_distinct_join(values: Column, separator: str) -> Column:
    """Join the distinct non-NULL strings of ``collect_set`` output in code-point order.

    Spark compares strings as UTF-8 bytes, which orders them by code point.  The result is
    NULL for an empty set.
    """
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), separator))
