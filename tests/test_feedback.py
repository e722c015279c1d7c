"""Recurring remarks and predicted scores against plain NumPy versions."""

from decimal import Decimal

import numpy as np
import pytest

from lumenvec.plans.feedback import predict_course_scores, recurring_feedback
from tests.helpers import cosine, frame, getter

VECTORS = "comment_id bigint, embedding array<float>, created_at timestamp"


def course(key, code, year):
    return (key, code, "n", "s", "1", "Fall", year, 1, 1, False)


def vectors(spark, rows):
    return spark.createDataFrame([(k, [float(x) for x in v], None) for k, v in rows.items()], VECTORS)


def test_recurring_feedback_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = ["CS 1", "cs1 ", "MA2", " ", None]
    years = [2021, 2022, 2023, 2024, None]
    courses = {i: (codes[i % 5], years[i // 5]) for i in range(25)}
    about, dim = {i: int(rng.integers(0, 26)) for i in range(300)}, 3
    found = {i: rng.integers(-2, 3, dim) for i in range(0, 300)}
    texts = {i: ("  " if i % 17 == 0 else f"text {i}") for i in about}
    tables = {
        "courses": frame(spark, "courses", [course(i, *c) for i, c in courses.items()]),
        "comments": frame(spark, "comments", [(i, about[i], "q", texts[i], "x", None, False) for i in about]),
        "comment_embeddings": vectors(spark, found),
    }

    taking_part = {}
    for i, v in found.items():
        code, year = courses.get(about[i], (None, None))
        if code and code.strip() and year and texts[i].strip() and v.any():
            taking_part[i] = (code.lower().replace(" ", ""), year)
    first = {}
    for i in sorted(taking_part, key=lambda i: taking_part[i][1]):
        code, year = taking_part[i]
        earlier = [(-round(cosine(found[i], found[j]), 9), j) for j, (c, y) in taking_part.items() if c == code and y < year]
        best = min(earlier, default=(0.0, None))
        first[i] = first[best[1]] if -best[0] >= 0.7 else i
    want = set()
    for root in set(first.values()):
        in_years = [taking_part[i][1] for i in first if first[i] == root]
        if len(in_years) > 1:
            want.add((root, texts[root], len(in_years), len(set(in_years)), min(in_years), max(in_years)))
    got = recurring_feedback(getter(tables), dim=dim).collect()
    assert len(want) > 5
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("scored", [40, 1, 0])
def test_predicted_scores_match_least_squares(spark, scored):
    rng = np.random.default_rng(7)
    dim, n = 4, 40
    x = {i: rng.normal(size=dim).astype(np.float32) for i in range(1, n + 1)}
    score = {i: Decimal(str(round(float(3 + x[i][0]), 2))) for i in list(x)[:scored]}
    ratings = [(i, i, "q", None, mean, True) for i, mean in score.items()]
    # A rating without a score and one without a course count for nothing.
    ratings += [(900, 2, "q", None, None, True), (901, None, "q", None, Decimal("1.00"), True)]
    tables = {
        "courses": frame(spark, "courses", [course(i, "c", 2021) for i in x]),
        "comments": frame(spark, "comments", [(i, i, "q", "t", "x", None, False) for i in x]),
        "ratings": frame(spark, "ratings", ratings),
        "comment_embeddings": vectors(spark, x),
    }
    score = {i: float(mean) for i, mean in score.items()}
    rows = predict_course_scores(getter(tables), dim=dim).collect()
    assert sorted(r.course_id for r in rows) == sorted(x)
    for r in rows:
        assert r.comments_used == 1 and r.actual_score == (pytest.approx(score[r.course_id]) if r.course_id in score else None)
        others = [i for i in score if i % 5 != r.course_id % 5]
        if not others:
            assert r.predicted_score is None
            continue
        # The penalty as further rows: one for each weight, none for the constant.
        a = np.vstack([np.column_stack([np.ones(len(others)), [x[i] for i in others]]), np.eye(dim + 1)[1:]])
        b = np.concatenate([[score[i] for i in others], np.zeros(dim)])
        model = np.linalg.lstsq(a, b, rcond=None)[0]
        assert r.predicted_score == pytest.approx(model[0] + model[1:] @ x[r.course_id], abs=1e-6)
