import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.effects import slopes_beside_effects
from quarry.plans.markdowns import markdown_effects

FEATURES = ["a", "b", "c"]


def expected(rows):
    """Effects and errors from one least-squares fit with a column for every store and week."""
    stores, weeks = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    x = np.array([[*r[3:6], *(r[1] == s for s in stores), *(r[2] == w for w in weeks)] for r in rows], float)
    y = np.array([r[6] for r in rows])
    fit, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    free = len(rows) - rank
    variance = ((y - x @ fit) ** 2).sum() / free if free else np.nan
    spread = np.diag(np.linalg.pinv(x.T @ x, rcond=1e-10))
    known = [np.linalg.matrix_rank(np.delete(x, k, axis=1), tol=1e-6) < rank for k in range(3)]
    return [(fit[k], np.sqrt(variance * spread[k])) if known[k] else (None, None) for k in range(3)]


def test_equals_a_fit_with_all_columns(spark):
    rng = random.Random(5)
    rows = []
    for dept, stores in ((1, 6), (2, 1), (3, 4), (4, 5)):
        for store in range(stores):
            for week in range(9):
                if rng.random() < 0.8:
                    a, b, c = (rng.uniform(0, 5) for _ in range(3))
                    # Department 3 never tells b from a, and c is the same everywhere in department 4.
                    b, c = (2 * a if dept == 3 else b), (7.1 if dept == 4 else c)
                    day = datetime.date(2012, 1, 6) + datetime.timedelta(7 * week)
                    rows.append((dept, store, day, a, b, c, 3 * a - b + 10 * store + week ** 2 + rng.gauss(0, 1)))
    table = spark.createDataFrame(rows, "dept int, store int, day date, a double, b double, c double, y double")
    found = {(r["dept"], r["feature"]): r for r in slopes_beside_effects(table, "dept", "store", "day", "y", FEATURES).collect()}
    assert len(found) == 12
    for dept in (1, 2, 3, 4):
        own = [r for r in rows if r[0] == dept]
        for k, (effect, error) in enumerate(expected(own), 1):
            r = found[dept, k]
            assert r["n_rows"] == len(own)
            found_here = r["effect"], r["std_error"]
            assert found_here == ((None, None) if effect is None else pytest.approx((effect, error), rel=1e-6))
    assert found[2, 1]["effect"] is None and found[3, 1]["effect"] is None and found[3, 3]["effect"] is not None
    assert slopes_beside_effects(table.limit(0), "dept", "store", "day", "y", FEATURES).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_department_has_five_markdowns(spark, request, which):
    rows = markdown_effects(spark, request.getfixturevalue(which))
    assert rows.columns == ["dept_id", "markdown", "effect", "std_error", "n_rows"]
    assert rows.groupBy("dept_id").agg(F.sort_array(F.collect_list("markdown")).alias("m")).filter("m != array(1, 2, 3, 4, 5)").isEmpty()
    assert not rows.isEmpty()
