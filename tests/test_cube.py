"""The rating cube, dealt to more tasks than its rows need."""

from __future__ import annotations

from collections import Counter

from reelscope.plans.cube import segment_rating_cube


def test_more_ratings_are_dealt_to_more_tasks(spark):
    # Made-up ratings in the winters and springs of 2001 and 2002; raters 0 and 5 are unknown.
    times = {(2001, "winter"): 978_307_200, (2001, "spring"): 986_083_200, (2002, "winter"): 1_009_843_200}
    rows = [(n % 6, list(times)[n * n % 7 % 3]) for n in range(60)]
    people = {1: (25, "F"), 2: (25, "M"), 3: (35, "F"), 4: (None, "F")}
    ratings = spark.createDataFrame([(user, 1, "4", times[when]) for user, when in rows], "user_id long, movie_id long, rating string, ts long")
    users = spark.createDataFrame([(user, *person) for user, person in people.items()], "user_id long, age int, gender string")

    cube = segment_rating_cube(ratings, users, rows_per_task=3)
    assert ", 20)" in cube._jdf.queryExecution().executedPlan().toString()
    n_rows, raters = Counter(), Counter()
    for subset in range(16):
        held = [bool(subset >> n & 1) for n in range(4)]
        cells = [(user, (*held, *[v if by else None for v, by in zip((*when, *people.get(user, (None, None))), held)])) for user, when in rows]
        n_rows.update(cell for _, cell in cells)
        raters.update(cell for _, cell in set(cells))
    assert {tuple(r)[:8]: tuple(r)[8:] for r in cube.collect()} == {cell: (n, raters[cell], 4.0) for cell, n in n_rows.items()}
