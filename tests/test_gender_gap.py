"""Tests of mean stars by gender, against integrated densities and a plain ranking."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope import jobs
from reelscope.functions.significance import two_sided_p, with_q_values
from tests.compare import duckdb_result


def integrated_p(t: float, df: float) -> float:
    """Share of the t density beyond |t|: with t = sqrt(df) * tan(angle) it is a power of a cosine."""
    angles = np.linspace(0, np.pi / 2, 400_001)
    density = np.cos(angles) ** (df - 1)
    steps = np.concatenate([[0], np.cumsum((density[1:] + density[:-1]) / 2)])
    return 1 - np.interp(np.arctan(abs(t) / np.sqrt(df)), angles, steps) / steps[-1]


def test_p_values_equal_the_integrated_density():
    cases = [(t, df) for t in (0.0, 0.01, 0.7, -1.96, 3.0, 8.0) for df in (1.0, 1.7, 5.5, 39.9, 40.1, 2000.0)]
    found = two_sided_p(*np.array(cases).T)
    assert found == pytest.approx([integrated_p(t, df) for t, df in cases], abs=1e-8)
    assert two_sided_p(np.array([1.959963985]), np.array([1e9])) == pytest.approx([0.05], abs=1e-7)
    assert two_sided_p(np.array([12.706204736]), np.array([1.0])) == pytest.approx([0.05], abs=1e-9)


def plain_q_values(p: np.ndarray) -> np.ndarray:
    ratios = np.array([value * len(p) / (p <= value).sum() for value in p])
    return np.array([ratios[p >= value].min() for value in p])


def test_q_values_over_many_ranges_equal_a_plain_ranking(spark):
    p = np.round(np.random.default_rng(2).random(500) ** 3, 2)  # with many ties
    found = with_q_values(spark.createDataFrame([(i, float(x)) for i, x in enumerate(p)], "id long, p_value double")).toPandas()
    assert found.sort_values("id")["q_value"].to_numpy() == pytest.approx(plain_q_values(p), abs=1e-15)


def test_movies_of_the_odd_tables(spark, odd_dir):
    sql = """
        WITH current AS (
            SELECT user_id, movie_id, regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS txt
            FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) = 1
        ), r AS (
            SELECT movie_id, gender, trunc(txt::DOUBLE) AS stars
            FROM current JOIN (SELECT DISTINCT user_id, gender FROM users WHERE gender IN ('M', 'F')) USING (user_id)
            WHERE regexp_full_match(txt, '[+-]?[0-9]+(\\.[0-9]+)?')
        )
        SELECT movie_id, count(*) FILTER (gender = 'M') AS n_m, count(*) FILTER (gender = 'F') AS n_f,
            avg(stars) FILTER (gender = 'M') AS avg_m, avg(stars) FILTER (gender = 'F') AS avg_f,
            var_samp(stars) FILTER (gender = 'M') AS var_m, var_samp(stars) FILTER (gender = 'F') AS var_f
        FROM r GROUP BY movie_id HAVING n_m >= 2 AND n_f >= 2 AND var_m + var_f > 0 ORDER BY movie_id"""
    expected = duckdb_result(sql, odd_dir)
    m, f = expected["var_m"] / expected["n_m"], expected["var_f"] / expected["n_f"]
    df = (m + f) ** 2 / (m**2 / (expected["n_m"] - 1) + f**2 / (expected["n_f"] - 1))
    p = np.array([integrated_p(*case) for case in zip((expected["avg_m"] - expected["avg_f"]) / np.sqrt(m + f), df)])
    found = jobs.gender_rating_gap(spark, odd_dir).toPandas().sort_values("movie_id")
    assert len(found) > 5 and found["movie_id"].tolist() == expected["movie_id"].tolist()
    for name in ("n_m", "n_f", "avg_m", "avg_f"):
        assert found[name].to_numpy() == pytest.approx(expected[name].to_numpy())
    assert found["p_value"].to_numpy() == pytest.approx(p, abs=1e-6)
    assert found["q_value"].to_numpy() == pytest.approx(plain_q_values(found["p_value"].to_numpy()), abs=1e-12)
