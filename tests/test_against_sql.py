"""Spark queries against plain-SQL statements of the same results (DuckDB), sf0.01."""

from __future__ import annotations

import os

import pytest

from cohortwise.plans import (advising, advising_sql
                              )
from oracle import assert_frames_match, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_scoring_on_odd_and_small_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_frames_match(advising.score_cohort(spark, root), duck(root, advising_sql.SCORE_COHORT_SQL),
                        ["record_id"], tol=1e-9)
