"""Queries with an exact SQL statement of their result, compared on the stored tables."""

import pytest

from cardwatch.plans import  evaluation
from tests.conftest import duck, norm_rows

# The bootstrap oracle expands every draw; it is checked on the smallest tables only.
HEAVY = {evaluation.bootstrap_f1: evaluation.BOOTSTRAP_F1_SQL}


def test_bootstrap_f1_equals_reference_sql(spark, sf_small):
    con = duck(sf_small)
    expected = con.execute(evaluation.BOOTSTRAP_F1_SQL).fetchall()
    got = evaluation.bootstrap_f1(spark, sf_small).collect()
    assert norm_rows(got) == norm_rows(expected)
