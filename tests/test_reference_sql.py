"""Every job that has reference SQL returns exactly the rows of that SQL."""

import pytest

from starforge import jobs
from starforge import reference_sql as ref
from tests import compare

NAMES = sorted(
    n.lower() for n in dir(ref)
    if n.isupper() and not n.endswith("_CTE") and hasattr(jobs, n.lower())
)

@pytest.fixture(scope="module")
def odd(data_dir):
    folder = str(data_dir / "odd")
    return folder, compare.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    folder, con = odd
    df = getattr(jobs, name)(spark, folder)
    problem = compare.diff(df, con, getattr(ref, name.upper()))
    assert problem is None, problem


@pytest.mark.parametrize("name", ["dim_film", "dim_cast", "snapshot", "fact_diary"])
def test_job_matches_reference_sql_on_small_delivery(spark, data_dir, name):
    folder = str(data_dir / "sf0.001")
    df = getattr(jobs, name)(spark, folder)
    problem = compare.diff(df, compare.duck(folder), getattr(ref, name.upper()))
    assert problem is None, problem
