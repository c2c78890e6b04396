"""Each job that has a SQL statement returns exactly the rows of that statement, both on the
regular tables (sf0.01) and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from regwatch import jobs
from regwatch.sql import available, load
from tests.compare import compare
from tests.conftest import data_root


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    problems = compare(df, load(name), data_dir)
    assert not problems, "\n".join(problems)
