"""Each job equals the SQL statement of its result, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import compare

from tidemark.plans import expected, jobs

NAMES = expected.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    ok, why = compare(getattr(jobs, name)(spark, root), root, expected.expected_sql(name))
    assert ok, why
