"""Reading validation and current readings against the reference SQL."""

from __future__ import annotations

import pytest

from enerlake.operators.reference_sql import reference_sql
from enerlake.plans import jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.typed_readings, "reads_typed"),
        (jobs.clean_readings, "reads_clean"),
    ],
)
def test_matches_reference(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), duck(base), reference_sql(sql))
