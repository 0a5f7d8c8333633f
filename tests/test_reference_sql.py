"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from drivescope.operators import reference_sql
from drivescope.plans import catalog
from tests.sqlcheck import diff, duck_rows

NAMES = reference_sql.available()


def test_every_reference_has_a_job():
    assert NAMES
    for name in NAMES:
        assert hasattr(catalog, name), name


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, folder, name):
    sf = request.getfixturevalue(folder)
    df = getattr(catalog, name)(spark, sf)
    cols, expected = duck_rows(sf, reference_sql.load(name))
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) is None
