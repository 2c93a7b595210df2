"""Every named query with reference SQL equals that SQL run in DuckDB."""

import pytest

from casematch.plans import queries as q
from casematch.plans import reference_sql as ref
from compare import diff, duck, duck_rows, spark_rows
from conftest import data_dir

# Streaming queries run over landing folders; their own tests cover them.
NAMES = sorted(n[:-4].lower() for n in dir(ref) if n.endswith("_SQL") and hasattr(q, n[:-4].lower()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    sf = data_dir(request.param)
    return sf, duck(sf)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, scale, name):
    sf, con = scale
    cols, got = spark_rows(getattr(q, name)(spark, sf))
    want = duck_rows(con, getattr(ref, name.upper() + "_SQL"), cols)
    assert got == want, diff(got, want)
