"""Every job with result SQL returns what that SQL returns, on the regular and the odd tables."""

import pytest

from tests.conftest import assert_same, data_dir, duck
from tests.sql_cases import CASES

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
