"""Each job with a reference statement returns the same rows as DuckDB running it over the same tables."""

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tickerlake.plans import audits, forum, market, mentions, storage

MODULES = (forum, audits, mentions, market, storage)


def _cases():
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                yield pytest.param(module, name, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("module,name", list(_cases()))
def test_job_matches_reference_sql(spark, folder, module, name):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    df = job(spark, folder)
    expected, columns = rows_of_duck(duck(folder), sql)
    assert columns == df.columns
    assert diff(rows_of_spark(df), expected) == ""
