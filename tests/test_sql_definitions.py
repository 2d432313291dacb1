"""Every query with an SQL definition of its result must return the same rows as DuckDB.

The statements are written independently of the Spark plans (row-level joins
where the plans pre-aggregate, plain DISTINCT where the plans skip full-row
de-duplication), so agreement checks the plans' shortcuts too.
"""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import sql_definition, sql_definition_names
from tests.conftest import as_bag, data_root, duck_rows

SIZES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", sql_definition_names())
def test_matches_sql_definition(spark, name, size):
    folder = data_root() / size
    if not folder.exists():
        pytest.skip(f"no {size} tables")
    expected, expected_cols = duck_rows(sql_definition(name), folder)
    result = getattr(jobs, name)(spark, str(folder))
    assert result.columns == expected_cols
    assert as_bag(result.collect()) == as_bag(expected)
