"""Catalog queries against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from carelake.plans import catalog, catalog_sql
from tests.helpers import assert_same, duck

# Query name -> catalog function, where the function's name differs from the query's.
RENAMED = {"stamp_lineage": "stamp_lineage_query", "write_table": "write_table_query"}
CATALOG_QUERIES = sorted(n for n in catalog_sql.REFERENCE_SQL if hasattr(catalog, RENAMED.get(n, n)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    source = f"{data_dir}/{scale}"
    df = getattr(catalog, RENAMED.get(name, name))(spark, source)
    assert_same(df, duck(source), catalog_sql.REFERENCE_SQL[name])
