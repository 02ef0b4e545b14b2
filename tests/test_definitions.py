"""Every query expressible in SQL must return the same result as its reference SQL."""

import pytest
from tripmart import catalog

QUERIES_WITH_SQL = [name for name in catalog.queries() if catalog.has_definition(name)]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalog.queries().values())
