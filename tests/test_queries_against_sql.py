import pytest

from skylull.queries.catalog import get_all_queries, get_all_statements
from tests.support.comparison import assert_same_table

pytestmark = pytest.mark.usefixtures("chosen_plans")

STATEMENTS = get_all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, spark, tables, duck):
    assert_same_table(
        get_all_queries()[name](spark, tables), duck.sql(STATEMENTS[name])
    )
