"""Test that SQL scripts split only on statement terminators and results preserve row order."""

import pytest

from tests.support import lines, collect_tuples
from tillbook.errors import StatementFailedError
from tillbook.plans import scripts


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;\", `d;`",
        r"SELECT 'it\'s;', 'it''s;', r'\', ';'",
        "SELECT 1 -- it's; one\n + 1",
        "SELECT /* a; /* nested; */ it's; */ 1",
    ],
)
def test_semicolons_in_quotes_and_comments_do_not_end_a_statement(statement):
    script = f"; /* nothing */ ;{statement};{statement}; -- the end"
    assert list(scripts.split_statements(script)) == [statement, statement]


def test_large_result_preserves_order_across_partitions(contrary_spark, tmp_path):
    sales_df = lines(contrary_spark, *[{}] * 50)
    script = "SELECT row_id, NULL AS blank FROM sales ORDER BY row_id DESC"
    result_df = scripts.unpivot_results(
        contrary_spark, scripts.run_script(sales_df, script, str(tmp_path))
    )
    assert sorted(collect_tuples(result_df.filter("column_name = 'row_id'"))) == [
        (1, position, "row_id", None, 51 - position) for position in range(1, 51)
    ]


def test_runtime_error_identifies_failed_statement(spark, tmp_path):
    script = "SELECT 1; SELECT raise_error(order_id) FROM sales; SELECT 3"
    with pytest.raises(StatementFailedError, match="Statement 2"):
        scripts.run_script(lines(spark, {}), script, str(tmp_path))
    assert not (tmp_path / "statement-3").exists()
