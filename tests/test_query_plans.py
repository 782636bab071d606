"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import lines, write_tables
from tillbook.catalog import discover_queries
from tillbook.cleaning.derived import with_derived_columns

QUERIES = discover_queries()
# Disable auto broadcast joins and scale default AQE skew handling down to a few thousand rows.
SMALL_SKEW_SETTINGS = {
    "autoBroadcastJoinThreshold": "-1",
    "files.maxPartitionBytes": "64k",
    "adaptive.forceOptimizeSkewedJoin": "false",
    "adaptive.advisoryPartitionSizeInBytes": "2k",
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, tiny_dir, explain):
    return lambda name: explain(QUERIES[name](spark, tiny_dir))


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["dashboard_bundle", "cleaning_report"])
def test_multi_part_reports_scan_once(plan, name):
    assert extract_plan_operators(plan(name)).count("Scan parquet") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"), [("derive_line_columns", 0), ("clean_raw_lines", 1)]
)
def test_cleaning_shuffles_only_to_remove_duplicates(plan, name, shuffles):
    assert extract_plan_operators(plan(name)).count("Exchange") == shuffles


def test_report_prunes_unused_columns(plan):
    assert "struct<segment:string,sales:decimal(18,2)>" in plan(
        "dashboard_segment_revenue"
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_each_file",
        "lookup_mismatches",
        "restated_monthly_revenue",
    ],
)
def test_no_cross_joins_and_no_python_workers(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        " ".join(extract_plan_operators(plan(name))),
    )


@pytest.mark.parametrize(
    "name", ["customer_revenue_concentration", "summary_statistics"]
)
def test_global_ordering_avoids_single_partition_shuffle(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    ("name", "key"),
    [("lookup_mismatches", "customer_id"), ("star_schema_export", "customer_key")],
)
def test_sort_merge_join_splits_skewed_customer_key(spark, tmp_path, capsys, name, key):
    session = spark.newSession()
    for setting, value in SMALL_SKEW_SETTINGS.items():
        session.conf.set(f"spark.sql.{setting}", value)
    accounts = [{"customer_id": f"C-{n}"} for n in range(300)]
    data_dir = write_tables(tmp_path, customer_accounts=accounts)
    customers = [
        {"customer_id": "C-0" if n % 2 else f"C-{n % 300}"} for n in range(4000)
    ]
    skewed_df = lines(session, *customers).repartition(8)
    skewed_df.write.mode("overwrite").parquet(f"{data_dir}/order_lines.parquet")

    result_df = QUERIES[name](session, data_dir)
    result_df.collect()
    result_df.explain()
    assert f"SortMergeJoin(skew=true) [{key}" in capsys.readouterr().out
