"""Generated data has the expected ranges and distributions, and is deterministic for a seed."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import column, run_duckdb_query, collect_tuples
from tillbook.synthetic import orders, queries


def table(data_dir, name):
    return run_duckdb_query(data_dir, f"FROM {name}").to_pandas()


def assert_proportions(values, probabilities):
    counts = values.value_counts()
    assert set(counts.index) == set(probabilities)
    for value, probability in probabilities.items():
        standard_error = math.sqrt(probability * (1 - probability) / len(values))
        assert abs(counts[value] / len(values) - probability) <= 5 * standard_error


def assert_uniform(values, choices):
    assert_proportions(values, dict.fromkeys(choices, 1 / len(set(choices))))


def assert_standard_normal(values):
    assert abs(values.mean()) <= 5 / math.sqrt(len(values))
    assert values.std() == pytest.approx(1, abs=0.05)


@pytest.fixture(scope="module")
def generated(spark, small_dir):
    return queries.generate_raw_dataset(spark, small_dir).toPandas()


def test_orders(generated, small_dir):
    accounts = table(small_dir, "customer_accounts")
    headers = generated.loc[:, "order_id":"region"].drop_duplicates()
    order_count = math.ceil(len(accounts) * 5009 / 793)
    expected_ids = [
        f"US-{2019 + n % 4}-{100_000 + n}" for n in range(1, order_count + 1)
    ]
    assert sorted(headers.order_id) == sorted(expected_ids)
    assert len(headers.merge(accounts)) == order_count
    assert headers.customer_id.nunique() > 0.98 * len(accounts)
    assert headers.order_date.between(date(2019, 1, 1), date(2022, 12, 31)).all()
    assert_uniform(pd.to_datetime(headers.order_date).dt.year, range(2019, 2023))
    assert headers.postal_code.str.fullmatch("[1-9][0-9]{4}").all()


def test_shipments_and_addresses(generated, small_dir):
    headers = generated.drop_duplicates("order_id")
    modes = table(small_dir, "ship_modes")
    territories = table(small_dir, "territories")
    assert_proportions(
        headers.ship_mode, dict(zip(modes.ship_mode, modes.weight, strict=True))
    )
    ship_days = (
        pd.to_datetime(headers.ship_date) - pd.to_datetime(headers.order_date)
    ).dt.days
    for mode in modes.itertuples():
        expected_days = range(mode.min_days, mode.max_days + 1)
        assert_uniform(ship_days[headers.ship_mode == mode.ship_mode], expected_days)

    assert_uniform(headers.region, territories.region)
    for region, states in territories.groupby("region").state:
        assert_uniform(headers.state[headers.region == region], states)
    for row in headers.merge(territories).itertuples():
        assert row.city in ([f"{row.state} City"] if row.cities is None else row.cities)


def test_order_lines(spark, generated, small_dir):
    products = queries.generate_products(spark, small_dir).toPandas()
    lines = generated.merge(products)
    assert len(lines) == len(generated) == generated.row_id.nunique()
    assert not lines.duplicated(["order_id", "product_id"]).any()
    assert_proportions(lines.groupby("order_id").size(), orders.BASKET_SIZE_WEIGHTS)
    assert_uniform(lines.product_id, products.product_id)
    assert_uniform(lines.quantity, range(1, 15))

    unit_price = lines.sales / lines.quantity
    assert np.allclose(unit_price, unit_price.round(2), rtol=0, atol=1e-9)
    assert unit_price.round(2).between(lines.min_price, lines.max_price).all()
    assert lines.discount.between(0, 0.8).all()
    assert (lines.discount == lines.discount.round(2)).all()
    rarely_clipped = lines[lines.discount_sd.between(0.02, 0.04)]
    assert_standard_normal((rarely_clipped.discount - 0.1) / rarely_clipped.discount_sd)
    undiscounted_margin = lines.profit / lines.sales + 0.7 * lines.discount
    assert_standard_normal((undiscounted_margin - lines.base_margin) / 0.08)


@pytest.mark.parametrize(
    "query", [queries.generate_order_lines, queries.generate_customers]
)
def test_output_is_deterministic_for_a_seed(spark, contrary_spark, awkward_dir, query):
    rows = sorted(collect_tuples(query(spark, awkward_dir)))
    assert all(None not in row for row in rows)
    assert sorted(collect_tuples(query(contrary_spark, awkward_dir))) == rows
    assert sorted(collect_tuples(query(spark, awkward_dir, seed=1))) != rows


def test_customers(spark, medium_dir):
    name_parts = table(medium_dir, "customer_accounts").customer_name.str.findall(
        "[^ ]+"
    )
    customers = queries.generate_customers(spark, medium_dir).toPandas()
    assert sorted(customers.customer_id) == sorted(
        f"CG-{10_000 + n}" for n in range(len(name_parts))
    )
    first_names, last_names = zip(*customers.customer_name.str.split(" "), strict=True)
    assert set(first_names) <= set(name_parts.str[0])
    assert set(last_names) <= set(name_parts.str[-1])
    assert_proportions(
        customers.segment, {"Consumer": 0.52, "Corporate": 0.30, "Home Office": 0.18}
    )


def test_products(spark, awkward_dir):
    tools = queries.generate_products(spark, awkward_dir).where("category = 'Tools'")
    assert column(tools, "product_id") == [
        f"TO-LA-{n}" for n in range(10_037, 10_186, 37)
    ]
    assert column(tools, "product_name") == [f"Lamps Product {n}" for n in range(1, 6)]


def test_generate_lines_raises_on_empty_lookups(spark, empty_dir):
    with pytest.raises(ValueError, match="no accounts"):
        orders.generate_lines(orders.Lookups.read(spark, empty_dir), 1, 42)
