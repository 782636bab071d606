"""Synthetic order lines. All random values are derived from a hash of the order number."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.hashing import KeyedRandom
from tillbook.operators.ordered import with_row_number
from tillbook.schema import FRACTION, MONEY, ORDER_COLUMNS
from tillbook.sources.extracts import write_raw_csv
from tillbook.sources.storage import materialize
from tillbook.sources.tables import read_table
from tillbook.synthetic import dimensions

# Simulation parameters.
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2022, 12, 31)
ORDERS, PER_ACCOUNTS = 5_009, 793
BASKET_SIZE_WEIGHTS = {1: 0.45, 2: 0.30, 3: 0.15, 4: 0.07, 5: 0.03}
MAX_QUANTITY = 14
MEAN_DISCOUNT, MAX_DISCOUNT = 0.10, 0.8
MARGIN_STDDEV = 0.08
DISCOUNT_MARGIN_PENALTY = 0.7

# Row limit for the terms, ship mode and territory lookups, which are copied to every task.
MAX_PARAMETER_ROWS = 10_000


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for order generation. Each field has the schema of the same-named table."""

    customer_accounts: DataFrame
    subcategory_terms: DataFrame
    ship_modes: DataFrame
    territories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        """Read the four lookup tables from ``data_dir``."""
        return cls(*[read_table(spark, data_dir, field.name) for field in fields(cls)])


def estimate_order_count(num_accounts: int) -> int:
    """Return the expected order count for ``num_accounts`` accounts, rounded up."""
    return -(-num_accounts * ORDERS // PER_ACCOUNTS)


def generate_raw_csv(
    lookups: Lookups, num_orders: int, seed: int, output_dir: str
) -> None:
    """Overwrite ``output_dir`` with lines for ``num_orders`` orders, as raw CSV for cleaning."""
    write_raw_csv(generate_lines(lookups, num_orders, seed), output_dir)


def generate_lines(lookups: Lookups, num_orders: int, seed: int) -> DataFrame:
    """Generate typed order lines for ``num_orders`` orders.

    Row IDs are unique but not contiguous, so each order's lines can be numbered independently.
    """
    rng = KeyedRandom(seed, "n")
    orders_df = _with_customers(lookups.customer_accounts, num_orders, rng)
    orders_df = _with_shipment(orders_df, lookups.ship_modes, rng)
    orders_df = _with_address(orders_df, lookups.territories, rng)
    lines_df = _with_products(orders_df, lookups.subcategory_terms, rng)
    n = F.col("n")
    return (
        _with_amounts(lines_df, KeyedRandom(seed, "n", "slot"))
        .withColumn("row_id", (n - 1) * max(BASKET_SIZE_WEIGHTS) + F.col("slot") + 1)
        .withColumn(
            "order_id", F.concat_ws("-", F.lit("US"), 2019 + n % 4, 100_000 + n)
        )
        .select(*ORDER_COLUMNS)
    )


def _with_customers(
    accounts_df: DataFrame, num_orders: int, rng: KeyedRandom
) -> DataFrame:
    """Generate one row per order with a uniformly sampled customer account.

    The accounts table can be large, so it is joined by row number. Uniform keys avoid skew.
    """
    observation = Observation()
    numbered_df = with_row_number(accounts_df, "lot", ["customer_id"])
    lookup_df = materialize(
        numbered_df.observe(observation, F.count("*").alias("rows")), "accounts"
    )
    num_accounts = observation.get["rows"]
    if num_orders and not num_accounts:
        raise ValueError("There are no accounts to place the orders")
    account_index = rng.integer("account", 1, max(num_accounts, 1))
    orders_df = dimensions.numbers(accounts_df.sparkSession, num_orders)
    return orders_df.withColumn("lot", account_index).join(lookup_df, "lot")


def _with_shipment(
    orders_df: DataFrame, ship_modes_df: DataFrame, rng: KeyedRandom
) -> DataFrame:
    modes = sorted(_collect_validated_parameters(ship_modes_df, "ship modes"))
    mode_index = rng.weighted(
        "ship mode", {index: mode.weight for index, mode in enumerate(modes)}
    )

    def get_mode_field(name: str) -> Column:
        return F.get(F.lit([mode[name] for mode in modes]), mode_index)

    day_offset = rng.integer("order date", 0, (LAST_DAY - FIRST_DAY).days)
    lead_days = rng.integer(
        "lead days", get_mode_field("min_days"), get_mode_field("max_days")
    )
    return orders_df.withColumns(
        {
            "ship_mode": get_mode_field("ship_mode"),
            "order_date": F.date_add(F.lit(FIRST_DAY), day_offset.cast("int")),
            "ship_date": F.date_add(
                F.lit(FIRST_DAY), (day_offset + lead_days).cast("int")
            ),
        }
    )


def _with_address(
    orders_df: DataFrame, territories_df: DataFrame, rng: KeyedRandom
) -> DataFrame:
    _collect_validated_parameters(territories_df, "territories")
    by_region = territories_df.coalesce(1).groupBy("region")
    regions_df = by_region.agg(
        _collect_sorted_structs("state", "country", "cities").alias("states")
    )
    sampled_city = F.when(
        F.size("place.cities") > 0, rng.element("city", F.col("place.cities"))
    )
    return (
        orders_df.withColumn(
            "regions", regions_df.agg(_collect_sorted_structs("*")).scalar()
        )
        .withColumn("area", rng.element("region", F.col("regions")))
        .withColumn("place", rng.element("state", F.col("area.states")))
        .select(
            *orders_df.columns,
            "area.region",
            "place.state",
            "place.country",
            F.coalesce(sampled_city, F.concat("place.state", F.lit(" City"))).alias(
                "city"
            ),
            rng.integer("postal code", 10_000, 99_999)
            .cast("string")
            .alias("postal_code"),
        )
    )


def _with_products(
    orders_df: DataFrame, terms_df: DataFrame, rng: KeyedRandom
) -> DataFrame:
    """Explode each order into one row per basket position (``slot``) with a sampled product.

    Floyd's algorithm samples uniformly without replacement using one draw per slot: the index range
    grows by one per slot, and a duplicate draw is replaced by the highest index in the range.
    """
    num_products = (
        len(_collect_validated_parameters(terms_df, "sub-category terms"))
        * dimensions.PRODUCTS_PER_SUBCATEGORY
    )
    products_df = dimensions.products(terms_df.coalesce(1))
    basket_size, samples = F.col("size"), []
    baskets_df = orders_df.withColumn(
        "size", rng.weighted("basket size", BASKET_SIZE_WEIGHTS)
    )
    initial_max_index = num_products - basket_size
    for slot in range(max(BASKET_SIZE_WEIGHTS)):
        candidate = rng.integer(f"product {slot}", 0, initial_max_index + slot)
        sample = F.when(candidate.isin(samples), initial_max_index + slot).otherwise(
            candidate
        )
        baskets_df = baskets_df.withColumn(f"pick_{slot}", sample.cast("int"))
        samples.append(F.col(f"pick_{slot}"))
    return (
        baskets_df.select(
            "*",
            F.posexplode(F.slice(F.array(*samples), 1, basket_size)).alias(
                "slot", "pick"
            ),
        )
        .withColumn(
            "product",
            F.get(products_df.agg(_collect_sorted_structs("*")).scalar(), "pick"),
        )
        .select(*orders_df.columns, "slot", "product.*")
    )


def _with_amounts(lines_df: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Add quantity, sales, discount and profit. The discount reduces the margin but not sales."""

    def to_cents(column_name: str) -> Column:
        return (F.col(column_name) * 100).cast("bigint")

    price_cents = rng.integer("price", to_cents("min_price"), to_cents("max_price"))
    raw_discount = rng.normal("discount", MEAN_DISCOUNT, F.col("discount_sd"))
    discount = F.round(
        F.least(F.greatest(raw_discount, F.lit(0.0)), F.lit(MAX_DISCOUNT)), 2
    )
    pre_discount_margin = rng.normal("margin", F.col("base_margin"), MARGIN_STDDEV)
    margin = pre_discount_margin - F.col("discount") * DISCOUNT_MARGIN_PENALTY
    return (
        lines_df.withColumn("quantity", rng.integer("quantity", 1, MAX_QUANTITY))
        .withColumn(
            "sales",
            ((price_cents * F.col("quantity")).cast("decimal(18,0)") / 100).cast(MONEY),
        )
        .withColumn("discount", discount.cast(FRACTION))
        .withColumn("profit", (F.col("sales") * margin).cast(MONEY))
    )


def _collect_validated_parameters(lookup_df: DataFrame, lookup_name: str) -> list[Row]:
    rows = lookup_df.take(MAX_PARAMETER_ROWS + 1)
    if not 0 < len(rows) <= MAX_PARAMETER_ROWS:
        raise ValueError(f"Expected 1 to {MAX_PARAMETER_ROWS:,} rows of {lookup_name}")
    return rows


def _collect_sorted_structs(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))
