"""Built-in sample lookups for generating data without any input tables."""

from decimal import Decimal

from pyspark.sql import SparkSession

from tillbook.schema import TABLE_SCHEMAS, TEXT, build_schema
from tillbook.sources.tables import create_local_dataframe
from tillbook.synthetic import dimensions
from tillbook.synthetic.orders import Lookups

CUSTOMER_NAMES = (
    "Amara Okafor",
    "Bruno Castellan",
    "Chiara Lindqvist",
    "Dmitri Halloran",
    "Elif Nakamura",
    "Farid Westbrook",
    "Greta Oyelaran",
    "Hugo Marchetti",
    "Imani Kowalczyk",
    "Jonas Thibodeau",
    "Keiko Abernathy",
    "Lucan Verhoeven",
)

# ID prefix, category, sub-category, min and max price, discount standard deviation and base margin.
SUBCATEGORY_TERMS = (
    ("HOM-DE", "Home", "Desks", Decimal(85), Decimal(560), 0.13, 0.02),
    ("HOM-RU", "Home", "Rugs", Decimal(25), Decimal(240), 0.06, 0.27),
    ("STA-NO", "Stationery", "Notebooks", Decimal(2), Decimal(18), 0.02, 0.41),
    ("STA-PE", "Stationery", "Pens", Decimal(1), Decimal(12), 0.02, 0.36),
    ("ELE-HE", "Electronics", "Headphones", Decimal(19), Decimal(290), 0.07, 0.21),
    ("ELE-MO", "Electronics", "Monitors", Decimal(120), Decimal(950), 0.09, 0.16),
)

# Ship mode, share of orders, and min and max lead time in days.
SHIP_MODES = (
    ("Ground", 0.65, 4, 8),
    ("Express", 0.25, 2, 3),
    ("Overnight", 0.10, 1, 1),
)

# State, region, country and cities.
TERRITORIES = (
    ("Oregon", "West", "United States", ["Portland", "Eugene", "Bend"]),
    ("Idaho", "West", "United States", None),
    ("Maine", "East", "United States", ["Portland", "Bangor"]),
    ("Iowa", "Central", "United States", ["Des Moines", "Ames"]),
    ("Kentucky", "South", "United States", ["Louisville", "Lexington"]),
)


def build_starter_lookups(spark: SparkSession, num_accounts: int, seed: int) -> Lookups:
    """Build the sample lookup tables with ``num_accounts`` synthetic customers."""
    names_df = create_local_dataframe(
        spark, zip(CUSTOMER_NAMES), build_schema(customer_name=TEXT)
    )
    return Lookups(
        customer_accounts=dimensions.customers(names_df, num_accounts, seed),
        subcategory_terms=create_local_dataframe(
            spark, SUBCATEGORY_TERMS, TABLE_SCHEMAS["subcategory_terms"]
        ),
        ship_modes=create_local_dataframe(
            spark, SHIP_MODES, TABLE_SCHEMAS["ship_modes"]
        ),
        territories=create_local_dataframe(
            spark, TERRITORIES, TABLE_SCHEMAS["territories"]
        ),
    )
