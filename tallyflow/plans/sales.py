"""Sales: the highest-priced products of each category of a loaded sales table.

``product_prices`` rows are (``product_name``, ``category``, ``price``). Categories compare
exactly; a NULL category is one group of its own. The ``run_`` job loads tab-separated
files into a catalog table first, then ranks with SQL over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sources.catalog import create_delimited_table, load_overwrite
from tallyflow.sources.tables import read_table

def top_priced(sales: DataFrame, n: int = 3) -> DataFrame:
    """``(category, rank, product_name, price)``: the first ``n`` rows per category by price."""
    ranked = top_n_per_group(sales, ["category"], [F.desc_nulls_last("price"), F.asc("product_name")], n)
    return ranked.select("category", F.col("rank").cast("int"), "product_name", "price")


def top_sales_per_category(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return top_priced(read_table(spark, tables_dir, "product_prices"), n)


TOP_SALES_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, product_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, product_name) AS rank
  FROM product_prices) WHERE rank <= 3
"""


def run_top_sales(
    spark: SparkSession, sales_files: str, location: str, table: str = "sales", n: int = 3
) -> DataFrame:
    """Job: (re)create ``table`` over tab-separated ``name TAB category TAB price`` text at
    ``location``, replace its contents from ``sales_files``, and rank it with SQL."""
    create_delimited_table(spark, table, "product_name STRING, category STRING, price INT", location)
    load_overwrite(spark, table, sales_files)
    return spark.sql(
        f"""
        SELECT category, CAST(rank AS INT) AS rank, product_name, price FROM (
          SELECT product_name, category, price,
                 row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, product_name) AS rank
          FROM {table}) ranked
        WHERE rank <= :n
        """,
        args={"n": n},
    )
