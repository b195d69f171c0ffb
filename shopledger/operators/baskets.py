"""Products that customers buy on the same day, for shelf placement and joint offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET = ["customer_id", "sale_date"]


def basket_products(sales: DataFrame) -> DataFrame:
    """customer_id, sale_date and product_id, once each; walk-in sales have no customer and form no basket."""
    return sales.where("customer_id is not null").select(*BASKET, "product_id").distinct()


def products_bought_together(products: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance (``lift``).

    ``products`` has the rows of :func:`basket_products`; it is read several times, so pass a
    stored table. Baskets meet themselves by an equi-join, and pairs are summed within each
    task before they are shuffled. No row is left out: one basket of n products gives
    n * (n - 1) / 2 pairs, which the result must hold anyway.
    """
    end = lambda name: products.select(*BASKET, F.col("product_id").alias(name))
    pairs = end("product_a").join(end("product_b"), BASKET).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    held = products.groupBy("product_id").agg(F.count("*").alias("n"))
    of = lambda name: held.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"baskets_{name}"))
    total = products.select(*BASKET).distinct().agg(F.count("*")).scalar()
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(of("a"), "product_a").join(of("b"), "product_b")
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", (F.col("baskets").cast("double") * total / by_chance).alias("lift"))
    )
