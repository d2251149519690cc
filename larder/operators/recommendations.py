"""Products that a buyer may like, from what all accounts have bought.

The score of a product is how strongly the account leans towards its category
times how much of that category's buyers the product wins. Within a category
all accounts rank products alike, so an account's ten best new products are
among the first ``10 + n`` of each category, where ``n`` is how many of that
category it has bought already. Candidates therefore grow with accounts and
purchases, never with accounts times products, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Purchases that the shop's overall taste counts for against an account's own.
PRIOR_PURCHASES = 5.0


def product_recommendations(lines: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best active products for every known buyer among those it has never bought.

    ``lines`` are completed lines. Categories are told apart without regard to
    case and surrounding spaces. Buyers who own every active product get no row.
    """
    shelf = F.coalesce(F.lower(F.trim("category")), F.lit(""))
    catalogue = products.select("product_id", shelf.alias("shelf"), F.coalesce("is_active", F.lit(False)).alias("active"))
    bought = (
        lines.join(customers.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "product_id")
        .distinct()
        .join(catalogue, "product_id")
    )
    popular = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # Windows over the catalogue: one row per product.
    by_buyers = Window.partitionBy("shelf").orderBy(F.desc("buyers"), "product_id")
    counted = catalogue.join(popular, "product_id", "left").select(
        "product_id", "shelf", "active", (F.coalesce("buyers", F.lit(0)) + 1).alias("buyers")
    )
    shelves = counted.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    ranked = (
        counted.where("active")
        .withColumn("place", F.row_number().over(by_buyers))
        .join(shelves, "shelf")
        .select("product_id", "shelf", "place", (F.col("buyers") / F.col("shelf_buyers")).alias("appeal"))
    )
    # Per buyer: purchases in all, and in each category with the number of active products among them.
    owned = bought.groupBy("customer_id", "shelf").agg(
        F.count(F.lit(1)).alias("own"), F.count_if("active").alias("own_active")
    )
    own = F.map_from_entries(F.collect_list(F.struct("shelf", F.struct("own", "own_active"))))
    tastes = owned.groupBy("customer_id").agg(F.sum("own").alias("total"), own.alias("by_shelf"))
    # One row per category.
    sizes = dict(shelves.collect()) or {"": 1}
    listed = F.array(
        *[
            F.struct(F.lit(name).alias("shelf"), F.lit(size / sum(sizes.values())).alias("share"))
            for name, size in sorted(sizes.items())
        ]
    )
    wishes = tastes.select("customer_id", "total", "by_shelf", F.inline(listed)).select(
        "customer_id",
        "shelf",
        (
            (F.coalesce(F.col("by_shelf")[F.col("shelf")]["own"], F.lit(0)) + PRIOR_PURCHASES * F.col("share"))
            / (F.col("total") + PRIOR_PURCHASES)
        ).alias("leaning"),
        F.explode(
            F.sequence(F.lit(1), (F.coalesce(F.col("by_shelf")[F.col("shelf")]["own_active"], F.lit(0)) + k).cast("int"))
        ).alias("place"),
    )
    pair = ["customer_id", "product_id"]
    new = wishes.join(ranked, ["shelf", "place"]).join(bought.select(pair), pair, "left_anti")
    scored = new.select("customer_id", "product_id", (F.col("leaning") * F.col("appeal")).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "score")
    )
