"""What buying elsewhere would have saved, and how stock, purchases and usage add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.plans.facts import doctor_usage, priced_lines
from carechain.sources.tables import Snapshot


def _size(quantity: Column) -> Column:
    """Binary digits of a quantity; 0 for none and for returns."""
    return F.when(quantity <= 0, 0).otherwise(F.length(F.bin(quantity)))


def best_offers(s: Snapshot) -> DataFrame:
    """(product_id, size, above, up_to, best): the lowest price at which ``above`` < quantity <= ``up_to`` can be had.

    An offer counts only if it is cheaper than all with at least its stock.  The others are never the best, and what is left
    has one offer for every quantity.  Each is listed under the ``size`` of the quantities it serves.
    """
    offers = s.catalog_item.filter("price > 0").join(
        s.stock.select(F.col("inventory_business").alias("manufacturer"), "product_id", F.col("quantity").alias("up_to")), ["manufacturer", "product_id"])
    offers = offers.groupBy("product_id", "up_to").agg(F.min("price").alias("best"))
    more_stock = Window.partitionBy("product_id").orderBy(F.desc("up_to"))
    cheaper = offers.withColumn("others", F.min("best").over(more_stock.rowsBetween(Window.unboundedPreceding, -1))).filter("others IS NULL OR best < others")
    ranges = cheaper.withColumn("above", F.lead("up_to").over(more_stock))
    first = F.when(F.col("above").isNull(), 0).otherwise(_size(F.col("above") + 1))
    return ranges.select("product_id", "above", "up_to", "best", F.explode(F.sequence(first, _size(F.col("up_to")))).alias("size"))


def sourcing_savings(s: Snapshot) -> DataFrame:
    """Per hospital and product: what its purchase lines cost, and what the cheapest able manufacturer would have charged.

    Every priced line is judged alone: any manufacturer that lists the product above 0 and holds the line's quantity could
    have filled it.  Lines are aggregated by quantity first, then each finds its one offer.
    """
    lines = priced_lines(s).filter("price IS NOT NULL").groupBy("hospital", "product_id", "quantity", "price").agg(F.count(F.lit(1)).alias("n"))
    lines = lines.withColumn("size", _size(F.col("quantity")))
    offers = best_offers(s).withColumnRenamed("product_id", "offered")
    fits = ((F.col("product_id") == F.col("offered")) & (lines["size"] == offers["size"]) & (F.col("quantity") <= F.col("up_to"))
            & (F.col("above").isNull() | (F.col("quantity") > F.col("above"))))
    units = (F.col("quantity") * F.col("n")).cast("decimal(19,0)")

    def total(price: Column) -> Column:
        return F.sum((price * units).cast("decimal(38,4)")).cast("decimal(38,4)")

    sums = lines.join(offers, fits, "left").groupBy("hospital", "product_id").agg(
        F.sum(F.col("quantity") * F.col("n")).alias("units"), total(F.col("price")).alias("current_cost"), total(F.least("price", "best")).alias("best_cost"))
    return sums.withColumn("saving", (F.col("current_cost") - F.col("best_cost")).cast("decimal(38,4)"))


def hospital_stock_reconciliation(s: Snapshot) -> DataFrame:
    """Per hospital and product: units bought, used and held, and what purchases and usage leave unexplained."""
    hospitals = s.business.filter("business_type = 'Hospital'").select(F.col("name").alias("hospital"))
    kinds = ("bought", "used", "held")
    parts = (
        s.purchase_item.join(s.purchase.select(F.col("id").alias("transaction_id"), "hospital"), "transaction_id"),
        doctor_usage(s).withColumnRenamed("doctor_hospital", "hospital"),
        s.stock.withColumnRenamed("inventory_business", "hospital"))
    rows = None
    for kind, part in zip(kinds, parts):
        part = part.select("hospital", "product_id", *[(F.col("quantity") if k == kind else F.lit(0).cast("long")).alias(k) for k in kinds])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("hospital", "product_id").agg(*[F.sum(k).alias(k) for k in kinds]).join(hospitals, "hospital", "left_semi").withColumn(
        "unexplained", F.col("held") - (F.col("bought") - F.col("used")))


# The same in DuckDB, comparing every line with every offer of its product.
SOURCING_SAVINGS_SQL = """
WITH l AS (SELECT p.hospital, i.product_id, i.quantity, c.price FROM purchase_item i JOIN purchase p ON p.id = i.transaction_id
           JOIN catalog_item c ON c.manufacturer = i.manufacturer AND c.product_id = i.product_id WHERE c.price IS NOT NULL),
o AS (SELECT c.product_id, c.price, s.quantity FROM catalog_item c
      JOIN stock s ON s.inventory_business = c.manufacturer AND s.product_id = c.product_id WHERE c.price > 0),
b AS (SELECT l.*, least(l.price, coalesce((SELECT min(o.price) FROM o WHERE o.product_id = l.product_id AND o.quantity >= l.quantity), l.price)) AS best FROM l)
SELECT hospital, product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price * quantity) AS DECIMAL(38,4)) AS current_cost,
       CAST(sum(best * quantity) AS DECIMAL(38,4)) AS best_cost, CAST(sum((price - best) * quantity) AS DECIMAL(38,4)) AS saving
FROM b GROUP BY hospital, product_id
"""

HOSPITAL_STOCK_RECONCILIATION_SQL = """
WITH r AS (
  SELECT p.hospital, i.product_id, i.quantity AS b, 0 AS u, 0 AS h FROM purchase_item i JOIN purchase p ON p.id = i.transaction_id
  UNION ALL SELECT a.doctor_hospital, e.product_id, 0, e.quantity, 0 FROM usage_log_entry e JOIN usage_log l ON l.id = e.usage_log_id
  JOIN app_user a ON a.username = l.doctor AND contains(a.user_type, 'Doctor')
  UNION ALL SELECT inventory_business, product_id, 0, 0, quantity FROM stock)
SELECT hospital, product_id, CAST(sum(b) AS BIGINT) AS bought, CAST(sum(u) AS BIGINT) AS used, CAST(sum(h) AS BIGINT) AS held,
       CAST(sum(h) - (sum(b) - sum(u)) AS BIGINT) AS unexplained
FROM r WHERE hospital IN (SELECT name FROM business WHERE business_type = 'Hospital') GROUP BY hospital, product_id
"""
