"""Bulk loads: registrations and headers added from ordered request batches.

Each operator takes the current ``Snapshot`` and the typed requests of one
procedure (``carechain.sources.call_log.requests``) and returns the next
snapshot plus one outcome row per request (seq, applied).  The result equals
applying the requests one at a time in increasing seq: a refused request
claims nothing, so among the requests that pass every order-free check the
lowest seq per key wins and the later ones find the key taken.

Plan shape: semi/anti joins against the parents and the existing keys, then
``row_number`` over the requests of one key (requests only, never the table),
then the new rows are appended to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions.columns import is_doctor, money4
from carechain.sources.tables import Snapshot


def _flag(df: DataFrame, keys: DataFrame, on, name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's ``on`` columns appear in ``keys``."""
    tagged = keys.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(tagged, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def first_valid_per_key(reqs: DataFrame, key: list[str], valid: str = "valid") -> DataFrame:
    """Mark ``applied``: the lowest-seq valid request of each key."""
    w = Window.partitionBy(*key, valid).orderBy("seq")
    return reqs.withColumn("applied", F.col(valid) & (F.row_number().over(w) == 1))


def outcomes(reqs: DataFrame) -> DataFrame:
    return reqs.select("seq", F.coalesce("applied", F.lit(False)).alias("applied"))


def create_zero_inventory(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Add stock rows (business, product, 0) for pairs with none; the site and product must exist."""
    r = reqs.select("seq", F.col("business").alias("inventory_business"), "product_id")
    r = _flag(r, s.inventory.select(F.col("owner").alias("inventory_business")), ["inventory_business"], "site")
    r = _flag(r, s.product.select(F.col("id").alias("product_id")), ["product_id"], "known")
    r = _flag(r, s.stock, ["inventory_business", "product_id"], "taken")
    r = r.withColumn("valid", F.col("site") & F.col("known") & ~F.col("taken"))
    r = first_valid_per_key(r, ["inventory_business", "product_id"])
    added = r.filter("applied").select("inventory_business", "product_id", F.lit(0).cast("bigint").alias("quantity"))
    return s.append(stock=added), outcomes(r)


def add_usage_log(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Add usage log headers; the doctor must be a doctor and the timestamp valid when given."""
    docs = s.app_user.filter(is_doctor("user_type")).select(F.col("username").alias("doctor"))
    r = reqs.select("seq", F.col("usage_log_id").alias("id"), "doctor", "timestamp_value", "timestamp_ok")
    r = _flag(r, docs, ["doctor"], "is_doc")
    r = _flag(r, s.usage_log.select("id"), ["id"], "taken")
    r = r.withColumn("valid", F.col("id").isNotNull() & ~F.col("taken")
                     & (F.col("doctor").isNull() | F.col("is_doc")) & F.col("timestamp_ok"))
    r = first_valid_per_key(r, ["id"])
    added = r.filter("applied").select("id", "doctor", F.col("timestamp_value").alias("logged_at"))
    return s.append(usage_log=added), outcomes(r)


def add_transaction(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Add purchase headers; the hospital must be a hospital and the date valid when given."""
    hospitals = s.business.filter(F.col("business_type") == "Hospital").select(F.col("name").alias("hospital"))
    r = reqs.select("seq", F.col("transaction_id").alias("id"), "hospital", "date_value", "date_ok")
    r = _flag(r, hospitals, ["hospital"], "is_hosp")
    r = _flag(r, s.purchase.select("id"), ["id"], "taken")
    r = r.withColumn("valid", F.col("id").isNotNull() & ~F.col("taken")
                     & (F.col("hospital").isNull() | F.col("is_hosp")) & F.col("date_ok"))
    r = first_valid_per_key(r, ["id"])
    added = r.filter("applied").select("id", "hospital", F.col("date_value").alias("purchase_date"))
    return s.append(purchase=added), outcomes(r)


def add_product(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Add products; colour and type are stored exactly as given."""
    r = reqs.select("seq", F.col("product_id").alias("id"), F.col("color").alias("name_color"), "name_type")
    r = _flag(r, s.product.select("id"), ["id"], "taken")
    r = r.withColumn("valid", F.col("id").isNotNull() & ~F.col("taken"))
    r = first_valid_per_key(r, ["id"])
    added = r.filter("applied").select("id", "name_color", "name_type")
    return s.append(product=added), outcomes(r)


def add_catalog_item(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """List products at a price (4 places, half up); capacity is not enforced, no stock is created."""
    makers = s.business.filter(F.col("business_type") == "Manufacturer").select(
        F.col("name").alias("manufacturer"))
    r = reqs.select("seq", "manufacturer", "product_id", "price_value", "price_ok")
    r = _flag(r, makers, ["manufacturer"], "is_maker")
    r = _flag(r, s.product.select(F.col("id").alias("product_id")), ["product_id"], "known")
    r = _flag(r, s.catalog_item, ["manufacturer", "product_id"], "taken")
    r = r.withColumn("valid", F.col("is_maker") & F.col("known") & ~F.col("taken") & F.col("price_ok")
                     & (F.col("price_value").isNull() | money4(F.col("price_value")).isNotNull()))
    r = first_valid_per_key(r, ["manufacturer", "product_id"])
    added = r.filter("applied").select("manufacturer", "product_id", money4(F.col("price_value")).alias("price"))
    return s.append(catalog_item=added), outcomes(r)


def add_business(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Register businesses with their storage site and hospital or manufacturer details."""
    hosp = F.col("business_type") == "Hospital"
    maker = F.col("business_type") == "Manufacturer"
    r = _flag(reqs, s.business.select("name"), ["name"], "taken")
    budget_fits = F.col("budget_value").isNull() | money4(F.col("budget_value")).isNotNull()
    numbers_ok = F.when(hosp, F.col("max_doctors_ok") & F.col("budget_ok") & budget_fits).when(
        maker, F.col("catalog_capacity_ok")).otherwise(F.lit(False))
    r = r.withColumn("valid", F.col("name").isNotNull() & ~F.col("taken")
                     & F.coalesce(hosp | maker, F.lit(False)) & numbers_ok)
    r = first_valid_per_key(r, ["name"])
    accepted = r.filter("applied")
    businesses = accepted.select(
        "name", "business_type", F.col("street").alias("address_street"), F.col("city").alias("address_city"),
        F.col("state").alias("address_state"), F.col("zip").alias("address_zip"),
        F.when(hosp, F.col("max_doctors_value").cast("int")).alias("max_doctors"),
        F.when(hosp, money4(F.col("budget_value"))).alias("budget"),
        F.when(maker, F.col("catalog_capacity_value").cast("int")).alias("catalog_capacity"))
    sites = accepted.select(
        F.col("name").alias("owner"), F.col("inventory_street").alias("address_street"),
        F.col("inventory_city").alias("address_city"), F.col("inventory_state").alias("address_state"),
        F.col("inventory_zip").alias("address_zip"))
    sites = sites.join(s.inventory.select("owner"), "owner", "left_anti")
    return s.append(business=businesses, inventory=sites), outcomes(r)


def add_user(s: Snapshot, reqs: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Register users with their password digest (requests hold no plain text) and their doctor and admin roles."""
    doc = is_doctor("user_type")
    adm = F.coalesce(F.col("user_type").contains("Admin"), F.lit(False))
    hospitals = s.business.filter(F.col("business_type") == "Hospital").select(
        F.col("name").alias("working_hospital"))
    r = _flag(reqs, s.app_user.select("username"), ["username"], "taken")
    r = _flag(r, hospitals, ["working_hospital"], "hosp_ok")
    r = _flag(r, s.business.select(F.col("name").alias("managing_business")), ["managing_business"], "biz_ok")
    r = r.withColumn("valid", F.col("username").isNotNull() & ~F.col("taken")
                     & (~doc | F.col("working_hospital").isNull() | F.col("hosp_ok"))
                     & (~adm | F.col("managing_business").isNull() | F.col("biz_ok")))
    r = first_valid_per_key(r, ["username"])
    added = r.filter("applied").select(
        "username", "email", "password", "fname", "lname", "user_type",
        F.when(doc, F.col("working_hospital")).alias("doctor_hospital"),
        F.lit(None).cast("string").alias("doctor_manager"),
        F.when(adm, F.col("managing_business")).alias("admin_business"))
    return s.append(app_user=added), outcomes(r)


def _calls_sql(proc: str, n_args: int) -> str:
    return f"(SELECT DISTINCT seq, args FROM call_log WHERE proc_name = '{proc}' AND len(args) = {n_args})"


_DUCK_DOCTORS = "(SELECT username FROM app_user WHERE coalesce(contains(user_type, 'Doctor'), false))"

# DuckDB statements of the loads: the first valid request per key wins.
ADD_PRODUCT_SQL = f"""
WITH v AS (SELECT seq, args[1] AS id, args[2] AS c, args[3] AS t FROM {_calls_sql('add_product', 3)} r
           WHERE args[1] IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = r.args[1])),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM v)
SELECT id, name_color, name_type FROM product UNION ALL SELECT id, c, t FROM w WHERE rn = 1
"""

CREATE_ZERO_INVENTORY_SQL = f"""
WITH v AS (SELECT DISTINCT args[1] AS b, args[2] AS p FROM {_calls_sql('create_zero_inventory', 2)} r
           WHERE args[1] IN (SELECT owner FROM inventory) AND args[2] IN (SELECT id FROM product)
             AND NOT EXISTS (SELECT 1 FROM stock s WHERE s.inventory_business = r.args[1]
                             AND s.product_id = r.args[2]))
SELECT * FROM stock UNION ALL SELECT b, p, CAST(0 AS BIGINT) FROM v
"""

ADD_TRANSACTION_SQL = f"""
WITH v AS (SELECT seq, args[1] AS id, args[2] AS h, args[3] AS d FROM {_calls_sql('add_transaction', 3)} r
           WHERE args[1] IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase p WHERE p.id = r.args[1])
             AND (args[2] IS NULL OR args[2] IN (SELECT name FROM business WHERE business_type = 'Hospital'))
             AND (args[3] IS NULL OR (regexp_full_match(trim(args[3]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                      AND TRY_CAST(trim(args[3]) AS DATE) IS NOT NULL))),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM v)
SELECT id, hospital, purchase_date FROM purchase
UNION ALL SELECT id, h, TRY_CAST(trim(d) AS DATE) FROM w WHERE rn = 1
"""

ADD_USAGE_LOG_SQL = f"""
WITH v AS (SELECT seq, args[1] AS id, args[2] AS doc, args[3] AS t FROM {_calls_sql('add_usage_log', 3)} r
           WHERE args[1] IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usage_log l WHERE l.id = r.args[1])
             AND (args[2] IS NULL OR args[2] IN {_DUCK_DOCTORS})
             AND (args[3] IS NULL OR (regexp_full_match(trim(args[3]),
                                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                      AND TRY_STRPTIME(trim(args[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL))),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM v)
SELECT id, doctor, logged_at FROM usage_log
UNION ALL SELECT id, doc, TRY_STRPTIME(trim(t), '%Y-%m-%d %H:%M:%S') FROM w WHERE rn = 1
"""

ADD_CATALOG_ITEM_SQL = f"""
WITH v AS (SELECT seq, args[1] AS m, args[2] AS p, args[3] AS price FROM {_calls_sql('add_catalog_item', 3)} r
           WHERE args[1] IN (SELECT name FROM business WHERE business_type = 'Manufacturer')
             AND args[2] IN (SELECT id FROM product)
             AND NOT EXISTS (SELECT 1 FROM catalog_item c WHERE c.manufacturer = r.args[1]
                             AND c.product_id = r.args[2])
             AND (args[3] IS NULL OR regexp_full_match(trim(args[3]), '[+-]?[0-9]+(\\.[0-9]+)?'))),
w AS (SELECT *, row_number() OVER (PARTITION BY m, p ORDER BY seq) AS rn FROM v)
SELECT * FROM catalog_item
UNION ALL SELECT m, p, CAST(round(TRY_CAST(trim(price) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)) FROM w WHERE rn = 1
"""
