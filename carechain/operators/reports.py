"""The twelve supply-chain reports, and their all-at-once batch forms.

Each report is a function of a ``Snapshot`` (plus its arguments) returning a
DataFrame.  Money is the current catalog price times the stored quantity,
rounded half up to 2 places after summing.  Parameterised reports are thin
filters over their batch form: Catalyst pushes the filter through the
aggregate and the joins down to the Parquet scan, so one plan serves both.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; it serves as an independent check of the Spark plan.  The
parameterised ones read their arguments from the latest call of the report in
``call_log``, as the report jobs in ``carechain.jobs`` do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions.columns import contains_pattern, div_round2, is_admin, is_doctor, like_pattern, round2
from carechain.plans.facts import doctor_usage, doctors, priced_lines
from carechain.sources.tables import Snapshot

# Shared DuckDB fragment: priced purchase lines.
PRICED_LINES_SQL = """
SELECT pi.transaction_id, p.hospital, p.purchase_date, pi.manufacturer, pi.product_id,
       pi.quantity, c.price, CAST(c.price * pi.quantity AS DECIMAL(38,4)) AS amount
FROM purchase_item pi
JOIN purchase p ON p.id = pi.transaction_id
JOIN catalog_item c ON c.manufacturer = pi.manufacturer AND c.product_id = pi.product_id
"""


def _latest_args_sql(proc: str) -> str:
    return f"(SELECT max_by(args, seq) AS a FROM call_log WHERE proc_name = '{proc}')"


# ---------------------------------------------------------------- purchases

def priced_purchase_lines(s: Snapshot) -> DataFrame:
    """Every purchase line with its header, current catalog price and amount."""
    return priced_lines(s)


PRICED_PURCHASE_LINES_SQL = PRICED_LINES_SQL


def all_hospital_transactions(s: Snapshot) -> DataFrame:
    """Spend per (purchase, manufacturer) for every purchase with priced lines."""
    return (priced_lines(s)
            .groupBy(F.col("transaction_id").alias("id"), "manufacturer")
            .agg(F.first("hospital").alias("hospital"),
                 round2(F.sum("amount")).alias("total_price"),
                 F.first("purchase_date").alias("date"))
            .select("id", "manufacturer", "hospital", "total_price", "date"))


ALL_HOSPITAL_TRANSACTIONS_SQL = f"""
SELECT transaction_id AS id, manufacturer, any_value(hospital) AS hospital,
       round(sum(amount), 2) AS total_price, any_value(purchase_date) AS date
FROM ({PRICED_LINES_SQL}) GROUP BY transaction_id, manufacturer
"""


def hospital_transactions_report(s: Snapshot, hospital: str | None, sort_by: str | None = "",
                                 sort_direction: str | None = "") -> DataFrame:
    """One hospital's spend per purchase and manufacturer, optionally sorted.

    Sorted only when both ``sort_by`` ('id' or 'date') and ``sort_direction``
    ('ASC' or 'DESC') are given; ties go by id, then manufacturer.
    """
    lines = priced_lines(s).filter(F.col("hospital") == F.lit(hospital))
    out = (lines.groupBy(F.col("transaction_id").alias("id"), "manufacturer")
           .agg(F.first("hospital").alias("hospital"),
                round2(F.sum("amount")).alias("total_price"),
                F.first("purchase_date").alias("date"))
           .select("id", "manufacturer", "hospital", "total_price", "date"))
    if sort_by and sort_direction and sort_by in ("id", "date") and sort_direction in ("ASC", "DESC"):
        key = F.col(sort_by)
        key = key.asc_nulls_first() if sort_direction == "ASC" else key.desc_nulls_last()
        out = out.orderBy(key, F.col("id").asc(), F.col("manufacturer").asc())
    return out


HOSPITAL_TRANSACTIONS_REPORT_SQL = f"""
SELECT t.* FROM ({ALL_HOSPITAL_TRANSACTIONS_SQL}) t, {_latest_args_sql('hospital_transactions_report')} a
WHERE t.hospital = a.a[1]
"""


def all_manufacturer_transactions(s: Snapshot) -> DataFrame:
    """Cost and units per (manufacturer, purchase) over priced lines."""
    return (priced_lines(s)
            .groupBy("manufacturer", F.col("transaction_id").alias("id"))
            .agg(F.first("hospital").alias("hospital"), F.first("purchase_date").alias("date"),
                 round2(F.sum("amount")).alias("cost"), F.sum("quantity").alias("total_count")))


ALL_MANUFACTURER_TRANSACTIONS_SQL = f"""
SELECT manufacturer, transaction_id AS id, any_value(hospital) AS hospital,
       any_value(purchase_date) AS date, round(sum(amount), 2) AS cost,
       CAST(sum(quantity) AS BIGINT) AS total_count
FROM ({PRICED_LINES_SQL}) GROUP BY manufacturer, transaction_id
"""


def manufacturer_transaction_report(s: Snapshot, manufacturer: str | None) -> DataFrame:
    """Per purchase: cost and units of one manufacturer's priced lines."""
    return (all_manufacturer_transactions(s)
            .filter(F.col("manufacturer") == F.lit(manufacturer))
            .select("id", "hospital", "date", "cost", "total_count"))


MANUFACTURER_TRANSACTION_REPORT_SQL = f"""
SELECT t.id, t.hospital, t.date, t.cost, t.total_count
FROM ({ALL_MANUFACTURER_TRANSACTIONS_SQL}) t, {_latest_args_sql('manufacturer_transaction_report')} a
WHERE t.manufacturer = a.a[1]
"""


def _header_copies(s: Snapshot) -> DataFrame:
    """Every purchase and its hospital once, with the number of such headers, dealt out by purchase."""
    return (s.purchase.select(F.col("id").alias("transaction_id"), "hospital").repartition("transaction_id")
            .groupBy("transaction_id", "hospital").agg(F.count(F.lit(1)).alias("copies")))


def hospital_total_expenditure(s: Snapshot) -> DataFrame:
    """Per purchasing hospital: rounded spend, purchases with priced lines, average cost.

    The average divides the already rounded total by the purchase count and
    rounds again, half up.
    """
    listings = s.catalog_item.select("manufacturer", "product_id", "price")
    # Lines are summed per purchase before they meet the headers, so purchases are counted without a second shuffle of lines.
    purchases = s.purchase_item.join(listings, ["manufacturer", "product_id"]).groupBy("transaction_id").agg(
        F.sum((F.col("price") * F.col("quantity")).cast("decimal(38,4)")).alias("amount"))
    totals = (purchases.join(_header_copies(s), "transaction_id").groupBy("hospital")
              .agg(round2(F.sum(F.col("amount") * F.col("copies"))).alias("totalExpenditure"),
                   F.count(F.lit(1)).alias("transaction_count")))
    return totals.select(
        F.col("hospital").alias("hospitalName"), "totalExpenditure", "transaction_count",
        div_round2(F.col("totalExpenditure"), F.col("transaction_count")).alias("avg_cost"))


# The average is computed in integer cents so that DuckDB's decimal division
# (which goes through doubles) cannot round differently.
HOSPITAL_TOTAL_EXPENDITURE_SQL = f"""
WITH t AS (
  SELECT hospital, round(sum(amount), 2) AS total, count(DISTINCT transaction_id) AS n
  FROM ({PRICED_LINES_SQL}) GROUP BY hospital)
SELECT hospital AS hospitalName, total AS totalExpenditure, CAST(n AS BIGINT) AS transaction_count,
       CAST(CAST(sign(CAST(total * 100 AS HUGEINT)) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + n) // (2 * n))
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_cost
FROM t
"""


def _sales_by_hospital_and_manufacturer(s: Snapshot) -> DataFrame:
    """Exact spend, units and purchases per (hospital, manufacturer) pair.

    A purchase is counted at one of its lines for each manufacturer, which sorting alone finds: no task keeps a table of
    all purchases, as it would to count distinct ids.
    """
    listings = s.catalog_item.select("manufacturer", "product_id", "price")
    lines = s.purchase_item.join(listings, ["manufacturer", "product_id"]).select(
        "transaction_id", "manufacturer", "quantity", (F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("amount"))
    # Lines and headers are dealt out by purchase once, for the count and the join alike.
    same = Window.partitionBy("transaction_id", "manufacturer").orderBy("transaction_id")
    lines = lines.repartition("transaction_id").withColumn("first", F.row_number().over(same) == 1)
    return (lines.join(_header_copies(s), "transaction_id").groupBy("hospital", "manufacturer")
            .agg(F.sum(F.col("amount") * F.col("copies")).alias("spend"), F.sum(F.col("quantity") * F.col("copies")).alias("units"),
                 F.count_if("first").alias("purchases")))


def spend_by_hospital_and_manufacturer(s: Snapshot) -> DataFrame:
    """Spend, units and purchase count per (hospital, manufacturer) pair."""
    return _sales_by_hospital_and_manufacturer(s).withColumn("spend", round2(F.col("spend")))


SPEND_BY_HOSPITAL_AND_MANUFACTURER_SQL = f"""
SELECT hospital, manufacturer, round(sum(amount), 2) AS spend, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS purchases
FROM ({PRICED_LINES_SQL}) GROUP BY hospital, manufacturer
"""


def revenue_by_manufacturer(s: Snapshot) -> DataFrame:
    """Revenue, units, purchases and distinct buying hospitals per manufacturer."""
    # A purchase has one hospital, so purchases add up over hospitals.
    pairs = _sales_by_hospital_and_manufacturer(s)
    return pairs.groupBy("manufacturer").agg(
        round2(F.sum("spend")).alias("revenue"), F.sum("units").alias("units"),
        F.sum("purchases").alias("purchases"), F.count("hospital").alias("hospitals"))


REVENUE_BY_MANUFACTURER_SQL = f"""
SELECT manufacturer, round(sum(amount), 2) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS purchases,
       CAST(count(DISTINCT hospital) AS BIGINT) AS hospitals
FROM ({PRICED_LINES_SQL}) GROUP BY manufacturer
"""


# ---------------------------------------------------------------- catalogs

def _catalog_rows(s: Snapshot, manufacturer_filter: Column | None) -> DataFrame:
    """Listings of known products with units sold and revenue, per listing.

    Sold lines are pre-aggregated per (manufacturer, product_id) before they
    meet the catalog, so the join sees one row per listing.
    """
    listings = s.catalog_item
    lines = s.purchase_item.join(
        s.purchase.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi")
    if manufacturer_filter is not None:
        listings = listings.filter(manufacturer_filter)
        lines = lines.filter(manufacturer_filter)
    sold = lines.groupBy("manufacturer", "product_id").agg(F.sum("quantity").alias("units"))
    products = s.product.select(F.col("id").alias("product_id"), "name_color", "name_type")
    return (listings.join(products, "product_id")
            .join(sold, ["manufacturer", "product_id"], "left")
            .select("manufacturer", "name_color", "name_type", "price",
                    F.coalesce("units", F.lit(0)).alias("units"),
                    (F.col("price") * F.col("units")).cast("decimal(38,4)").alias("amount")))


def _catalog_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(F.sum("units").cast("bigint").alias("num_sold"),
                 F.coalesce(round2(F.sum("amount")), F.lit(0).cast("decimal(38,2)")).alias("revenue")))


def manufacturer_catalog_report(s: Snapshot, manufacturer: str | None) -> DataFrame:
    """One manufacturer's catalog per (colour, type, price) with units sold and revenue."""
    rows = _catalog_rows(s, F.col("manufacturer") == F.lit(manufacturer))
    return _catalog_groups(rows, ["name_color", "name_type", "price"])


def all_manufacturer_catalogs(s: Snapshot) -> DataFrame:
    """The catalog report of every manufacturer at once, tagged with the manufacturer."""
    return _catalog_groups(_catalog_rows(s, None), ["manufacturer", "name_color", "name_type", "price"])


ALL_MANUFACTURER_CATALOGS_SQL = """
WITH sold AS (
  SELECT manufacturer, product_id, sum(quantity) AS units
  FROM purchase_item WHERE transaction_id IN (SELECT id FROM purchase)
  GROUP BY manufacturer, product_id)
SELECT c.manufacturer, p.name_color, p.name_type, c.price,
       CAST(coalesce(sum(s.units), 0) AS BIGINT) AS num_sold,
       coalesce(round(sum(c.price * s.units), 2), 0) AS revenue
FROM catalog_item c JOIN product p ON p.id = c.product_id
LEFT JOIN sold s ON s.manufacturer = c.manufacturer AND s.product_id = c.product_id
GROUP BY c.manufacturer, p.name_color, p.name_type, c.price
"""

MANUFACTURER_CATALOG_REPORT_SQL = f"""
SELECT t.name_color, t.name_type, t.price, t.num_sold, t.revenue
FROM ({ALL_MANUFACTURER_CATALOGS_SQL}) t, {_latest_args_sql('manufacturer_catalog_report')} a
WHERE t.manufacturer = a.a[1]
"""


def all_product_offers(s: Snapshot) -> DataFrame:
    """Listings whose manufacturer also holds a stock row for the product."""
    stock = s.stock.select(F.col("inventory_business").alias("manufacturer"), "product_id",
                           F.col("quantity").alias("count"))
    return (s.catalog_item.join(stock, ["manufacturer", "product_id"])
            .select("product_id", "manufacturer", "count", "price"))


ALL_PRODUCT_OFFERS_SQL = """
SELECT c.product_id, c.manufacturer, s.quantity AS count, c.price
FROM catalog_item c JOIN stock s ON s.inventory_business = c.manufacturer AND s.product_id = c.product_id
"""


def explore_product(s: Snapshot, product_id: str | None) -> DataFrame:
    """Manufacturers that list a product and hold a stock row for it."""
    return (all_product_offers(s).filter(F.col("product_id") == F.lit(product_id))
            .select("manufacturer", "count", "price"))


EXPLORE_PRODUCT_SQL = f"""
SELECT t.manufacturer, t.count, t.price
FROM ({ALL_PRODUCT_OFFERS_SQL}) t, {_latest_args_sql('explore_product')} a
WHERE t.product_id = a.a[1]
"""


# ---------------------------------------------------------------- usage

def _used_per_product(s: Snapshot) -> DataFrame:
    return s.usage_log_entry.groupBy("product_id").agg(F.sum("quantity").alias("num_used"))


def product_usage_list(s: Snapshot) -> DataFrame:
    """Units used per known product, largest first, ties by product id."""
    products = s.product.select(F.col("id").alias("product_id"),
                                F.col("name_color").alias("product_color"),
                                F.col("name_type").alias("product_type"))
    return (_used_per_product(s).join(products, "product_id")
            .select("product_id", "product_color", "product_type", F.col("num_used").alias("num"))
            .orderBy(F.col("num").desc(), F.col("product_id").asc()))


PRODUCT_USAGE_LIST_SQL = """
SELECT p.id AS product_id, p.name_color AS product_color, p.name_type AS product_type,
       CAST(sum(e.quantity) AS BIGINT) AS num
FROM usage_log_entry e JOIN product p ON p.id = e.product_id
GROUP BY p.id, p.name_color, p.name_type
"""


def show_product_usage(s: Snapshot) -> DataFrame:
    """Every product: units used, units held by manufacturers, and used / held."""
    makers = s.business.filter(F.col("business_type") == "Manufacturer").select(
        F.col("name").alias("inventory_business"))
    held = (s.stock.join(makers, "inventory_business", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("num_available")))
    out = (s.product.select(F.col("id").alias("product_id"))
           .join(_used_per_product(s), "product_id", "left")
           .join(held, "product_id", "left")
           .select("product_id",
                   F.coalesce("num_used", F.lit(0)).cast("bigint").alias("num_used"),
                   F.coalesce("num_available", F.lit(0)).cast("bigint").alias("num_available")))
    ratio = F.when(F.col("num_available") == 0, F.lit(0).cast("decimal(38,2)")).otherwise(
        div_round2(F.col("num_used"), F.col("num_available"), "decimal(20,0)"))
    return out.withColumn("ratio", ratio).orderBy("product_id")


SHOW_PRODUCT_USAGE_SQL = """
WITH used AS (SELECT product_id, sum(quantity) AS u FROM usage_log_entry GROUP BY product_id),
held AS (SELECT product_id, sum(quantity) AS h FROM stock
         WHERE inventory_business IN (SELECT name FROM business WHERE business_type = 'Manufacturer')
         GROUP BY product_id),
t AS (SELECT p.id AS product_id, CAST(coalesce(u, 0) AS BIGINT) AS num_used,
             CAST(coalesce(h, 0) AS BIGINT) AS num_available
      FROM product p LEFT JOIN used ON used.product_id = p.id LEFT JOIN held ON held.product_id = p.id)
SELECT product_id, num_used, num_available,
       CASE WHEN num_available = 0 THEN CAST(0 AS DECIMAL(38,2))
            ELSE CAST(CAST(sign(num_used) * sign(num_available)
                           * ((200 * abs(CAST(num_used AS HUGEINT)) + abs(num_available))
                              // (2 * abs(num_available))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS ratio
FROM t
"""


def show_hospital_aggregate_usage(s: Snapshot) -> DataFrame:
    """Units used per hospital, through the doctors who logged them."""
    return (_usage_per_log_and_product(s, by_product=False)
            .groupBy(F.col("doctor_hospital").alias("hospital"))
            .agg(F.sum("units").alias("items_used")))


def usage_by_hospital_and_product(s: Snapshot) -> DataFrame:
    """Units used per (hospital, product), through the doctors who logged them."""
    return (_usage_per_log_and_product(s, by_product=True)
            .groupBy(F.col("doctor_hospital").alias("hospital"), "product_id")
            .agg(F.sum("units").alias("units")))


def _usage_per_log_and_product(s: Snapshot, by_product: bool) -> DataFrame:
    """Entries summed per log (and product) before the join to logs and doctors.

    The aggregation shuffles by usage_log_id, which is also the join key, so
    the join reuses that partitioning.
    """
    keys = ["usage_log_id", "product_id"] if by_product else ["usage_log_id"]
    per_log = s.usage_log_entry.groupBy(*keys).agg(F.sum("quantity").alias("units"))
    logs = s.usage_log.select(F.col("id").alias("usage_log_id"), "doctor").join(
        doctors(s).select(F.col("username").alias("doctor"), "doctor_hospital"), "doctor")
    return per_log.join(logs, "usage_log_id")


SHOW_HOSPITAL_AGGREGATE_USAGE_SQL = """
SELECT u.doctor_hospital AS hospital, CAST(sum(e.quantity) AS BIGINT) AS items_used
FROM app_user u JOIN usage_log l ON l.doctor = u.username JOIN usage_log_entry e ON e.usage_log_id = l.id
WHERE coalesce(contains(u.user_type, 'Doctor'), false)
GROUP BY u.doctor_hospital
"""

USAGE_BY_HOSPITAL_AND_PRODUCT_SQL = """
SELECT u.doctor_hospital AS hospital, e.product_id, CAST(sum(e.quantity) AS BIGINT) AS units
FROM app_user u JOIN usage_log l ON l.doctor = u.username JOIN usage_log_entry e ON e.usage_log_id = l.id
WHERE coalesce(contains(u.user_type, 'Doctor'), false)
GROUP BY u.doctor_hospital, e.product_id
"""


def all_manager_subordinate_usage(s: Snapshot) -> DataFrame:
    """Usage lines of every manager's direct reports, tagged with the manager."""
    return (doctor_usage(s).filter(F.col("doctor_manager").isNotNull())
            .select(F.col("doctor_manager").alias("manager"), F.col("usage_log_id").alias("id"),
                    "doctor", F.col("logged_at").alias("timestamp"), "product_id",
                    F.col("quantity").alias("count")))


ALL_MANAGER_SUBORDINATE_USAGE_SQL = """
SELECT u.doctor_manager AS manager, l.id, l.doctor, l.logged_at AS timestamp, e.product_id,
       e.quantity AS count
FROM app_user u JOIN usage_log l ON l.doctor = u.username JOIN usage_log_entry e ON e.usage_log_id = l.id
WHERE coalesce(contains(u.user_type, 'Doctor'), false) AND u.doctor_manager IS NOT NULL
"""


def doctor_subordinate_usage_log_report(s: Snapshot, username: str | None) -> DataFrame:
    """Usage lines logged by the direct reports of one manager."""
    return (all_manager_subordinate_usage(s).filter(F.col("manager") == F.lit(username))
            .drop("manager"))


DOCTOR_SUBORDINATE_USAGE_LOG_REPORT_SQL = f"""
SELECT t.id, t.doctor, t.timestamp, t.product_id, t.count
FROM ({ALL_MANAGER_SUBORDINATE_USAGE_SQL}) t, {_latest_args_sql('doctor_subordinate_usage_log_report')} a
WHERE t.manager = a.a[1]
"""


# ---------------------------------------------------------------- people and businesses

def num_of_admin_list(s: Snapshot) -> DataFrame:
    """Administrator count per hospital or manufacturer that has any."""
    admins = (s.app_user.filter(is_admin("user_type") & F.col("admin_business").isNotNull())
              .groupBy(F.col("admin_business").alias("businessName"))
              .agg(F.count(F.lit(1)).alias("numOfAdmin")))
    typed = s.business.filter(F.col("business_type").isin("Hospital", "Manufacturer")).select(
        F.col("name").alias("businessName"), F.col("business_type").alias("businessType"))
    return typed.join(admins, "businessName").select("businessName", "businessType", "numOfAdmin")


NUM_OF_ADMIN_LIST_SQL = """
SELECT b.name AS businessName, b.business_type AS businessType, CAST(count(*) AS BIGINT) AS numOfAdmin
FROM business b JOIN app_user u ON u.admin_business = b.name
WHERE b.business_type IN ('Hospital', 'Manufacturer') AND coalesce(contains(u.user_type, 'Admin'), false)
GROUP BY b.name, b.business_type
"""


def get_user_types(s: Snapshot) -> DataFrame:
    """Each user's role label; a user with no role is labelled Admin."""
    managers = (doctors(s).filter(F.col("doctor_manager").isNotNull())
                .select(F.col("doctor_manager").alias("username")).distinct()
                .withColumn("is_manager", F.lit(True)))
    u = s.app_user.select("username", "user_type").join(managers, "username", "left")
    doc, adm = is_doctor("user_type"), is_admin("user_type")
    mgr = F.coalesce(F.col("is_manager"), F.lit(False))
    label = (F.when(doc & adm & mgr, "Doctor-Admin-Manager").when(doc & adm, "Doctor-Admin")
             .when(doc & mgr, "Doctor-Manager").when(doc, "Doctor").otherwise("Admin"))
    return u.select("username", label.alias("UserType"))


GET_USER_TYPES_SQL = """
WITH f AS (
  SELECT username,
         coalesce(contains(user_type, 'Doctor'), false) AS d,
         coalesce(contains(user_type, 'Admin'), false) AS a,
         username IN (SELECT doctor_manager FROM app_user
                      WHERE coalesce(contains(user_type, 'Doctor'), false) AND doctor_manager IS NOT NULL) AS m
  FROM app_user)
SELECT username,
       CASE WHEN d AND a AND m THEN 'Doctor-Admin-Manager' WHEN d AND a THEN 'Doctor-Admin'
            WHEN d AND m THEN 'Doctor-Manager' WHEN d THEN 'Doctor' ELSE 'Admin' END AS UserType
FROM f
"""

# Search selector values and the business column each one searches.
SEARCH_COLUMNS = {
    "name": "name",
    "street": "address_street",
    "city": "address_city",
    "state": "address_state",
    "zip": "address_zip",
}

BUSINESS_COLUMNS = ["name", "address_street", "address_city", "address_state", "address_zip"]


def business_search(s: Snapshot, search_parameter: str | None, search_value: str | None) -> DataFrame:
    """Businesses whose chosen field contains the search pattern.

    ``%`` and ``_`` in the value are wildcards and a backslash makes the next
    character literal; letter case is ignored, accents are not.  A NULL or
    unknown selector returns every business.
    """
    out = s.business.select(*BUSINESS_COLUMNS)
    column = SEARCH_COLUMNS.get(search_parameter) if search_parameter is not None else None
    if column is None:
        return out
    return out.filter(contains_pattern(F.col(column), F.lit(search_value)))


BUSINESS_SEARCH_SQL = f"""
SELECT b.name, b.address_street, b.address_city, b.address_state, b.address_zip
FROM business b, {_latest_args_sql('business_search')} a
WHERE a.a IS NOT NULL AND (
  CASE a.a[1] WHEN 'name' THEN lower(b.name) WHEN 'street' THEN lower(b.address_street)
              WHEN 'city' THEN lower(b.address_city) WHEN 'state' THEN lower(b.address_state)
              WHEN 'zip' THEN lower(b.address_zip) END
    LIKE '%' || lower(a.a[2]) || '%' ESCAPE '\\'
  OR a.a[1] IS NULL OR a.a[1] NOT IN ('name', 'street', 'city', 'state', 'zip'))
"""


# ---------------------------------------------------------------- search batches

def _grams(text: Column, size: Column) -> Column:
    """All substrings of ``size`` characters of ``text``, as an array (empty when shorter)."""
    return F.when(F.length(text) >= size, F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substr(text, i, size))
    ).otherwise(F.array().cast("array<string>"))


# Searches without a literal character meet every business; the businesses of
# one column are dealt over this many parts, so no task holds them all.
WILDCARD_PARTS = 64


def business_search_batch(s: Snapshot, searches: DataFrame) -> DataFrame:
    """Answer many business searches at once: one row per (seq, matching business name).

    ``searches`` has seq, search_parameter and search_value.  Matching is the
    same as ``business_search``.  Rather than testing every search against
    every business, each search is routed by the rarest character trigram
    (or shorter gram, for short values) of the longest literal run of its
    pattern: only businesses whose chosen column contains that gram are
    tested with the full pattern.  Searches without any literal character
    are tested against every business with a value in the column, and a
    search without a recognised field matches every business, as their
    results require.
    """
    column_of = F.create_map(*[x for k, v in SEARCH_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    chosen = F.when(F.col("search_parameter").isNotNull(), column_of[F.col("search_parameter")])
    q = (searches.select("seq", "search_parameter", "search_value")
         .withColumn("col", F.coalesce(chosen, F.lit("name")))
         .withColumn("pattern", F.when(chosen.isNull(), F.lit("%"))
                     .otherwise(F.lower(like_pattern(F.col("search_value")))))
         .filter(F.col("pattern").isNotNull()))

    protected = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.col("pattern"), r"\\\\", "\u0003"), r"\\%", "\u0001"), r"\\_", "\u0002")
    segments = F.transform(F.split(protected, "[%_]"), lambda x: F.regexp_replace(F.regexp_replace(
        F.regexp_replace(x, "\u0001", "%"), "\u0002", "_"), "\u0003", r"\\"))
    longest = F.element_at(F.array_sort(
        F.transform(segments, lambda x: F.struct((-F.length(x)).alias("neg"), x.alias("seg")))), 1)["seg"]
    q = q.withColumn("lit", longest).withColumn("g", F.least(F.length("lit"), F.lit(3)))

    values = s.business.select("name", F.explode(F.create_map(
        *[x for c in BUSINESS_COLUMNS for x in (F.lit(c), F.lower(F.col(c)))])).alias("col", "v")).filter(
        F.col("v").isNotNull())

    matches = F.like(F.col("v"), F.concat(F.lit("%"), F.col("pattern"), F.lit("%")))

    every_part = F.explode(F.sequence(F.lit(0), F.lit(WILDCARD_PARTS - 1))).alias("part")
    wild = q.filter(F.col("g") == 0).select("seq", "col", "pattern", every_part)
    dealt = values.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(WILDCARD_PARTS)).cast("int"))
    results = dealt.join(wild, ["col", "part"]).filter(matches).select("seq", "name")

    literal = q.filter(F.col("g") > 0)
    sizes = [row["g"] for row in literal.select("g").distinct().collect()]  # at most three
    if not sizes:
        return results
    grams = values.select("col", "name", F.explode(F.array_distinct(
        F.concat(*[_grams(F.col("v"), F.lit(size)) for size in sizes]))).alias("gram")).distinct()
    freq = grams.groupBy("col", "gram").agg(F.count(F.lit(1)).alias("hits"))
    probes = (literal.select("seq", "col", "pattern", F.explode(_grams(F.col("lit"), F.col("g"))).alias("gram"))
              .join(freq, ["col", "gram"], "left")
              .groupBy("seq", "col", "pattern")
              .agg(F.min_by("gram", F.coalesce("hits", F.lit(0))).alias("gram")))
    candidates = probes.join(grams, ["col", "gram"]).select("seq", "col", "pattern", "name")
    return results.unionByName(candidates.join(values, ["col", "name"]).filter(matches).select("seq", "name"))


BUSINESS_SEARCH_BATCH_SQL = """
WITH q AS (SELECT DISTINCT seq, args[1] AS p, args[2] AS v FROM call_log WHERE proc_name = 'business_search')
SELECT q.seq, b.name FROM q, business b
WHERE q.p IS NULL OR q.p NOT IN ('name', 'street', 'city', 'state', 'zip') OR (
  CASE q.p WHEN 'name' THEN lower(b.name) WHEN 'street' THEN lower(b.address_street)
           WHEN 'city' THEN lower(b.address_city) WHEN 'state' THEN lower(b.address_state)
           WHEN 'zip' THEN lower(b.address_zip) END
  LIKE '%' || lower(q.v) || '%' ESCAPE '\\')
"""


# ---------------------------------------------------------------- additional reports

def monthly_hospital_spend(s: Snapshot) -> DataFrame:
    """Spend, units and purchases per hospital and calendar month of the purchase date."""
    return (priced_lines(s)
            .groupBy("hospital", F.trunc("purchase_date", "month").alias("month"))
            .agg(round2(F.sum("amount")).alias("spend"), F.sum("quantity").alias("units"),
                 F.count_distinct("transaction_id").alias("purchases")))


MONTHLY_HOSPITAL_SPEND_SQL = f"""
SELECT hospital, CAST(date_trunc('month', purchase_date) AS DATE) AS month, round(sum(amount), 2) AS spend,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(DISTINCT transaction_id) AS BIGINT) AS purchases
FROM ({PRICED_LINES_SQL}) GROUP BY 1, 2
"""


def hospital_budget_utilization(s: Snapshot) -> DataFrame:
    """Each hospital's remaining budget next to its spend at current prices, and spend as a percentage of it."""
    spend = (priced_lines(s).groupBy(F.col("hospital").alias("name"))
             .agg(round2(F.sum("amount")).alias("spend")))
    hospitals = s.business.filter(F.col("business_type") == "Hospital").select("name", "budget")
    out = hospitals.join(spend, "name", "left").select(
        "name", "budget", F.coalesce("spend", F.lit(0).cast("decimal(38,2)")).alias("spend"))
    pct = F.when(F.col("budget").isNull() | (F.col("budget") == 0), F.lit(None)).otherwise(
        F.round(F.try_divide(F.col("spend").cast("decimal(28,2)") * 100, F.col("budget").cast("decimal(20,4)")), 2))
    return out.withColumn("spend_pct_of_budget", pct.cast("decimal(38,2)"))


HOSPITAL_BUDGET_UTILIZATION_SQL = f"""
WITH s AS (SELECT hospital AS name, round(sum(amount), 2) AS spend FROM ({PRICED_LINES_SQL}) GROUP BY 1)
SELECT b.name, b.budget, coalesce(s.spend, 0) AS spend,
       CASE WHEN b.budget IS NULL OR b.budget = 0 THEN NULL
            ELSE CAST(round(CAST(coalesce(s.spend, 0) AS DECIMAL(38,10)) * 100 / b.budget, 2) AS DECIMAL(38,2)) END
         AS spend_pct_of_budget
FROM business b LEFT JOIN s ON s.name = b.name WHERE b.business_type = 'Hospital'
"""


def manufacturer_stock_value(s: Snapshot) -> DataFrame:
    """Per manufacturer: units held, their value at its own listed prices, and units it does not list."""
    makers = s.business.filter(F.col("business_type") == "Manufacturer").select(
        F.col("name").alias("manufacturer"))
    held = s.stock.select(F.col("inventory_business").alias("manufacturer"), "product_id", "quantity").join(
        makers, "manufacturer", "left_semi")
    priced = held.join(s.catalog_item.withColumn("listed", F.lit(True)), ["manufacturer", "product_id"], "left")
    return (priced.groupBy("manufacturer")
            .agg(F.sum("quantity").alias("units"),
                 F.coalesce(round2(F.sum((F.col("price") * F.col("quantity")).cast("decimal(38,4)"))),
                            F.lit(0).cast("decimal(38,2)")).alias("listed_value"),
                 F.sum(F.when(F.col("listed").isNull(), F.col("quantity")).otherwise(0)).alias("unlisted_units")))


MANUFACTURER_STOCK_VALUE_SQL = """
SELECT s.inventory_business AS manufacturer, CAST(sum(s.quantity) AS BIGINT) AS units,
       coalesce(round(sum(c.price * s.quantity), 2), 0) AS listed_value,
       CAST(sum(CASE WHEN c.manufacturer IS NULL THEN s.quantity ELSE 0 END) AS BIGINT) AS unlisted_units
FROM stock s LEFT JOIN catalog_item c ON c.manufacturer = s.inventory_business AND c.product_id = s.product_id
WHERE s.inventory_business IN (SELECT name FROM business WHERE business_type = 'Manufacturer')
GROUP BY 1
"""
