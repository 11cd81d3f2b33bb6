"""The whole call log applied in call order, every procedure interleaved.

Calls are decided in layers, each of which depends only on the ones before it:

1. products: which id names which product at any time (additions, deletions, renames);
2. businesses, then users, with the times at which they lose a role;
3. purchase and usage log headers, and listings with their prices over time;
4. budgets and stock, where one call can touch several accounts.

A name that is deleted and registered again stands for something new.  So later layers don't use names but
keys: ``/name`` for what the snapshot holds under it, ``seq/name`` for what came after the removal at ``seq``.
Removals and renames then need no work on the rows they reach: those simply end up under another key.

Only the last layer and the administrators' moves need rounds.  A verdict depends on earlier calls alone, so
once nothing changes between two rounds, all verdicts equal those of applying the calls one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import MAX_PREC, ROUND_HALF_UP, Context, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.functions import columns as C
from carechain.plans.fold import OPENING, REQUEST, keyed_fold, rows_of
from carechain.session import at_once
from carechain.session import cut_lineage as _cut
from carechain.sources import call_log
from carechain.sources.tables import Snapshot

FIRST, LAST = -(1 << 63), (1 << 63) - 1     # before and after all calls
PLACES = Decimal("0.0001")
MOST_MONEY = Decimal(10) ** 14
EXACT = Context(prec=MAX_PREC // 4, rounding=ROUND_HALF_UP)
FLUSH = 4096

# Where each procedure names what it works on: positions among its arguments.
ARGUMENTS = {
    "product": {"add_transaction_item": 1, "add_usage_log_entry": 1, "create_zero_inventory": 1, "add_subtract_inventory": 0,
                "move_inventory": 2, "add_catalog_item": 1, "delete_catalog_item": 1},
    "business": {"add_transaction": 1, "add_transaction_item": 2, "create_zero_inventory": 0, "add_subtract_inventory": 1, "move_inventory": 0,
                 "charge_hospital": 0, "batch_update_catalog_item": 0, "update_business_address": 0, "update_business_admin": 1,
                 "add_catalog_item": 0, "delete_catalog_item": 0, "add_user": 7},
    "partner": {"move_inventory": 1, "add_user": 6},
    "user": {"update_business_admin": 0, "update_doctor_manager": 0, "update_user_password": 0, "add_usage_log": 1},
    "manager": {"update_doctor_manager": 1},
    "header": {"add_transaction": 0, "add_usage_log": 0, "add_transaction_item": 0, "add_usage_log_entry": 0},
    "amount": {"add_transaction_item": 3, "add_usage_log_entry": 2, "add_subtract_inventory": 2, "move_inventory": 3, "charge_hospital": 1,
               "batch_update_catalog_item": 1, "add_catalog_item": 2},
}
WHOLE_AMOUNTS = ("add_transaction_item", "add_usage_log_entry", "add_subtract_inventory", "move_inventory")


def _before(*keys: str):
    return Window.partitionBy(*keys).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)


def _key(removed: Column, name: Column) -> Column:
    return F.concat(F.coalesce(removed.cast("string"), F.lit("")), F.lit("/"), name)


def _rows(out: dict[str, list]):
    """Hand out the rows gathered so far and start over."""
    if next(iter(out.values())):
        yield {c: list(v) for c, v in out.items()}
        for v in out.values():
            v.clear()


def change_calls(log: DataFrame) -> DataFrame:
    """(seq, called_at, proc_name, args) of every distinct call that may change something.

    ``args`` is null where their number is wrong or the procedure unknown.  Passwords are digests.
    """
    proc, args = F.col("proc_name"), F.col("args")
    counts = F.create_map(*[F.lit(x) for p in call_log.CHANGE_PROCEDURES for x in (p, len(call_log.PROCEDURES[p]))])
    secret = F.when(proc == "add_user", 2).when(proc == "update_user_password", 1)
    safe = F.transform(args, lambda a, i: F.when(i == secret, C.sha1_hex(a)).otherwise(a))
    calls = call_log.distinct_calls(log.filter(~proc.isin(*call_log.REPORTS)))
    return calls.select("seq", "called_at", "proc_name", F.when(F.size(args) == counts[proc], safe).alias("args"))


# ---------------------------------------------------------------- products and businesses

def product_periods(product: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every product id stands for over time, and the verdicts of the calls that change that.

    Periods are (name, from_seq, to_seq, alive, key), for every id of the snapshot or a call that applies.
    """
    a, b = F.get("args", F.lit(0)), F.get("args", F.lit(1))

    def leg(name: Column, needs: bool, moved: bool) -> Column:
        return F.struct(name.alias("name"), F.lit(needs).alias("needs"), F.lit(moved).alias("moved"))

    proc = F.col("proc_name")
    legs = calls.filter(proc.isin("add_product", "delete_product", "rename_product_id")).select("seq", F.explode(
        F.when(proc == "add_product", F.array(leg(a, False, False))).when(proc == "delete_product", F.array(leg(a, True, False)))
        .otherwise(F.array(leg(a, True, True), leg(b, False, True)))).alias("leg")).select("seq", "leg.*")
    known = product.select(F.col("id").alias("name"), F.lit(True).alias("stored"))
    legs = legs.join(known, "name", "left").select(
        "seq", "name", "needs", "moved", F.coalesce("stored", F.lit(False)).alias("stored"), F.col("name").isNotNull().alias("applied"))
    while True:
        state = F.coalesce(F.last(F.when(F.col("applied"), ~F.col("needs")), ignorenulls=True).over(_before("name")), "stored")
        now = legs.withColumn("ok", F.col("name").isNotNull() & (state == F.col("needs"))).withColumn(
            "now", F.every("ok").over(Window.partitionBy("seq")))
        now = _cut(now.select("seq", "name", "needs", "moved", "stored", F.col("now").alias("applied"), (F.col("now") != F.col("applied")).alias("changed")))
        legs = now.drop("changed")
        if now.filter("changed").isEmpty():
            break
    verdicts = legs.select("seq", "applied").distinct()
    events = legs.filter("applied")

    # A rename carries over what its old id stood for: look back to the last event there, over earlier renames if need be.
    carried = events.filter("needs OR moved").withColumn("last", F.last(F.struct("seq", "needs")).over(_before("name"))).filter("needs AND moved")
    found = F.when(F.col("last").isNull() | F.col("last.needs"), _key(F.col("last.seq"), F.col("name")))
    carried = _cut(carried.select("seq", found.alias("key"), F.when(found.isNull(), F.col("last.seq")).alias("at")))
    while not carried.filter("key IS NULL").isEmpty():
        ahead = carried.select(F.col("seq").alias("at"), F.col("key").alias("next_key"), F.col("at").alias("next_at"))
        carried = _cut(carried.join(ahead, "at", "left").select("seq", F.coalesce("key", "next_key").alias("key"), F.col("next_at").alias("at")))
    events = events.join(carried.select("seq", F.col("key").alias("carried")), "seq", "left")
    own = F.when(F.col("needs"), _key(F.col("seq"), F.col("name"))).when(F.col("moved"), F.col("carried"))
    by_name = Window.partitionBy("name").orderBy("seq")
    events = events.select(
        "name", F.col("seq").alias("from_seq"), F.coalesce(F.lead("seq").over(by_name), F.lit(LAST)).alias("to_seq"), (~F.col("needs")).alias("alive"),
        F.coalesce(F.last(own, ignorenulls=True).over(by_name.rowsBetween(Window.unboundedPreceding, 0)), _key(F.lit(None), F.col("name"))).alias("key"),
        "stored")
    events = _cut(events)
    ends = events.groupBy("name").agg(F.min("from_seq").alias("end"), F.first("stored").alias("was"))
    opening = known.join(ends, "name", "full").select(
        "name", F.lit(FIRST).alias("from_seq"), F.coalesce("end", F.lit(LAST)).alias("to_seq"), F.coalesce("was", F.lit(True)).alias("alive"),
        _key(F.lit(None), F.col("name")).alias("key"))
    return _cut(opening.unionByName(events.drop("stored"))), verdicts


def business_periods(s: Snapshot, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What every business name stands for over time, and the verdicts of registrations and removals.

    Periods are (name, from_seq, to_seq, alive, key, site, business_type, budget, row): whether it has a storage
    site, and the arguments it was registered with, if it was during the calls.
    """
    a = {name: F.get("args", F.lit(k)) for k, (name, _) in enumerate(call_log.PROCEDURES["add_business"])}
    budget = C.money4(C.decimal_value(a["budget"]))

    def number_ok(raw: Column, value: Column) -> Column:
        return raw.isNull() | value.isNotNull()

    numbers = F.when(a["business_type"] == "Hospital", number_ok(a["max_doctors"], C.integer_value(a["max_doctors"], "int")) & number_ok(a["budget"], budget)).when(
        a["business_type"] == "Manufacturer", number_ok(a["catalog_capacity"], C.integer_value(a["catalog_capacity"], "int")))
    adds = F.col("proc_name") == "add_business"
    ops = calls.filter(F.col("proc_name").isin("add_business", "delete_business")).select(
        "seq", a["name"].alias("name"), adds.alias("adds"), F.when(adds, a["business_type"]).alias("type"),
        F.when(adds & (a["business_type"] == "Hospital"), budget).alias("budget"), F.when(adds, F.col("args")).alias("row"),
        (a["name"].isNotNull() & (~adds | F.coalesce(numbers, F.lit(False)))).alias("valid"))
    stored = s.business.select("name", F.lit(True).alias("stored"), "business_type", F.col("budget").alias("opening_budget")).join(
        s.inventory.select(F.col("owner").alias("name"), F.lit(True).alias("site")), "name", "full")
    by_name = Window.partitionBy("name").orderBy("seq")
    # After a valid call the business exists or doesn't, whether or not the call had anything to do.
    valid = ops.filter("valid").join(stored.select("name", "stored"), "name", "left").withColumn(
        "applied", F.col("adds") != F.coalesce(F.lag("adds").over(by_name), "stored", F.lit(False)))
    valid = _cut(valid)
    verdicts = ops.select("seq").join(valid.select("seq", "applied"), "seq", "left")
    removed = F.last(F.when(~F.col("adds"), F.col("seq")), ignorenulls=True).over(by_name.rowsBetween(Window.unboundedPreceding, 0))
    events = valid.filter("applied").select(
        "name", F.col("seq").alias("from_seq"), F.coalesce(F.lead("seq").over(by_name), F.lit(LAST)).alias("to_seq"), F.col("adds").alias("alive"),
        _key(removed, F.col("name")).alias("key"), F.col("adds").alias("site"), F.col("type").alias("business_type"), "budget", "row")
    ends = valid.filter("applied").groupBy("name").agg(F.min("seq").alias("end"))
    opening = stored.join(ends, "name", "full").select(
        "name", F.lit(FIRST).alias("from_seq"), F.coalesce("end", F.lit(LAST)).alias("to_seq"), F.coalesce("stored", F.lit(False)).alias("alive"),
        _key(F.lit(None), F.col("name")).alias("key"), F.coalesce("site", F.lit(False)).alias("site"), "business_type",
        F.col("opening_budget").alias("budget"), F.lit(None).cast("array<string>").alias("row"))
    return _cut(opening.unionByName(events)), verdicts


def _at(df: DataFrame, name: str, periods: DataFrame, **columns: str) -> DataFrame:
    """Add what ``name`` stands for when the call of each row comes; null where it stands for nothing."""
    p = periods.select(F.col("name").alias("_name"), "from_seq", "to_seq", *[F.col(c).alias(alias) for alias, c in columns.items()])
    met = (F.col(name) == F.col("_name")) & (F.col("seq") > F.col("from_seq")) & (F.col("seq") <= F.col("to_seq"))
    return df.join(p, met, "left").drop("_name", "from_seq", "to_seq")


# ---------------------------------------------------------------- headers and prices

CLAIMS = "seq long, applied boolean"


def _claim_fold(batches):
    """An id can be taken once what held it has ended."""
    out = {"seq": [], "applied": []}
    current, until = None, None
    for table, name, kind, seq, end in rows_of(batches, ["table", "id", "kind", "seq", "until"]):
        if (table, name) != current:
            current, until = (table, name), None
        if kind == OPENING:
            until = end
            continue
        free = until is None or until < seq
        if free:
            until = end
        for c, v in zip(out, (seq, free)):
            out[c].append(v)
        if len(out["seq"]) >= FLUSH:
            yield from _rows(out)
    yield from _rows(out)


def _headers(stored: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Periods of header rows (table, name, from_seq, to_seq, of) and the verdicts of the calls that add some.

    Both inputs have (table, id, until, of), with the seq that removes the row; ``wanted`` also has seq.
    """
    key = ["table", "id"]
    opening = stored.join(wanted.select(*key).distinct(), key, "left_semi").select(*key, F.lit(OPENING).alias("kind"), F.lit(None).cast("long").alias("seq"), "until")
    rows = wanted.select(*key, F.lit(REQUEST).alias("kind"), "seq", "until").unionByName(opening)
    verdicts = _cut(keyed_fold(rows, key, _claim_fold, CLAIMS))
    added = wanted.join(verdicts.filter("applied"), "seq", "left_semi")
    return _cut(stored.select("table", F.col("id").alias("name"), F.lit(FIRST).alias("from_seq"), F.col("until").alias("to_seq"), "of").unionByName(
        added.select("table", F.col("id").alias("name"), F.col("seq").alias("from_seq"), F.col("until").alias("to_seq"), "of"))), verdicts


PRICES = "maker string, item string, event string, seq long, price decimal(18,4), until long"


def price_fold(batches):
    """Follow one listing: its periods at one price, the verdicts on it, and the price whenever a purchase asks."""
    out = {c: [] for c in ("maker", "item", "event", "seq", "price", "until")}
    current, listed, price, since = None, False, None, FIRST

    def add(event, seq, value=None, until=None):
        for c, v in zip(out, (*current, event, seq, value, until)):
            out[c].append(v)

    for maker, item, kind, seq, op, amount in rows_of(batches, ["maker", "item", "kind", "seq", "op", "amount"]):
        if (maker, item) != current:
            if listed:
                add("period", since, price, LAST)
            current, listed, price, since = (maker, item), False, None, FIRST
        if kind == OPENING:
            listed, price = True, None if amount is None else Decimal(amount)
        elif op == "ask":
            add("ask", seq, price if listed else None)
        elif op == "list" and not listed:
            listed, since = True, seq
            price = None if amount is None else EXACT.quantize(Decimal(amount), PLACES)
            add("applied", seq)
        elif op in ("drop", "end") and listed:
            add("period", since, price, seq)
            add("gone", seq)
            listed = False
            if op == "drop":
                add("applied", seq)
        elif op == "reprice" and listed:
            add("applied", seq)
            if price is not None:
                new = EXACT.quantize(EXACT.multiply(price, Decimal(amount)), PLACES)
                if new != price and abs(new) < MOST_MONEY:
                    add("period", since, price, seq)
                    price, since = new, seq
        if len(out["event"]) >= FLUSH:
            yield from _rows(out)
    if listed:
        add("period", since, price, LAST)
    yield from _rows(out)


def follow_prices(s: Snapshot, businesses: DataFrame, calls: DataFrame) -> DataFrame:
    """Events of every listing, by maker and item key.

    ``calls`` has (seq, proc_name, business_key, business_type, product_key, product_alive, amount, amount_ok).
    """
    proc = F.col("proc_name")
    fits = F.col("amount").isNull() | C.money4(C.decimal_value("amount")).isNotNull()
    lists = (proc == "add_catalog_item") & (F.col("business_type") == "Manufacturer") & F.col("product_alive") & F.col("amount_ok") & fits
    op = F.when(lists, "list").when(proc == "delete_catalog_item", "drop").when((proc == "add_transaction_item") & F.col("amount_ok"), "ask")
    direct = calls.withColumn("op", op).filter("op IS NOT NULL AND business_key IS NOT NULL AND product_key IS NOT NULL").select(
        F.col("business_key").alias("maker"), F.col("product_key").alias("item"), F.lit(REQUEST).alias("kind"), "seq", "op", F.trim("amount").alias("amount"))
    stored = s.catalog_item.select(_key(F.lit(None), F.col("manufacturer")).alias("maker"), _key(F.lit(None), F.col("product_id")).alias("item"),
                                   F.lit(OPENING).alias("kind"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"),
                                   F.col("price").cast("string").alias("amount"))
    listings = stored.select("maker", "item").unionByName(direct.filter("op = 'list'").select("maker", "item")).distinct()
    whole = calls.filter((proc == "batch_update_catalog_item") & F.col("amount_ok")).select(
        F.col("business_key").alias("maker"), "seq", F.lit("reprice").alias("op"), F.trim("amount").alias("amount"))
    ends = businesses.filter(F.col("alive") & (F.col("to_seq") < LAST)).select(
        F.col("key").alias("maker"), F.col("to_seq").alias("seq"), F.lit("end").alias("op"), F.lit(None).cast("string").alias("amount"))
    spread = listings.join(whole.unionByName(ends), "maker").withColumn("kind", F.lit(REQUEST))
    return _cut(keyed_fold(stored.unionByName(direct).unionByName(spread), ["maker", "item"], price_fold, PRICES))


def listing_periods(prices: DataFrame, products: DataFrame) -> DataFrame:
    """(maker, name, item, price, from_seq, to_seq): periods at one price under one product id, cut where the id changes."""
    names = products.select(F.col("key").alias("item"), "name", F.col("from_seq").alias("a"), F.col("to_seq").alias("b"))
    held = prices.filter("event = 'period'").select("maker", "item", "price", F.col("seq").alias("from_seq"), F.col("until").alias("to_seq"))
    own = F.expr("substring(item, instr(item, '/') + 1)")
    return held.join(names, "item", "left").select(
        "maker", F.coalesce("name", own).alias("name"), "item", "price", F.greatest("from_seq", F.coalesce("a", F.lit(FIRST))).alias("from_seq"),
        F.least("to_seq", F.coalesce("b", F.lit(LAST))).alias("to_seq")).filter("from_seq < to_seq")


# ---------------------------------------------------------------- users

def user_periods(s: Snapshot, removals: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every user over time, and the verdicts of registrations and removals.

    Periods are (name, from_seq, to_seq, row columns, hospital_key, doctor_until, office_key, admin_until); a role ends
    when its business is removed.  ``calls`` are resolved calls, ``removals`` the first removal of each business name.
    """
    names = [f.name for f in s.app_user.schema.fields]
    a = [F.get("args", F.lit(k)) for k in range(8)]
    adds, doctor, admin = F.col("proc_name") == "add_user", C.is_doctor(a[5]), C.is_admin(a[5])
    granted = (~doctor | a[7].isNull() | F.coalesce(F.col("business_type") == "Hospital", F.lit(False))) & (~admin | a[6].isNull() | F.coalesce("partner_alive", F.lit(False)))
    row = F.struct(*[c.alias(n) for n, c in zip(names, (a[0], a[1], a[2], a[3], a[4], a[5], F.when(doctor, a[7]), F.lit(None).cast("string"), F.when(admin, a[6])))])
    ops = calls.filter(F.col("proc_name").isin("add_user", "delete_user")).select(
        "seq", a[0].alias("name"), adds.alias("adds"), (a[0].isNotNull() & (~adds | granted)).alias("valid"), row.alias("row"),
        F.col("business_key").alias("hospital_key"), F.col("business_until").alias("hospital_until"),
        F.col("partner_key").alias("office_key"), F.col("partner_until").alias("office_until"))
    by_name = Window.partitionBy("name").orderBy("seq")
    stored = s.app_user.select(F.col("username").alias("name"), F.lit(True).alias("stored"))
    valid = _cut(ops.filter("valid").join(stored, "name", "left").withColumn(
        "applied", F.col("adds") != F.coalesce(F.lag("adds").over(by_name), "stored", F.lit(False))))
    verdicts = ops.select("seq").join(valid.select("seq", "applied"), "seq", "left")
    events = valid.filter("applied").withColumn("to_seq", F.coalesce(F.lead("seq").over(by_name), F.lit(LAST)))
    ends = events.groupBy("name").agg(F.min("seq").alias("end"))

    def first_removal(column: str) -> DataFrame:
        return removals.select(F.col("name").alias(column), F.col("removed").alias(f"{column}_until"))

    opening = (s.app_user.join(first_removal("doctor_hospital"), "doctor_hospital", "left").join(first_removal("admin_business"), "admin_business", "left")
               .join(ends.withColumnRenamed("name", "username"), "username", "left"))
    columns = ["name", "from_seq", "to_seq", "row", "hospital_key", "hospital_until", "office_key", "office_until"]
    opening = opening.select(
        F.col("username").alias("name"), F.lit(FIRST).alias("from_seq"), F.coalesce("end", F.lit(LAST)).alias("to_seq"), F.struct(*names).alias("row"),
        _key(F.lit(None), F.col("doctor_hospital")).alias("hospital_key"), F.col("doctor_hospital_until").alias("hospital_until"),
        _key(F.lit(None), F.col("admin_business")).alias("office_key"), F.col("admin_business_until").alias("office_until"))
    both = opening.select(*columns).unionByName(events.filter("adds").withColumnRenamed("seq", "from_seq").select(*columns))
    return _cut(both.select(
        "name", "from_seq", "to_seq", "row", "hospital_key", "office_key",
        F.when(C.is_doctor("row.user_type"), F.least("to_seq", "hospital_until")).alias("doctor_until"),
        F.when(C.is_admin("row.user_type"), F.coalesce("office_until", F.lit(LAST))).alias("admin_until"))), verdicts


def admin_moves(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Decide moves of administrators (seq, name, from_seq, business, key, until, applied) as update_business_admin does.

    Users that leave count like moves to nowhere.  Each round derives everyone's office and its headcount from the
    verdicts before.
    """
    admins = users.filter("admin_until IS NOT NULL")
    moves = calls.filter((F.col("proc_name") == "update_business_admin") & F.col("business_alive") & F.col("user_admin")).select(
        "seq", F.col("user").alias("name"), F.col("user_from").alias("from_seq"), F.col("business").alias("business"),
        F.col("business_key").alias("key"), F.col("business_until").alias("until"), F.lit(False).alias("leaves"))
    leaving = admins.filter(F.col("to_seq") < LAST).select(
        F.col("to_seq").alias("seq"), "name", "from_seq", F.lit(None).cast("string").alias("business"), F.lit(None).cast("string").alias("key"),
        F.lit(LAST).alias("until"), F.lit(True).alias("leaves"))
    start = admins.select("name", "from_seq", F.col("office_key").alias("start_key"), F.col("admin_until").alias("start_until"))
    state = _cut(moves.unionByName(leaving).join(start, ["name", "from_seq"]).withColumn("applied", F.lit(True)))
    base = admins.filter(F.col("from_seq") == FIRST).groupBy(F.col("office_key").alias("at")).agg(F.count(F.lit(1)).alias("base"))
    arrivals = admins.filter(F.col("from_seq") > FIRST).select(F.col("office_key").alias("at"), F.col("from_seq").alias("seq"), F.lit(1).alias("d"))
    while True:
        last = F.last(F.when(F.col("applied") & ~F.col("leaves"), F.struct("key", "until")), ignorenulls=True).over(_before("name", "from_seq"))
        at = state.withColumn("last", last).withColumn("at", F.coalesce("last.key", "start_key")).withColumn("at_until", F.coalesce("last.until", "start_until"))
        # Whoever lost the role with their office moves no more.
        at = at.filter("at IS NOT NULL AND seq <= at_until")
        applied = at.filter("applied")
        changes = arrivals.unionByName(applied.select("at", "seq", F.lit(-1).alias("d"))).unionByName(
            applied.filter("NOT leaves").select(F.col("key").alias("at"), "seq", F.lit(1).alias("d")))
        heads = at.select("at", "seq", F.lit(0).alias("d"), F.lit(True).alias("asks")).unionByName(changes.withColumn("asks", F.lit(False))).withColumn(
            "moved", F.coalesce(F.sum("d").over(_before("at")), F.lit(0))).filter("asks").join(base, "at", "left").select(
            "seq", (F.coalesce("base", F.lit(0)) + F.col("moved") >= 2).alias("enough"))
        now = _cut(state.join(heads, "seq", "left").withColumn("now", F.col("leaves") | F.coalesce("enough", F.lit(False))))
        settled = now.filter("now != applied").isEmpty()
        state = now.withColumn("applied", F.col("now")).drop("now", "enough")
        if settled:
            return state.filter("NOT leaves")


# ---------------------------------------------------------------- budgets and stock

ACCOUNTS = ("site string, item string, event string, seq long, leg int, op string, amount string, segment long, others boolean, ok boolean, "
            "value decimal(38,4)")


def _site_fold(batches):
    """Carry the budget and the stock of one site through all calls that touch them.

    A leg of a call is ``ok`` when its account allows it; it takes effect when all other legs were ok as well.  The
    opening row without an item has what the whole site holds, the seq that removes it and the first clean-up.
    """
    names = ["site", "item", "event", "seq", "leg", "op", "amount", "segment", "others", "ok", "value"]
    out = {c: [] for c in names}
    site, held, total, stored, until, due, wiped = None, {}, 0, 0, None, None, None

    def add(item, event, seq=None, leg=None, op=None, amount=None, segment=None, others=None, ok=None, value=None):
        for c, v in zip(names, (site, item, event, seq, leg, op, amount, segment, others, ok, value)):
            out[c].append(v)

    def clean_up():
        """The clean-up that is due removes the site when its stock rows sum to zero."""
        nonlocal wiped
        if wiped is None and until is not None and due is not None and due < until and stored > 0 and total == 0:
            wiped = due
            held.update({item: None for item in held if item})
            add(None, "wiped", wiped)

    def close():
        clean_up()
        for item, left in held.items():
            add(item, "closing", ok=left is not None, value=None if left is None else Decimal(left))

    for place, item, kind, seq, leg, op, amount, others, part, count, end in rows_of(
            batches, ["site", "item", "kind", "seq", "leg", "op", "amount", "others", "segment", "stored", "until"]):
        if place != site:
            close()
            site, held, total, stored, until, due, wiped = place, {}, 0, 0, None, None, None
        if kind == OPENING:
            if item is None:
                total, stored, until, due = int(amount), count, end, part
            else:
                held[item] = EXACT.create_decimal(amount) if item == "" else int(amount)
            continue
        if part != due:
            clean_up()
            due = part
        before, has_site = held.setdefault(item), wiped is None
        n = Decimal(amount)
        if item == "":
            ok = before is not None and before >= n
            new = EXACT.quantize(EXACT.subtract(before, n), PLACES) if ok else before
            ok = ok and new < MOST_MONEY
        else:
            n, q = int(n), before or 0
            if op in ("sell", "use", "take", "circle"):
                ok, new = q >= n and (before is not None or op == "sell"), q - n
                if op == "circle":
                    ok, new = ok and has_site, max(0, new) + n
            elif op == "vanish":
                ok, new = True, None
            elif op == "zero":
                ok, new = has_site and before is None, 0
            else:
                ok, new = has_site or op == "receive", q + n
            if op in ("take", "circle", "put", "adjust"):
                new = new if new > 0 else None
            ok = ok and (new is None or -(1 << 63) <= new < 1 << 63)
        change = None
        if ok and others:
            held[item] = new
            if item == "":
                change = before - new
            else:
                total += (new or 0) - (before or 0)
                stored += (new is not None) - (before is not None)
        add(item, "leg", seq, leg, op, amount, part, others, ok, change)
        if len(out["site"]) >= FLUSH:
            yield from _rows(out)
    close()
    yield from _rows(out)


def _with_stretch(legs: DataFrame, cleans: DataFrame, low: int, high: int, n: int) -> DataFrame:
    """Add ``segment``: the next of the ``n`` clean-ups after each leg, or null.  Seqs run from ``low`` to ``high``.

    Stretches between those calls are listed under every bucket of seqs they reach into, so that a leg finds its
    stretch by an equality join.
    """
    if not n:
        return legs.withColumn("segment", F.lit(None).cast("long"))

    def bucket(seq: Column) -> Column:
        return F.floor((F.greatest(seq, F.lit(low)) - low) / ((high - low) // (n + 1) + 1))

    in_order = Window.orderBy("segment")   # one row per clean-up
    stretches = cleans.select(F.col("seq").alias("segment")).withColumn(
        "after", F.coalesce(F.lag("segment").over(in_order), F.lit(low) - 1)).select(
        "segment", "after", F.explode(F.sequence(bucket(F.col("after")), bucket(F.col("segment")))).alias("reach"))
    met = (bucket(F.col("seq")) == F.col("reach")) & (F.col("seq") > F.col("after")) & (F.col("seq") < F.col("segment"))
    return legs.join(stretches, met, "left").drop("after", "reach")


def settle_accounts(legs: DataFrame, openings: DataFrame) -> DataFrame:
    """Follow the budget and stock of all sites until the verdicts settle; what happened there, as ``_site_fold`` tells it.

    ``legs`` has (seq, leg, site, item, op, amount, segment), ``openings`` (site, item, amount, stored, until, segment).
    Starts from "everything applies".  Every round gives each leg the verdicts of its call's other legs.
    """
    openings = openings.withColumn("kind", F.lit(OPENING))
    legs = legs.withColumn("others", F.lit(True))
    same_call = Window.partitionBy("seq", F.when(F.col("event") != "leg", F.col("site")))
    refused = ~F.col("ok")
    while True:
        rows = legs.withColumn("kind", F.lit(REQUEST)).unionByName(openings, allowMissingColumns=True)
        events = _cut(keyed_fold(rows, ["site"], _site_fold, ACCOUNTS).withColumn("now", F.count_if(refused).over(same_call) == refused.cast("int")))
        legs = events.filter("event = 'leg'").select("seq", "leg", "site", "item", "op", "amount", "segment", F.col("now").alias("others"))
        if events.filter("event = 'leg' AND now != others").isEmpty():
            return events


# ---------------------------------------------------------------- everything together

@dataclass(frozen=True)
class Replay:
    """What came of a replay: the next snapshot, the verdict of every call, and what led there."""

    snapshot: Snapshot
    outcomes: DataFrame      # seq, proc_name, applied
    payments: DataFrame      # seq, proc_name, hospital key, amount taken from its budget
    businesses: DataFrame    # periods of business names
    products: DataFrame      # periods of product ids


def resolve_calls(calls: DataFrame, businesses: DataFrame, products: DataFrame) -> DataFrame:
    """``calls`` with their arguments by role, and what the business and product names in them stand for."""
    proc = F.col("proc_name")

    def argument(role: str) -> Column:
        places = F.create_map(*[F.lit(x) for item in ARGUMENTS[role].items() for x in item])
        return F.get("args", places[proc]).alias(role)

    named = calls.select("*", *[argument(role) for role in ARGUMENTS])
    amount = F.trim("amount")
    amount_ok = F.when(proc.isin(*WHOLE_AMOUNTS), amount.rlike(C.INTEGER_TEXT)).when(
        proc == "add_catalog_item", F.col("amount").isNull() | amount.rlike(C.DECIMAL_TEXT)).otherwise(amount.rlike(C.DECIMAL_TEXT))
    named = named.withColumn("amount_ok", F.coalesce(amount_ok, F.lit(False))).withColumn("amount", amount)
    places = businesses.withColumn("live_type", F.when(F.col("alive"), F.col("business_type")))
    named = _at(named, "business", places, business_key="key", business_type="live_type", business_alive="alive", business_site="site", business_until="to_seq")
    named = _at(named, "partner", places, partner_key="key", partner_alive="alive", partner_site="site", partner_until="to_seq")
    named = _at(named, "product", products, product_key="key", product_alive="alive")
    flags = ["business_alive", "business_site", "partner_alive", "partner_site", "product_alive"]
    return named.fillna(False, flags)


def replay(s: Snapshot, calls: DataFrame) -> Replay:
    """Apply all ``calls``, as ``change_calls`` gives them, to the snapshot, one after the other in increasing seq.

    A call applies when it passes the checks of its procedure at that moment; updates and deletions when what they
    name exists.  Calls of unknown procedures, with a wrong number of arguments or an unreadable number, are refused,
    and so is a call whose result wouldn't fit its column.
    """
    calls = _cut(calls)
    (products, product_verdicts), (businesses, business_verdicts) = at_once(
        calls.sparkSession, lambda: product_periods(s.product, calls), lambda: business_periods(s, calls))
    removals = _cut(businesses.filter(F.col("alive") & (F.col("to_seq") < LAST)).groupBy("name").agg(
        F.min("to_seq").alias("removed"), F.max("to_seq").alias("last_removed")))
    named = _cut(resolve_calls(calls, businesses, products))
    users, user_verdicts = user_periods(s, removals, named)
    person = users.withColumn("type", F.col("row.user_type"))
    named = _at(named, "user", person, user_type="type", user_from="from_seq", user_doctor="doctor_until", user_admin_until="admin_until")
    named = _at(named, "manager", person, manager_doctor="doctor_until")
    named = _cut(named.withColumn("user_admin", F.col("user_admin_until").isNotNull()))
    proc, arg = F.col("proc_name"), lambda k: F.get("args", F.lit(k))

    # Headers: purchases end with their hospital, usage logs with their doctor's role.
    losses = _cut(users.filter(F.col("doctor_until") < LAST).groupBy("name").agg(F.min("doctor_until").alias("first"), F.max("doctor_until").alias("last")))
    is_doctor = F.coalesce(F.col("seq") <= F.col("user_doctor"), F.lit(False))
    purchase, log = F.lit("purchase").alias("table"), F.lit("usage_log").alias("table")
    stored = s.purchase.join(removals.select(F.col("name").alias("hospital"), "removed"), "hospital", "left").select(
        purchase, "id", F.coalesce("removed", F.lit(LAST)).alias("until"), _key(F.lit(None), F.col("hospital")).alias("of")).unionByName(
        s.usage_log.join(losses.select(F.col("name").alias("doctor"), "first"), "doctor", "left").select(
            log, "id", F.coalesce("first", F.lit(LAST)).alias("until"), F.col("doctor").alias("of")))
    new = named.filter((proc == "add_transaction") & F.col("header").isNotNull() & (arg(2).isNull() | C.date_ok(arg(2)))
                       & (F.col("business").isNull() | (F.col("business_type") == "Hospital"))).select(
        purchase, "seq", F.col("header").alias("id"), F.coalesce("business_until", F.lit(LAST)).alias("until"), F.col("business_key").alias("of")).unionByName(
        named.filter((proc == "add_usage_log") & F.col("header").isNotNull() & (arg(2).isNull() | C.timestamp_ok(arg(2))) & (F.col("user").isNull() | is_doctor)).select(
            log, "seq", F.col("header").alias("id"), F.coalesce("user_doctor", F.lit(LAST)).alias("until"), F.col("user").alias("of")))
    (headers, header_verdicts), prices, admins = at_once(
        calls.sparkSession, lambda: _headers(stored, new), lambda: follow_prices(s, businesses, named), lambda: admin_moves(users, named))
    purchases, logs = [headers.filter(F.col("table") == name).drop("table") for name in ("purchase", "usage_log")]

    asked = prices.filter("event = 'ask'").select("seq", "price")

    # Budgets and stock.
    buys = _at(named.filter((proc == "add_transaction_item") & F.col("amount_ok")), "header", purchases, buyer="of").join(asked, "seq")
    cost = F.col("price") * F.col("amount").try_cast("decimal(19,0)")
    buys = buys.withColumn("cost", cost.cast("decimal(38,4)")).filter("cost > 0 AND buyer IS NOT NULL")
    uses = _at(_at(named.filter((proc == "add_usage_log_entry") & F.col("amount_ok")), "header", logs, logged_by="of"), "logged_by", users,
               works_at="hospital_key", works_until="doctor_until").filter("seq <= works_until AND works_at IS NOT NULL")

    def leg(k: int, site: str, op: str, item: str | None = "product_key", amount: str = "amount") -> Column:
        return F.struct(F.lit(k).alias("leg"), F.col(site).alias("site"), (F.col(item) if item else F.lit("")).alias("item"), F.lit(op).alias("op"),
                        F.col(amount).cast("string").alias("amount"))

    at_site = F.col("amount_ok") & F.col("business_site") & F.col("product_alive")
    stays = F.col("business_key") == F.col("partner_key")
    moves = (proc == "move_inventory") & F.col("amount_ok") & F.col("partner_site") & F.col("product_alive") & F.col("business_key").isNotNull()
    simple = named.withColumn("none", F.lit("0")).withColumn("legs", F.when(
        (proc == "charge_hospital") & F.col("amount_ok") & (F.col("business_type") == "Hospital"), F.array(leg(0, "business_key", "charge", None)))
        .when((proc == "add_subtract_inventory") & at_site, F.array(leg(0, "business_key", "adjust")))
        .when((proc == "create_zero_inventory") & F.col("business_site") & F.col("product_alive"), F.array(leg(0, "business_key", "zero", amount="none")))
        .when(moves & stays, F.array(leg(0, "business_key", "circle")))
        .when(moves, F.array(leg(0, "business_key", "take"), leg(1, "partner_key", "put"))))
    legs = (simple.select("seq", F.explode("legs").alias("l"))
            .unionByName(buys.select("seq", F.explode(F.array(leg(0, "buyer", "pay", None, "cost"), leg(1, "business_key", "sell"), leg(2, "buyer", "receive"))).alias("l")))
            .unionByName(uses.select("seq", leg(0, "works_at", "use").alias("l")))
            .select("seq", "l.*").filter("site IS NOT NULL AND item IS NOT NULL"))
    stock = s.stock.select(_key(F.lit(None), F.col("inventory_business")).alias("site"), _key(F.lit(None), F.col("product_id")).alias("item"), "quantity")
    budgets = businesses.filter("alive AND business_type = 'Hospital' AND budget IS NOT NULL")
    openings = stock.select("site", "item", F.col("quantity").cast("string").alias("amount")).unionByName(
        budgets.select(F.col("key").alias("site"), F.lit("").alias("item"), F.col("budget").cast("string").alias("amount")))
    cleans = calls.filter((proc == "delete_zero_inventory") & F.col("args").isNotNull())
    (low, high), (n, first_clean) = calls.agg(F.min("seq"), F.max("seq")).first(), cleans.agg(F.count("seq"), F.min("seq")).first()
    if n:
        # A removed product leaves a site with fewer rows, which a clean-up then sees.
        removed = products.groupBy(F.col("key").alias("item")).agg(F.max("to_seq").alias("seq")).filter(F.col("seq") < LAST)
        held = stock.select("site", "item").unionByName(legs.select("site", "item")).distinct()
        legs = legs.unionByName(held.join(removed, "item").select("seq", F.lit(0).alias("leg"), "site", "item", F.lit("vanish").alias("op"), F.lit("0").alias("amount")))
    legs = _cut(_with_stretch(legs, cleans, low, high, n))
    openings = openings.join(legs.select("site", "item").distinct(), ["site", "item"], "left_semi")
    if n:
        sites = businesses.filter("site").groupBy(F.col("key").alias("site")).agg(F.max("to_seq").alias("until"))
        openings = openings.unionByName(sites.join(stock, "site", "left").groupBy("site", "until").agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("string").alias("amount"), F.count("quantity").alias("stored")).withColumn(
            "segment", F.lit(first_clean)), allowMissingColumns=True)
    else:
        openings = openings.withColumns({c: F.lit(None).cast("long") for c in ("stored", "until")})
    events = settle_accounts(legs, _cut(openings))
    wiped = events.filter("event = 'wiped'").select("site", F.col("seq").alias("wiped"))
    posted = events.filter("event = 'leg' AND ok AND now").select("seq")
    payments = events.filter("event = 'leg' AND item = '' AND value IS NOT NULL").select("seq", F.col("site").alias("hospital"), F.col("value").alias("amount"))

    # Verdicts.
    plain = named.select("seq", F.when(proc == "update_business_address", F.col("business_alive")).when(
        proc == "update_user_password", F.col("user_from").isNotNull()).when(
        proc == "update_doctor_manager", is_doctor & F.coalesce(F.col("seq") <= F.col("manager_doctor"), F.lit(False)) & (F.col("user") != F.col("manager"))).alias("applied")).filter("applied")
    verdicts = plain
    for more in (product_verdicts, business_verdicts, user_verdicts, header_verdicts, admins.select("seq", "applied"),
                 prices.filter("event = 'applied'").select("seq", F.lit(True).alias("applied")), posted.withColumn("applied", F.lit(True)),
                 wiped.select(F.col("wiped").alias("seq"), F.lit(True).alias("applied"))):
        verdicts = verdicts.unionByName(more.filter("applied"))
    outcomes = _cut(calls.select("seq", "proc_name").join(verdicts.distinct(), "seq", "left").withColumn("applied", F.coalesce("applied", F.lit(False))))

    accepted = [rows.join(posted, "seq", "left_semi").withColumn("quantity", F.col("amount").cast("long")) for rows in (buys, uses)]
    snapshot = next_snapshot(s, calls=named.join(outcomes.filter("applied").select("seq"), "seq", "left_semi"), businesses=businesses, products=products,
                             users=users, removals=removals, losses=losses, purchases=purchases, logs=logs, prices=prices, events=events, wiped=wiped,
                             admins=admins,
                             lines=accepted[0].select(F.col("header").alias("transaction_id"), F.col("business").alias("manufacturer"),
                                                      F.col("product_key").alias("item"), "quantity", "seq"),
                             entries=accepted[1].select(F.col("header").alias("usage_log_id"), F.col("product_key").alias("item"), "quantity", "seq"))
    return Replay(snapshot, outcomes, payments, businesses, products)


# ---------------------------------------------------------------- the next tables

def _own_name(key: str) -> Column:
    return F.expr(f"substring({key}, instr({key}, '/') + 1)")


def _renamed(rows: DataFrame, products: DataFrame, column: str) -> DataFrame:
    """Write final product ids into ``column`` by the key in ``item``; rows of removed products go."""
    fates = products.filter((F.col("from_seq") > FIRST) | (F.col("to_seq") < LAST)).groupBy(F.col("key").alias("item")).agg(
        F.max(F.when(F.col("to_seq") == LAST, F.col("name"))).alias("final"), F.lit(True).alias("changed"))
    return rows.join(fates, "item", "left").filter("changed IS NULL OR final IS NOT NULL").withColumn(
        column, F.when(F.col("changed"), F.col("final")).otherwise(_own_name("item")))


def next_snapshot(s: Snapshot, calls: DataFrame, businesses: DataFrame, products: DataFrame, users: DataFrame, removals: DataFrame, losses: DataFrame,
                  purchases: DataFrame, logs: DataFrame, prices: DataFrame, events: DataFrame, wiped: DataFrame, lines: DataFrame,
                  entries: DataFrame, admins: DataFrame) -> Snapshot:
    """The ten tables after the applied ``calls``; ``lines`` and ``entries`` are the purchase lines and usage that they post."""
    arg = lambda k: F.get("args", F.lit(k))

    def applied(name: str) -> DataFrame:
        return calls.filter(F.col("proc_name") == name)

    def latest(name: str, keys: list[str], **values: Column) -> DataFrame:
        return applied(name).groupBy(*keys).agg(F.max_by(F.struct(*[v.alias(k) for k, v in values.items()]), "seq").alias("new"))

    def without(df: DataFrame, column: str) -> DataFrame:
        return df.join(removals.select(F.col("name").alias(column)), column, "left_anti")

    def item(column: str) -> Column:
        return _key(F.lit(None), F.col(column)).alias("item")

    a = {name: F.get("row", F.lit(k)) for k, (name, _) in enumerate(call_log.PROCEDURES["add_business"])}
    hospital = F.col("business_type") == "Hospital"
    added = businesses.filter((F.col("to_seq") == LAST) & F.col("row").isNotNull())
    business = without(s.business, "name").withColumn("key", _key(F.lit(None), F.col("name"))).unionByName(added.select(
        "name", "business_type", a["street"].alias("address_street"), a["city"].alias("address_city"), a["state"].alias("address_state"), a["zip"].alias("address_zip"),
        F.when(hospital, C.integer_value(a["max_doctors"], "int")).alias("max_doctors"), "budget",
        F.when(~hospital, C.integer_value(a["catalog_capacity"], "int")).alias("catalog_capacity"), "key"))
    address = {f"address_{c}": arg(k + 1) for k, c in enumerate(("street", "city", "state", "zip"))}
    closing = events.filter("event = 'closing'")
    business = (business.join(latest("update_business_address", ["business_key"], **address).withColumnRenamed("business_key", "key"), "key", "left")
                .join(closing.filter("item = ''").select(F.col("site").alias("key"), F.col("value").cast("decimal(18,4)").alias("left_over")), "key", "left")
                .withColumns({c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in address})
                .withColumn("budget", F.coalesce("left_over", "budget")))
    sites = added.select("key", F.col("name").alias("owner"), *[a[f"inventory_{c}"].alias(f"address_{c}") for c in ("street", "city", "state", "zip")])
    kept_sites = without(s.inventory, "owner").withColumn("key", _key(F.lit(None), F.col("owner")))
    inventory = kept_sites.unionByName(sites.join(kept_sites.select("key"), "key", "left_anti")).join(wiped.select(F.col("site").alias("key")), "key", "left_anti")

    new_products = applied("add_product").select("seq", arg(0).alias("name"), arg(1).alias("name_color"), arg(2).alias("name_type")).join(
        products.select("name", F.col("from_seq").alias("seq"), F.col("key").alias("item")), ["seq", "name"])
    product = _renamed(s.product.select(item("id"), "name_color", "name_type").unionByName(new_products.select("item", "name_color", "name_type")), products, "id")
    catalog_item = listing_periods(prices, products).filter(F.col("to_seq") == LAST).select(_own_name("maker").alias("manufacturer"), F.col("name").alias("product_id"), "price")

    moved = closing.filter("item != ''")
    gone = businesses.filter(F.col("alive") & (F.col("to_seq") < LAST)).select(F.col("key").alias("site"))
    untouched = s.stock.select(_key(F.lit(None), F.col("inventory_business")).alias("site"), item("product_id"), "quantity").join(
        moved.select("site", "item"), ["site", "item"], "left_anti").join(wiped.select("site"), "site", "left_anti")
    stock = untouched.unionByName(moved.filter("ok").select("site", "item", F.col("value").cast("long").alias("quantity"))).join(gone, "site", "left_anti")
    stock = _renamed(stock.withColumn("inventory_business", _own_name("site")), products, "product_id")

    purchase = without(s.purchase, "hospital").unionByName(applied("add_transaction").filter(F.coalesce("business_until", F.lit(LAST)) == LAST).select(
        F.col("header").alias("id"), F.col("business").alias("hospital"), C.date_value(arg(2)).alias("purchase_date")))

    def last_end(periods: DataFrame, column: str) -> DataFrame:
        return periods.filter(F.col("to_seq") < LAST).groupBy(F.col("name").alias(column)).agg(F.max("to_seq").alias("ended"))

    delisted = prices.filter("event = 'gone'").groupBy(_own_name("maker").alias("manufacturer"), "item").agg(F.max("seq").alias("delisted"))
    purchase_item = s.purchase_item.select("transaction_id", "manufacturer", item("product_id"), "quantity", F.lit(FIRST).alias("seq")).unionByName(lines).join(
        last_end(purchases, "transaction_id"), "transaction_id", "left").join(delisted, ["manufacturer", "item"], "left").filter(
        "coalesce(ended < seq, true) AND coalesce(delisted < seq, true)")
    without_doctors = s.usage_log.join(losses.select(F.col("name").alias("doctor")), "doctor", "left_anti")
    usage_log = without_doctors.unionByName(applied("add_usage_log").filter(F.col("user").isNull() | (F.col("user_doctor") == LAST)).select(
        F.col("header").alias("id"), F.col("user").alias("doctor"), C.timestamp_value(arg(2)).alias("logged_at")))
    usage_log_entry = s.usage_log_entry.select("usage_log_id", item("product_id"), "quantity", F.lit(FIRST).alias("seq")).unionByName(entries).join(
        last_end(logs, "usage_log_id"), "usage_log_id", "left").filter("coalesce(ended < seq, true)")

    return s.replace(
        business=business, inventory=inventory, product=product, catalog_item=catalog_item, stock=stock, purchase=purchase,
        purchase_item=_renamed(purchase_item, products, "product_id"), usage_log=usage_log, usage_log_entry=_renamed(usage_log_entry, products, "product_id"),
        app_user=_next_users(users, admins, losses, latest("update_user_password", ["user", "user_from"], password=arg(1)),
                             latest("update_doctor_manager", ["user", "user_from"], seq=F.col("seq"), manager=F.col("manager"))))


def _next_users(users: DataFrame, admins: DataFrame, losses: DataFrame, passwords: DataFrame, managers: DataFrame) -> DataFrame:
    """Users that are left, with the roles they still hold."""
    who = ["name", "from_seq"]

    def own(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col("user").alias("name"), F.col("user_from").alias("from_seq"), F.col("new").alias(alias))

    offices = admins.filter("applied").groupBy(*who).agg(F.max_by(F.struct("business", "until"), "seq").alias("office"))
    rows = users.filter(F.col("to_seq") == LAST).join(offices, who, "left").join(own(passwords, "pw"), who, "left").join(own(managers, "boss"), who, "left")
    rows = rows.withColumn("manager", F.when(F.col("boss").isNotNull(), F.col("boss.manager")).otherwise(F.col("row.doctor_manager"))).withColumn(
        "since", F.coalesce("boss.seq", F.lit(FIRST))).join(losses.select(F.col("name").alias("manager"), F.col("last").alias("lost")), "manager", "left")
    no_doctor = F.coalesce(F.col("doctor_until") < LAST, F.lit(False))
    no_admin = F.coalesce(F.coalesce("office.until", "admin_until") < LAST, F.lit(False)) & F.col("admin_until").isNotNull()
    kind, none = F.col("row.user_type"), F.lit(None).cast("string")
    return rows.select(
        F.col("name").alias("username"), "row.email", F.when(F.col("pw").isNotNull(), F.col("pw.password")).otherwise(F.col("row.password")).alias("password"),
        "row.fname", "row.lname",
        F.when(no_doctor & no_admin, none).when(no_doctor, F.when(kind.contains("Admin"), F.lit("Admin"))).when(
            no_admin, F.when(kind.contains("Doctor"), F.lit("Doctor"))).otherwise(kind).alias("user_type"),
        F.when(~no_doctor, F.col("row.doctor_hospital")).alias("doctor_hospital"),
        F.when(~no_doctor & F.coalesce(F.col("lost") < F.col("since"), F.lit(True)), F.col("manager")).alias("doctor_manager"),
        F.when(~no_admin, F.when(F.col("office").isNotNull(), F.col("office.business")).otherwise(F.col("row.admin_business"))).alias("admin_business"))


def price_history(s: Snapshot, calls: DataFrame) -> DataFrame:
    """Validity periods of every listing's price through the calls that can change the catalog.

    Returns (manufacturer, product_id, price, from_seq, from_time, to_seq, to_time); null bounds mean that the price held
    at the start, or still holds.  A listing that ends and comes back, or whose product id changes, starts a new period.
    """
    relevant = _cut(calls.filter(F.col("proc_name").isin(
        "add_business", "delete_business", "add_product", "delete_product", "rename_product_id", "add_catalog_item", "delete_catalog_item", "batch_update_catalog_item")))
    products, _ = product_periods(s.product, relevant)
    businesses, _ = business_periods(s, relevant)
    periods = listing_periods(follow_prices(s, businesses, resolve_calls(relevant, businesses, products)), products)
    times = relevant.select("seq", "called_at")
    rows = periods.select(_own_name("maker").alias("manufacturer"), F.col("name").alias("product_id"), "price",
                          F.when(F.col("from_seq") > FIRST, F.col("from_seq")).alias("from_seq"), F.when(F.col("to_seq") < LAST, F.col("to_seq")).alias("to_seq"))
    return (rows.join(times.select(F.col("seq").alias("from_seq"), F.col("called_at").alias("from_time")), "from_seq", "left")
            .join(times.select(F.col("seq").alias("to_seq"), F.col("called_at").alias("to_time")), "to_seq", "left")
            .select("manufacturer", "product_id", "price", "from_seq", "from_time", "to_seq", "to_time"))
