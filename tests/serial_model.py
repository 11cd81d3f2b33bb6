"""A plain-Python model that applies captured calls one at a time, in seq order.

It follows the written rules of each procedure literally, row by row, with
no attempt at speed; the Spark operators are checked against it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TABLES = ["business", "inventory", "product", "catalog_item", "stock", "purchase", "purchase_item",
          "app_user", "usage_log", "usage_log_entry"]
Q4 = Decimal("0.0001")


def load(folder: str) -> dict[str, list[dict]]:
    return {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES}


def calls(folder: str, proc: str) -> list[tuple[int, list]]:
    seen = {}
    for row in pq.read_table(f"{folder}/call_log.parquet").to_pylist():
        if row["proc_name"] == proc:
            seen.setdefault(row["seq"], row["args"])
    return sorted(seen.items())


def _t(s):
    return s.strip(" ")


def int_ok(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", _t(s)) is not None


def dec_ok(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", _t(s)) is not None


def date_val(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", _t(s)):
        return None
    try:
        return dt.datetime.strptime(_t(s), "%Y-%m-%d").date()
    except ValueError:
        return None


def ts_val(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", _t(s)):
        return None
    try:
        return dt.datetime.strptime(_t(s), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def sha1(s):
    return None if s is None else hashlib.sha1(s.encode("utf-8")).hexdigest()


def is_doc(u):
    return u["user_type"] is not None and "Doctor" in u["user_type"]


def is_adm(u):
    return u["user_type"] is not None and "Admin" in u["user_type"]


def _shape(args, n):
    return args is not None and len(args) == n


class Model:
    def __init__(self, tables: dict[str, list[dict]]):
        self.t = {k: [dict(r) for r in v] for k, v in tables.items()}

    # helpers
    def business(self, name):
        return next((b for b in self.t["business"] if b["name"] == name), None)

    def stock_row(self, site, product):
        return next((r for r in self.t["stock"] if r["inventory_business"] == site and r["product_id"] == product),
                    None)

    def has_site(self, name):
        return any(i["owner"] == name for i in self.t["inventory"])

    def is_product(self, pid):
        return any(p["id"] == pid for p in self.t["product"])

    def user(self, name):
        return next((u for u in self.t["app_user"] if u["username"] == name), None)

    def set_stock(self, site, product, qty, delete_zero):
        row = self.stock_row(site, product)
        if qty == 0 and delete_zero:
            if row is not None:
                self.t["stock"].remove(row)
            return
        if row is None:
            self.t["stock"].append({"inventory_business": site, "product_id": product, "quantity": qty})
        else:
            row["quantity"] = qty

    # procedures
    def charge_hospital(self, args):
        if not _shape(args, 2) or not dec_ok(args[1]):
            return False
        b = self.business(args[0])
        if b is None or b["business_type"] != "Hospital" or b["budget"] is None:
            return False
        amount = Decimal(_t(args[1]))
        if b["budget"] - amount >= 0:
            b["budget"] = (b["budget"] - amount).quantize(Q4, rounding=ROUND_HALF_UP)
            return True
        return False

    def add_subtract_inventory(self, args):
        if not _shape(args, 3) or not int_ok(args[2]):
            return False
        p, b, d = args[0], args[1], int(_t(args[2]))
        if not self.has_site(b) or not self.is_product(p):
            return False
        row = self.stock_row(b, p)
        self.set_stock(b, p, max(0, (row["quantity"] if row else 0) + d), True)
        return True

    def move_inventory(self, args):
        if not _shape(args, 4) or not int_ok(args[3]):
            return False
        s, d, p, c = args[0], args[1], args[2], int(_t(args[3]))
        if not self.has_site(d) or not self.is_product(p):
            return False
        row = self.stock_row(s, p)
        if row is None or row["quantity"] < c:
            return False
        for where, change in ((s, -c), (d, c)):
            r = self.stock_row(where, p)
            self.set_stock(where, p, max(0, (r["quantity"] if r else 0) + change), True)
        return True

    def add_usage_log_entry(self, args):
        if not _shape(args, 3) or not int_ok(args[2]):
            return False
        log, p, c = args[0], args[1], int(_t(args[2]))
        entry = next((lg for lg in self.t["usage_log"] if lg["id"] == log), None)
        if entry is None:
            return False
        u = self.user(entry["doctor"])
        if u is None or not is_doc(u) or u["doctor_hospital"] is None:
            return False
        row = self.stock_row(u["doctor_hospital"], p)
        if row is None or row["quantity"] < c:
            return False
        row["quantity"] -= c
        self.t["usage_log_entry"].append({"usage_log_id": log, "product_id": p, "quantity": c})
        return True

    def add_transaction_item(self, args):
        if not _shape(args, 4) or not int_ok(args[3]):
            return False
        t, p, m, c = args[0], args[1], args[2], int(_t(args[3]))
        head = next((x for x in self.t["purchase"] if x["id"] == t), None)
        if head is None:
            return False
        listing = next((x for x in self.t["catalog_item"] if x["manufacturer"] == m and x["product_id"] == p), None)
        price = listing["price"] if listing and listing["price"] is not None else Decimal(0)
        seller = self.stock_row(m, p)
        held = seller["quantity"] if seller else 0
        cost = price * c
        h = self.business(head["hospital"]) if head["hospital"] is not None else None
        if not (cost > 0 and held >= c and h is not None and h["business_type"] == "Hospital"
                and h["budget"] is not None and h["budget"] >= cost):
            return False
        h["budget"] = h["budget"] - cost
        buyer = self.stock_row(h["name"], p)
        self.set_stock(h["name"], p, (buyer["quantity"] if buyer else 0) + c, False)
        seller = self.stock_row(m, p)
        self.set_stock(m, p, (seller["quantity"] if seller else 0) - c, False)
        self.t["purchase_item"].append({"transaction_id": t, "manufacturer": m, "product_id": p, "quantity": c})
        return True

    def update_business_admin(self, args):
        if not _shape(args, 2):
            return False
        a, b = args
        u = self.user(a)
        if u is None or not is_adm(u) or self.business(b) is None or u["admin_business"] is None:
            return False
        heads = sum(1 for x in self.t["app_user"] if is_adm(x) and x["admin_business"] == u["admin_business"])
        if heads < 2:
            return False
        u["admin_business"] = b
        return True

    def rename_product_id(self, args):
        if not _shape(args, 2):
            return False
        p, q = args
        if q is None or not self.is_product(p) or self.is_product(q):
            return False
        for table in ("product",):
            for r in self.t[table]:
                if r["id"] == p:
                    r["id"] = q
        for table in ("catalog_item", "stock", "purchase_item", "usage_log_entry"):
            for r in self.t[table]:
                if r["product_id"] == p:
                    r["product_id"] = q
        return True

    def batch_update_catalog_item(self, args):
        if not _shape(args, 2) or not dec_ok(args[1]):
            return False
        f = Decimal(_t(args[1]))
        for r in self.t["catalog_item"]:
            if r["manufacturer"] == args[0] and r["price"] is not None:
                r["price"] = (r["price"] * f).quantize(Q4, rounding=ROUND_HALF_UP)
        return True

    def run(self, proc: str, folder: str) -> dict[int, bool]:
        return {seq: getattr(self, proc)(args) for seq, args in calls(folder, proc)}


class FullModel(Model):
    """The serial model extended to the registrations, updates and deletes."""

    def hosp(self, name):
        b = self.business(name)
        return b is not None and b["business_type"] == "Hospital"

    def create_zero_inventory(self, args):
        if not _shape(args, 2):
            return False
        b, p = args
        if not self.has_site(b) or not self.is_product(p) or self.stock_row(b, p) is not None:
            return False
        self.t["stock"].append({"inventory_business": b, "product_id": p, "quantity": 0})
        return True

    def add_usage_log(self, args):
        if not _shape(args, 3):
            return False
        lid, doc, ts = args
        if lid is None or any(lg["id"] == lid for lg in self.t["usage_log"]):
            return False
        if doc is not None and not (self.user(doc) and is_doc(self.user(doc))):
            return False
        if ts is not None and ts_val(ts) is None:
            return False
        self.t["usage_log"].append({"id": lid, "doctor": doc, "logged_at": ts_val(ts) if ts is not None else None})
        return True

    def add_transaction(self, args):
        if not _shape(args, 3):
            return False
        tid, h, d = args
        if tid is None or any(p["id"] == tid for p in self.t["purchase"]):
            return False
        if h is not None and not self.hosp(h):
            return False
        if d is not None and date_val(d) is None:
            return False
        self.t["purchase"].append({"id": tid, "hospital": h, "purchase_date": date_val(d) if d is not None else None})
        return True

    def add_product(self, args):
        if not _shape(args, 3) or args[0] is None or self.is_product(args[0]):
            return False
        self.t["product"].append({"id": args[0], "name_color": args[1], "name_type": args[2]})
        return True

    def add_catalog_item(self, args):
        if not _shape(args, 3):
            return False
        m, p, price = args
        b = self.business(m)
        if b is None or b["business_type"] != "Manufacturer" or not self.is_product(p):
            return False
        if any(c["manufacturer"] == m and c["product_id"] == p for c in self.t["catalog_item"]):
            return False
        if price is not None and not dec_ok(price):
            return False
        value = None if price is None else Decimal(_t(price)).quantize(Q4, rounding=ROUND_HALF_UP)
        self.t["catalog_item"].append({"manufacturer": m, "product_id": p, "price": value})
        return True

    def add_business(self, args):
        if not _shape(args, 13):
            return False
        name, street, city, state, zip_, kind, maxd, budget, cap, ist, icity, istate, izip = args
        if name is None or self.business(name) is not None or kind not in ("Hospital", "Manufacturer"):
            return False

        def int32(x):
            return int_ok(x) and -2 ** 31 <= int(_t(x)) < 2 ** 31

        if kind == "Hospital" and not ((maxd is None or int32(maxd)) and (budget is None or dec_ok(budget))):
            return False
        if kind == "Manufacturer" and not (cap is None or int32(cap)):
            return False
        hosp = kind == "Hospital"
        self.t["business"].append({
            "name": name, "business_type": kind, "address_street": street, "address_city": city,
            "address_state": state, "address_zip": zip_,
            "max_doctors": int(_t(maxd)) if hosp and maxd is not None else None,
            "budget": Decimal(_t(budget)).quantize(Q4, rounding=ROUND_HALF_UP) if hosp and budget is not None else None,
            "catalog_capacity": int(_t(cap)) if not hosp and cap is not None else None})
        if not self.has_site(name):
            self.t["inventory"].append({"owner": name, "address_street": ist, "address_city": icity,
                                        "address_state": istate, "address_zip": izip})
        return True

    def add_user(self, args):
        if not _shape(args, 8):
            return False
        name, email, pw, fn, ln, kind, managing, working = args
        if name is None or self.user(name) is not None:
            return False
        doc = kind is not None and "Doctor" in kind
        adm = kind is not None and "Admin" in kind
        if doc and working is not None and not self.hosp(working):
            return False
        if adm and managing is not None and self.business(managing) is None:
            return False
        self.t["app_user"].append({
            "username": name, "email": email, "password": sha1(pw), "fname": fn, "lname": ln, "user_type": kind,
            "doctor_hospital": working if doc else None, "doctor_manager": None,
            "admin_business": managing if adm else None})
        return True

    def update_business_address(self, args):
        if not _shape(args, 5):
            return False
        b = self.business(args[0])
        if b is None:
            return False
        b["address_street"], b["address_city"], b["address_state"], b["address_zip"] = args[1:]
        return True

    def update_doctor_manager(self, args):
        if not _shape(args, 2):
            return False
        d, m = self.user(args[0]), self.user(args[1])
        if d is None or m is None or not is_doc(d) or not is_doc(m) or args[0] == args[1]:
            return False
        d["doctor_manager"] = args[1]
        return True

    def update_user_password(self, args):
        if not _shape(args, 2):
            return False
        u = self.user(args[0])
        if u is None:
            return False
        u["password"] = sha1(args[1])
        return True

    def delete_product(self, args):
        if not _shape(args, 1) or not self.is_product(args[0]):
            return False
        p = args[0]
        self.t["product"] = [r for r in self.t["product"] if r["id"] != p]
        for table in ("catalog_item", "stock", "purchase_item", "usage_log_entry"):
            self.t[table] = [r for r in self.t[table] if r["product_id"] != p]
        return True

    def delete_catalog_item(self, args):
        if not _shape(args, 2):
            return False
        m, p = args
        if not any(c["manufacturer"] == m and c["product_id"] == p for c in self.t["catalog_item"]):
            return False
        self.t["catalog_item"] = [c for c in self.t["catalog_item"] if not (c["manufacturer"] == m and c["product_id"] == p)]
        self.t["purchase_item"] = [r for r in self.t["purchase_item"]
                                   if not (r["manufacturer"] == m and r["product_id"] == p)]
        return True

    def delete_zero_inventory(self, args):
        if not _shape(args, 0):
            return False
        totals = {}
        for r in self.t["stock"]:
            totals[r["inventory_business"]] = totals.get(r["inventory_business"], 0) + r["quantity"]
        doomed = {o for o, tot in totals.items() if tot == 0 and self.has_site(o)}
        self.t["inventory"] = [i for i in self.t["inventory"] if i["owner"] not in doomed]
        self.t["stock"] = [r for r in self.t["stock"] if r["inventory_business"] not in doomed]
        return True

    def _drop_doctors(self, names):
        logs = {lg["id"] for lg in self.t["usage_log"] if lg["doctor"] in names}
        self.t["usage_log"] = [lg for lg in self.t["usage_log"] if lg["id"] not in logs]
        self.t["usage_log_entry"] = [e for e in self.t["usage_log_entry"] if e["usage_log_id"] not in logs]
        for u in self.t["app_user"]:
            if u["doctor_manager"] in names:
                u["doctor_manager"] = None

    def delete_user(self, args):
        if not _shape(args, 1):
            return False
        u = self.user(args[0])
        if u is None:
            return False
        self.t["app_user"].remove(u)
        if is_doc(u):
            self._drop_doctors({u["username"]})
        return True

    def delete_business(self, args):
        if not _shape(args, 1) or self.business(args[0]) is None:
            return False
        name = args[0]
        self.t["business"] = [b for b in self.t["business"] if b["name"] != name]
        self.t["inventory"] = [i for i in self.t["inventory"] if i["owner"] != name]
        self.t["stock"] = [r for r in self.t["stock"] if r["inventory_business"] != name]
        gone_tx = {p["id"] for p in self.t["purchase"] if p["hospital"] == name}
        self.t["purchase"] = [p for p in self.t["purchase"] if p["hospital"] != name]
        listed = {(c["manufacturer"], c["product_id"]) for c in self.t["catalog_item"] if c["manufacturer"] == name}
        self.t["catalog_item"] = [c for c in self.t["catalog_item"] if c["manufacturer"] != name]
        self.t["purchase_item"] = [r for r in self.t["purchase_item"] if r["transaction_id"] not in gone_tx
                                   and (r["manufacturer"], r["product_id"]) not in listed]
        lost = set()
        for u in self.t["app_user"]:
            kind = u["user_type"]
            doc = is_doc(u) and u["doctor_hospital"] == name
            adm = is_adm(u) and u["admin_business"] == name
            if doc:
                lost.add(u["username"])
                u["doctor_hospital"] = None
                u["doctor_manager"] = None
            if adm:
                u["admin_business"] = None
            if doc and adm:
                u["user_type"] = None
            elif doc:
                u["user_type"] = "Admin" if "Admin" in kind else None
            elif adm:
                u["user_type"] = "Doctor" if "Doctor" in kind else None
        self._drop_doctors(lost)
        return True
