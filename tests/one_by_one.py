"""The cafeteria as a plain loop: one command at a time, each against the current state."""

from __future__ import annotations

from decimal import Decimal as D

OPEN = ("pending", "preparing", "ready")
STATUSES = (*OPEN, "delivered", "noshow", "cancelled")


class Cafeteria:
    """State tables as dictionaries by id; ``run`` applies the merged logs in seq order."""

    def __init__(self, tables):
        rows = {name: [r.asDict(recursive=True) for r in tables[name].collect()]
                for name in ("students", "products", "ingredients", "recipes", "meal_orders", "order_lines")}
        self.students, self.ingredients, self.orders = ({r["id"]: r for r in rows[n]} for n in ("students", "ingredients", "meal_orders"))
        self.products = {r["product_code"]: r for r in rows["products"]}
        self.recipes, self.lines = {}, {}
        for r in sorted(rows["recipes"], key=lambda r: r["id"]):
            self.recipes.setdefault(r["product_code"], []).append((r["ingredient_id"], r["qty_required"]))
        for r in sorted(rows["order_lines"], key=lambda r: r["id"]):
            self.lines.setdefault(r["order_id"], []).append((r["product_code"], r["qty"]))
        codes = [int(o["order_code"][1:]) for o in self.orders.values() if o["order_code"][:1] == "#" and o["order_code"][1:].isdigit()]
        self.code, self.next_order = max(codes, default=42), max(self.orders, default=0)
        self.outcomes, self.flips = {}, []

    def recompute(self, seq):
        for code, p in self.products.items():
            short = any(i in self.ingredients and self.ingredients[i]["stock"] is not None and q is not None and self.ingredients[i]["stock"] < q
                        for i, q in self.recipes.get(code, []))
            if p["available"] is not (not short):
                p["available"] = not short
                self.flips.append((seq, code, not short))

    def run(self, *logs):
        for c in sorted({r["seq"]: r.asDict(recursive=True) for log in logs for r in log.collect()}.values(), key=lambda c: c["seq"]):
            step = self.checkout if "request_id" in c else self.status if "order_id" in c else self.admin
            self.outcomes[c["seq"]] = step(c)

    def status(self, c):
        order, new = self.orders.get(c["order_id"]), c["new_status"]
        if new not in STATUSES:
            return "invalid_status"
        if order is None:
            return "unknown_order"
        old, order["status"] = order["status"], new
        consume, restore = old == "pending" and new == "preparing", new == "cancelled" and old in ("preparing", "ready")
        if consume or restore:
            for code, qty in self.lines.get(order["id"], []):
                for i, need in self.recipes.get(code, []) if code is not None else []:
                    item, d = self.ingredients.get(i), (qty or 0) * (need or 0)
                    if item and consume:
                        item["stock"] = max(0, (item["stock"] or 0) - d)
                    elif item and item["stock"] is not None:
                        item["stock"] += d
            self.recompute(c["seq"])
        for s in self.students.values():
            if new == "cancelled" and s["codigo"] == order["student_codigo"]:
                total, zero = order["total"] or D(0), D(0)
                stars = sum((qty or 0) * (self.products[p]["stars_reward"] or 0) for p, qty in self.lines.get(order["id"], []) if p in self.products)
                s["wallet_balance"] = None if s["wallet_balance"] is None else s["wallet_balance"] + total
                s["total_spent"], s["points"] = max(zero, (s["total_spent"] or zero) - total), max(zero, (s["points"] or zero) - stars)
        return "applied"

    def admin(self, c):
        route, s, p = c["route"], self.students.get(c["student_id"]), self.products.get(c["product_code"])
        if route == "recharge":
            if c["amount"] is None or c["amount"] <= 0 or s is None:
                return "invalid_amount" if c["amount"] is None or c["amount"] <= 0 else "unknown_student"
            s["wallet_balance"] = (s["wallet_balance"] or D(0)) + c["amount"]
        elif route == "unblock":
            if s is None:
                return "unknown_student"
            s["blocked"], s["strikes"] = False, 0
        elif route == "restock":
            item = self.ingredients.get(c["ingredient_id"])
            if c["qty"] is None or item is None:
                return "invalid_qty" if c["qty"] is None else "unknown_ingredient"
            if item["stock"] is not None:
                if item["stock"] + c["qty"] < 0:
                    return "below_zero"
                item["stock"] += c["qty"]
            self.recompute(c["seq"])
        elif route == "add_ingredient":
            if not c["name"] or c["qty"] is None:
                return "incomplete"
            if c["qty"] < 0 or (c["low_stock_threshold"] or 0) < 0:
                return "invalid_stock" if c["qty"] < 0 else "invalid_threshold"
            if any(i["name"] == c["name"] for i in self.ingredients.values()):
                return "duplicate_name"
            new = max(self.ingredients) + 1
            self.ingredients[new] = {"id": new, "name": c["name"], "stock": c["qty"]}
        elif route == "recipe":
            if c["recipe_items"] is None:
                return "invalid_format"
            kept = [(i["ingredient_id"], i["qty_required"]) for i in c["recipe_items"]
                    if i["ingredient_id"] is not None and (i["qty_required"] or 0) > 0]
            if len({i for i, _ in kept}) < len(kept):
                return "duplicate_ingredient"
            if any(i not in self.ingredients for i, _ in kept) or p is None and kept:
                return "unknown_key"
            self.recipes[c["product_code"]] = kept
            self.recompute(c["seq"])
        elif route in ("toggle", "stars", "describe"):
            if route == "stars" and (c["stars"] or 0) < 0:
                return "invalid_stars"
            if p is None:
                return "unknown_product"
            if route == "toggle":
                p["available"] = None if p["available"] is None else not p["available"]
            elif route == "stars":
                p["stars_reward"] = c["stars"]
        else:
            return "unknown_route"
        return "accepted"

    def checkout(self, c):
        code, items = c["student_codigo"], c["items"]
        if not code or not items:
            return "incomplete"
        s = min((s for s in self.students.values() if s["codigo"].lower() == code.lower()), key=lambda s: s["id"], default=None)
        if s is None:
            return "unknown_student"
        if any(o["status"] in OPEN and (o["student_codigo"] or "").lower() == code.lower() for o in self.orders.values()):
            return "active_order"
        known = [self.products.get(i["product_code"]) for i in items]
        if any(p is None or p["available"] is not True for p in known):
            return "out_of_stock"
        need = {}
        for i in items:
            for ing, q in self.recipes.get(i["product_code"], []) if i["qty"] is not None else []:
                need[ing] = need.get(ing, 0) + i["qty"] * (q or 0)
        if any((self.ingredients.get(i, {}).get("stock") or 0) < n for i, n in need.items() if i is not None):
            return "insufficient_ingredients"
        total = sum(p["price"] * i["qty"] for p, i in zip(known, items) if i["qty"] is not None)
        reward = min((i["line_no"] for i in items if i["product_code"] == "p05"), default=None)
        free = (s["points"] or 0) >= 50 and reward is not None and next(i["qty"] for i in items if i["line_no"] == reward) is not None
        total -= self.products["p05"]["price"] if free else 0
        if (s["wallet_balance"] or 0) < total:
            return "insufficient_funds"
        if any((i["qty"] or 0) <= 0 for i in items):
            return "invalid_line"
        stars = sum(i["qty"] * (p["stars_reward"] or 0) for p, i in zip(known, items))
        s["wallet_balance"], s["total_spent"] = (s["wallet_balance"] or D(0)) - total, (s["total_spent"] or D(0)) + total
        s["points"] = (s["points"] or D(0)) - (50 if free else 0) + stars
        self.next_order, self.code = self.next_order + 1, self.code + 1
        self.orders[self.next_order] = {"id": self.next_order, "order_code": f"#{self.code:03d}", "student_codigo": s["codigo"],
                                        "total": total, "status": "pending"}
        self.lines[self.next_order] = [(i["product_code"], i["qty"]) for i in items]
        return "accepted"
