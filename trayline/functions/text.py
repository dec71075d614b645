"""Text rules: code normalisation, the campus address pattern, display labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campus address domains accepted at sign-in; the second is the truncated form
# the sign-in pattern also lets through.
DEFAULT_DOMAINS = ("campus.example.edu", "campus.example.ed")

# Status labels shown on order cards and tickets, by stored status.
# A status without a label (preparing, invalid values) is shown as stored.
STATUS_LABELS = {
    "pending": "⏳ Pendiente",
    "ready": "✅ Listo",
    "delivered": "📦 Entregado",
    "cancelled": "❌ Cancelado",
    "noshow": "⚠️ No Recogido",
}

# Menu card category labels by exact category; anything else is "Producto".
CATEGORY_LABELS = {"sandwiches": "Sándwich", "bebidas": "Bebida", "snacks": "Snack"}
OTHER_CATEGORY_LABEL = "Producto"

# Whitespace as the browser's String.trim and /\s+/ see it: ASCII blanks,
# no-break and other Unicode spaces, line and paragraph separators, BOM.
JS_SPACE_CLASS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def code_key(col: Column) -> Column:
    """Login codes compare without regard to case and without trimming."""
    return F.lower(col)


def js_trim(col: Column) -> Column:
    """Trim every kind of whitespace from both ends (tabs and no-break spaces too)."""
    return F.regexp_replace(col, rf"^{JS_SPACE_CLASS}+|{JS_SPACE_CLASS}+\z", "")


def address_pattern(domains: Sequence[str] = DEFAULT_DOMAINS) -> str:
    """Campus address: e_, 9 or 10 digits, one letter, @ and a listed domain.

    Case-insensitive and anchored at the very end of the text (``\\z``), so a
    trailing newline does not pass.
    """
    alternatives = "|".join(re.escape(d) for d in domains)
    return rf"(?i)^e_[0-9]{{9,10}}[a-z]@(?:{alternatives})\z"


def ends_with_domain(email: Column, domains: Sequence[str] = DEFAULT_DOMAINS) -> Column:
    cond = F.lit(False)
    for d in domains:
        cond = cond | email.endswith("@" + d)
    return cond


def blank(col: Column) -> Column:
    """Null or the empty string."""
    return col.isNull() | (col == F.lit(""))


def money_text(amount: Column) -> Column:
    """'S/ ' and the amount with exactly two decimals, no thousands separator."""
    return F.concat(F.lit("S/ "), amount.cast("decimal(18,2)").cast("string"))


def label_map(col: Column, labels: dict[str, str], default: Column) -> Column:
    expr = None
    for key, label in labels.items():
        expr = (F.when(col == F.lit(key), F.lit(label)) if expr is None
                else expr.when(col == F.lit(key), F.lit(label)))
    return expr.otherwise(default)
