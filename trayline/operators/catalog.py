"""Menu operators: listings, featured items, recommendations, card texts and menu edits.

The menu is a catalogue of a few hundred rows at any scale, so ordering it
with a single window is cheap; operators that meet the large tables
(students) join the menu by broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.text import CATEGORY_LABELS, OTHER_CATEGORY_LABEL, blank, label_map, money_text
from trayline.sources.tables import distinct_commands

# Default description shown on a menu card without one.
DEFAULT_DESCRIPTION = "Pregunta en la barra qué lleva hoy."


def list_products(products: DataFrame, category: str | None = None) -> DataFrame:
    """Menu in id order, unavailable items included; None, '' or 'todos' = all."""
    p = products
    if category not in (None, "", "todos"):
        p = p.where(F.col("category") == F.lit(category))
    w = Window.orderBy(F.col("id").asc())
    return p.select(F.row_number().over(w).cast("int").alias("position"), "id", "product_code",
                    "name", "category", "price", "available")


def featured_products(products: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest-id products that are not switched off (null passes)."""
    top = products.where(F.coalesce(F.col("available"), F.lit(True))).orderBy("id").limit(k)
    w = Window.orderBy("id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "product_code",
                      "name", "price")


def available_count(products: DataFrame) -> DataFrame:
    return products.agg(F.count_if(F.col("available") == F.lit(True)).cast("bigint")
                        .alias("available_products"))


def recommend_products(students: DataFrame, products: DataFrame, k: int = 3,
                       seed: int = 7) -> DataFrame:
    """Up to k distinct available products per student, random but repeatable.

    Candidates are numbered 0..c-1 in a seeded hash order; each student hashes
    to an offset and takes the k consecutive positions from it (modulo c), so
    picks are distinct and every candidate is picked about equally often.
    Students and candidates meet in an equi-join on the position.
    """
    cand = products.where(F.col("available") == F.lit(True)).select("product_code")
    shuffle_key = F.xxhash64(F.lit(seed), F.col("product_code"))
    cand = cand.withColumn(
        "pos", (F.row_number().over(Window.orderBy(shuffle_key, F.col("product_code"))) - 1).cast("bigint"))
    c = cand.count()
    if c == 0:
        return students.sparkSession.createDataFrame([], "student_id bigint, slot int, product_code string")
    slots = min(k, c)
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(c))
    picks = students.select(
        F.col("id").alias("student_id"),
        F.posexplode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("i", "_v"),
        offset.alias("_off"))
    picks = picks.withColumn("pos", F.pmod(F.col("_off") + F.col("i"), F.lit(c)))
    return (picks.join(cand, "pos")
            .select("student_id", (F.col("i") + 1).cast("int").alias("slot"), "product_code"))


def menu_report(products: DataFrame, preview: int = 60,
                default_text: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Menu card texts per product."""
    cat = F.col("category")
    desc = F.col("description")
    return products.select(
        "product_code",
        F.concat(F.upper(F.substring(cat, 1, 1)), F.expr("substring(category, 2)")).alias("category_title"),
        label_map(cat, CATEGORY_LABELS, F.lit(OTHER_CATEGORY_LABEL)).alias("category_label"),
        money_text(F.col("price")).alias("price_text"),
        F.when(blank(desc), F.lit(default_text)).otherwise(desc).alias("description_text"),
        F.when(blank(desc), F.lit(None).cast("string"))
        .when(F.length(desc) > preview, F.concat(F.substring(desc, 1, preview), F.lit(".")))
        .otherwise(desc).alias("preview"))


def export_products(products: DataFrame) -> DataFrame:
    """Menu records in the client's camelCase form."""
    nullif_empty = lambda c: F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))
    return products.select(
        "id", F.col("product_code").alias("productCode"), "name", "category", "price", "emoji",
        "available", F.col("counts_sandwich").alias("countsSandwich"),
        F.coalesce(F.col("stars_reward"), F.lit(0)).alias("starsReward"),
        nullif_empty("description").alias("description"),
        nullif_empty("image_url").alias("imageUrl"))


def route_commands(admin_commands: DataFrame, route: str) -> DataFrame:
    """One route's admin commands, copies removed."""
    return distinct_commands(admin_commands.where(F.col("route") == F.lit(route)))


def _known_product(cmds: DataFrame, products: DataFrame) -> DataFrame:
    codes = products.select(F.col("product_code").alias("_known")).distinct()
    return cmds.join(codes, cmds["product_code"] == codes["_known"], "left")


def toggle_products(products: DataFrame, admin_commands: DataFrame
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply availability toggles: (per-product result, new products, rejected).

    Each accepted command flips the flag once, so the flag flips when a
    product has an odd number of them; a null flag stays null.
    """
    cmds = _known_product(route_commands(admin_commands, "toggle"), products)
    rejected = cmds.where(F.col("_known").isNull()).select(
        "seq", "route", "product_code", F.lit("unknown_product").alias("reason"))
    counts = (cmds.where(F.col("_known").isNotNull()).groupBy("product_code")
              .agg(F.count(F.lit(1)).alias("toggles")))
    joined = products.join(counts, "product_code", "left")
    flipped = F.when(F.col("toggles") % 2 == 1, ~F.col("available")).otherwise(F.col("available"))
    new_products = joined.withColumn("available", flipped).select(*products.columns)
    result = joined.where(F.col("toggles").isNotNull()).select(
        "product_code", "toggles", flipped.alias("available"))
    return result, new_products, rejected


def set_product_stars(products: DataFrame, admin_commands: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set star rewards; the highest-seq valid command per product wins."""
    cmds = _known_product(route_commands(admin_commands, "stars"), products)
    reason = (F.when(F.col("stars") < 0, F.lit("invalid_stars"))
              .when(F.col("_known").isNull(), F.lit("unknown_product")))
    cmds = cmds.withColumn("reason", reason)
    rejected = cmds.where(F.col("reason").isNotNull()).select("seq", "route", "product_code", "reason")
    result = (cmds.where(F.col("reason").isNull()).groupBy("product_code")
              .agg(F.max_by("stars", "seq").alias("stars_reward"),
                   F.count(F.lit(1)).alias("commands")))
    joined = products.join(result.select("product_code", F.col("stars_reward").alias("_new"),
                                         F.lit(True).alias("_hit")), "product_code", "left")
    new_products = joined.withColumn(
        "stars_reward", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("stars_reward"))
    ).select(*products.columns)
    return result.select("product_code", "stars_reward", "commands"), new_products, rejected


def backfill_products(products: DataFrame, admin_commands: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bulk update by key: descriptions and images from describe commands.

    Returns (per-product result, new products, rejected updates).
    """
    cmds = _known_product(route_commands(admin_commands, "describe"), products)
    rejected = cmds.where(F.col("_known").isNull()).select(
        "seq", "route", "product_code", F.lit("unknown_product").alias("reason"))
    latest = (cmds.where(F.col("_known").isNotNull()).groupBy("product_code")
              .agg(F.max_by(F.struct("description", "image_url"), "seq").alias("_u")))
    joined = products.join(latest, "product_code", "left")
    hit = F.col("_u").isNotNull()
    new_products = (joined
                    .withColumn("description", F.when(hit, F.col("_u.description")).otherwise(F.col("description")))
                    .withColumn("image_url", F.when(hit, F.col("_u.image_url")).otherwise(F.col("image_url")))
                    .withColumn("updated", hit))
    result = new_products.select("product_code", "description", "image_url", "updated")
    return result, new_products.select(*products.columns), rejected
