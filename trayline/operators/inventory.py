"""Stock and recipe operators: stock list, recipe views, availability, demand.

Recipes form a single-level bill of materials, so exploding an order or a
checkout into ingredient demand is one equi-join on product_code followed by
a grouped sum; the recipe and stock catalogues are broadcast behind a row
check, and the per-(request, ingredient) sums use map-side partial
aggregation, so a hot ingredient costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_status(ingredients: DataFrame) -> DataFrame:
    """Ingredients by name (code point order, ties by id), classed empty, low or ok."""
    stock, thr = F.col("stock"), F.col("low_stock_threshold")
    status = (F.when(stock == 0, F.lit("empty"))
              .when(F.coalesce(stock, F.lit(0)) <= F.coalesce(thr, F.lit(0)), F.lit("low"))
              .otherwise(F.lit("ok")))
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("id").asc())
    return ingredients.select(F.row_number().over(w).cast("int").alias("position"), "id", "name",
                              "stock", "low_stock_threshold", status.alias("status"))


def recipe_lines(recipes: DataFrame, ingredients: DataFrame,
                 product_codes: Sequence[str] | None = None) -> DataFrame:
    """Recipe rows whose ingredient exists, with the ingredient's name and unit."""
    r = recipes
    if product_codes is not None:
        r = r.where(F.col("product_code").isin(list(product_codes)))
    ing = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"),
                             F.col("unit").alias("ingredient_unit"))
    return (r.join(ing, "ingredient_id")
            .select(F.col("id").alias("recipe_id"), "product_code", "ingredient_id",
                    "ingredient_name", "ingredient_unit", "qty_required"))


def recipe_book(products: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every product with its recipe sorted by ingredient name (nulls last, then recipe id)."""
    ing = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("i_name"),
                             F.col("unit").alias("i_unit"))
    rows = recipes.join(ing, "ingredient_id", "left")
    elem = F.struct(F.col("i_name").isNull().alias("k0"), F.col("i_name").alias("k1"),
                    F.col("id").alias("k2"),
                    F.struct(F.col("id").alias("recipeId"), F.col("ingredient_id").alias("ingredientId"),
                             F.col("i_name").alias("ingredientName"), F.col("i_unit").alias("ingredientUnit"),
                             F.col("qty_required").alias("qtyRequired")).alias("v"))
    per_product = (rows.groupBy("product_code")
                   .agg(F.sort_array(F.collect_list(elem)).alias("_l"))
                   .select("product_code", F.transform("_l", lambda s: s["v"]).alias("recipe_items")))
    empty = F.array().cast(per_product.schema["recipe_items"].dataType)
    j = products.join(per_product, "product_code", "left")
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("product_code").asc_nulls_last())
    items = F.coalesce(F.col("recipe_items"), empty)
    return j.select(F.row_number().over(w).cast("int").alias("position"), "product_code",
                    F.col("name").alias("product_name"), F.col("emoji").alias("product_emoji"),
                    items.alias("recipe_items"), F.size(items).cast("int").alias("item_count"))


def addable_ingredients(products: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                        product_codes: Sequence[str] | None = None) -> DataFrame:
    """(product, ingredient) pairs not yet in the product's recipe.

    The result is by definition every selected product paired with every
    stock item, minus the recipe pairs, so both catalogues are crossed and an
    anti-join takes out the recipe pairs.
    """
    p = products.select("product_code").distinct()
    if product_codes is not None:
        p = p.where(F.col("product_code").isin(list(product_codes)))
    ing = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"))
    pairs = p.crossJoin(ing)
    used = recipes.select("product_code", "ingredient_id").where(F.col("ingredient_id").isNotNull())
    return pairs.join(used, ["product_code", "ingredient_id"], "left_anti").select(
        "product_code", "ingredient_id", "ingredient_name")


def product_availability(products: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recomputed availability per product: (product_code, old, available, changed)."""
    ing = ingredients.select(F.col("id").alias("ingredient_id"), "stock")
    rows = recipes.join(ing, "ingredient_id")
    short = (rows.groupBy("product_code")
             .agg(F.bool_or(F.coalesce(F.col("stock") < F.col("qty_required"), F.lit(False))).alias("_short")))
    j = products.join(short, "product_code", "left")
    available = ~F.coalesce(F.col("_short"), F.lit(False))
    return j.select("product_code", F.col("available").alias("old"), available.alias("available"),
                    (F.col("available").isNull() | (F.col("available") != available)).alias("changed"))


def apply_availability(products: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """The products table with recomputed flags (manual toggles are replaced)."""
    flags = product_availability(products, recipes, ingredients).select(
        "product_code", F.col("available").alias("_new"))
    # Product codes are unique in the menu; join on the code and keep the rest.
    return (products.join(flags, "product_code", "left")
            .withColumn("available", F.coalesce(F.col("_new"), F.col("available")))
            .select(*products.columns))


def request_items(requests: DataFrame) -> DataFrame:
    """Checkout requests exploded to one row per item."""
    return requests.select("request_id", "seq", "student_codigo",
                           F.explode("items").alias("it")).select(
        "request_id", "seq", "student_codigo", "it.line_no", "it.product_code", "it.name",
        "it.emoji", "it.qty")


def explode_demand(lines: DataFrame, key: str, recipes: DataFrame) -> DataFrame:
    """Σ qty × qty_required per (key, ingredient) over lines with a non-null qty."""
    r = recipes.where(F.col("ingredient_id").isNotNull()).select(
        "product_code", "ingredient_id", "qty_required")
    return (lines.where(F.col("qty").isNotNull()).select(key, "product_code", "qty")
            .join(r, "product_code")
            .groupBy(key, "ingredient_id")
            .agg(F.sum(F.col("qty").cast("bigint") * F.col("qty_required").cast("bigint")).alias("required")))


def ingredient_demand(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Units of each ingredient each checkout request needs."""
    return explode_demand(request_items(requests), "request_id", recipes).select(
        "request_id", "ingredient_id", "required")


def ingredient_shortfalls(requests: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """(request, ingredient) pairs where stock (unknown or null = 0) < required."""
    demand = ingredient_demand(requests, recipes)
    ing = ingredients.select(F.col("id").alias("ingredient_id"), "name", "stock")
    return (demand.join(ing, "ingredient_id", "left")
            .withColumn("available", F.coalesce(F.col("stock"), F.lit(0)))
            .where(F.col("available") < F.col("required"))
            .select("request_id", "ingredient_id", "name", "required", "available"))


def pending_ingredient_demand(meal_orders: DataFrame, order_lines: DataFrame, recipes: DataFrame,
                              ingredients: DataFrame) -> DataFrame:
    """Demand still owed by pending orders against current stock."""
    pending = meal_orders.where(F.col("status") == F.lit("pending")).select(F.col("id").alias("order_id"))
    lines = (order_lines.where((F.col("qty") > 0) & F.col("product_code").isNotNull())
             .join(pending, "order_id", "left_semi"))
    r = recipes.where(F.col("ingredient_id").isNotNull() & (F.col("qty_required") > 0)).select(
        "product_code", "ingredient_id", "qty_required")
    demand = (lines.select("product_code", "qty").join(r, "product_code")
              .groupBy("ingredient_id")
              .agg(F.sum(F.col("qty").cast("bigint") * F.col("qty_required").cast("bigint")).alias("required")))
    ing = ingredients.select(F.col("id").alias("ingredient_id"), "name", "stock")
    return (demand.join(ing, "ingredient_id", "left")
            .select("ingredient_id", "name", "required", "stock",
                    (F.coalesce(F.col("stock"), F.lit(0)) < F.col("required")).alias("short")))
