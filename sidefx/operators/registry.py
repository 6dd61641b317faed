"""Ids of products and reaction terms: what is stored keeps its id, and only what is new gets one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidefx.functions.ranking import highest_id, new_ids
from sidefx.functions.text import norm
from sidefx.operators.ingest import build_drug_dimension, build_effect_dimension

#: A product is known by all its texts.
PRODUCT = ["medicinalproduct", "brand_name", "generic_name", "substance_name", "pharm_class_cs"]


def assign_ids(found: DataFrame, stored: DataFrame, keys: list[str], id: str) -> DataFrame:
    """`found`, whose rows differ in `keys`, with stored_id and id.

    stored_id is the smallest id of the stored rows with equal keys, a NULL
    equalling a NULL, or NULL if there are none; id is stored_id or else a new id.
    Once the new rows are stored, the same rows get the same ids again.
    """
    known = stored.where(F.col(id).isNotNull()).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(id).alias("stored_id"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    matched = found.join(known, same, "left").select(*found.columns, "stored_id")
    fresh = new_ids(keys, highest_id(stored, id), F.col("stored_id").isNull())
    return matched.withColumn("id", F.coalesce("stored_id", fresh))


def product_ids(raw: DataFrame, drugs: DataFrame) -> DataFrame:
    """The ids of all products that landed records name; content_key is what their bridge rows carry."""
    return assign_ids(build_drug_dimension(raw).withColumnRenamed("drug_id", "content_key"), drugs, PRODUCT, "drug_id")


def term_ids(raw: DataFrame, side_effects: DataFrame) -> DataFrame:
    """The ids of all reaction terms that landed records name, compared without regard to case and outer spaces."""
    stored = side_effects.select("side_effect_id", norm("side_effect").alias("side_effect"))
    return assign_ids(build_effect_dimension(raw).withColumnRenamed("side_effect_id", "content_key"), stored, ["side_effect"], "side_effect_id")


def new_products(products: DataFrame) -> DataFrame:
    """The rows that the drugs table lacks."""
    return products.where("stored_id is null").select(F.col("id").alias("drug_id"), *PRODUCT)


def new_terms(terms: DataFrame) -> DataFrame:
    """The rows that the side_effects table lacks."""
    return terms.where("stored_id is null").select(F.col("id").alias("side_effect_id"), "side_effect")


def with_assigned_ids(bridge: DataFrame, assigned: DataFrame, id: str) -> DataFrame:
    """Bridge rows that point at assigned ids instead of content keys; `assigned` has every key of the bridge.

    The planner takes exploded rows for a small part of their records and would
    send them all through the driver in an inner join. A left join can only
    send the ids.
    """
    ids = assigned.select(F.col("content_key").alias(id), "id")
    return bridge.join(ids, id, "left").withColumn(id, F.col("id")).select(*bridge.columns)


def assigned_labels(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Products and terms in one table: kind, label, the product's other texts, stored_id and id."""
    others = PRODUCT[1:]
    drugs = products.select(F.lit("drug").alias("kind"), F.col("medicinalproduct").alias("label"), *others, "stored_id", "id")
    none = [F.lit(None).cast("string").alias(c) for c in others]
    return drugs.unionByName(terms.select(F.lit("effect").alias("kind"), F.col("side_effect").alias("label"), *none, "stored_id", "id"))
