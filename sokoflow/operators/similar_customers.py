"""Customers under different phones whose names and addresses differ by a typing error or two.

Comparing all contacts with each other is out of reach, and so is comparing all with a common name. Two texts at most
two edits apart become equal when at most two characters are deleted from each. So every distinct name, and every
distinct address, is listed under all texts it becomes that way; those listed together are compared exactly. Contacts
meet only where both their names and their addresses are close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions.phones import canonical_phone
from sokoflow.functions.text import clean_address, normalise_title
from sokoflow.plans.materialize import materialize
from sokoflow.sources.tables import read_tables

MOST_EDITS = 2
TASK_TEXTS = 2_000


def contacts(orders: DataFrame, checkouts: DataFrame) -> DataFrame:
    """The distinct (phone, name, address) that customers gave, in comparable form; incomplete ones are left out."""
    given = orders.select("customer_phone", "customer_name", "delivery_address").unionByName(
        checkouts.select(F.col("phone_number").alias("customer_phone"), "customer_name", "delivery_address")
    ).distinct()
    phone = F.coalesce(canonical_phone(F.col("customer_phone")), F.col("customer_phone"))
    rows = given.select(phone.alias("phone"), normalise_title(F.col("customer_name")).alias("name"), clean_address(F.col("delivery_address"))[0].alias("address"))
    return rows.filter("phone is not null and name != '' and address != ''").distinct()


def _with_deletions(text: Column) -> Column:
    """Hashes of the text and of all texts left when one or two of its characters are deleted."""
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: i <= F.length(text))
    one = F.transform(places, lambda i: F.struct(i.alias("i"), without(text, i).alias("t")))
    # The second deletion comes at or after the first, so that each pair of places is taken once.
    two = F.flatten(F.transform(one, lambda d: F.transform(F.filter(places, lambda j: (j >= d["i"]) & (j < F.length(text))), lambda j: F.xxhash64(without(d["t"], j)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(one, lambda d: F.xxhash64(d["t"])), two))


def close_texts(texts: DataFrame) -> DataFrame:
    """All pairs (text, other, edits) at most ``MOST_EDITS`` apart among the distinct values of column ``text``, each text with itself too."""
    texts = materialize(texts.select("text").distinct(), "distinct_texts")
    # A text gives hundreds of rows, which Spark cannot tell from its size: without a number of parts, few tasks would list them all.
    dealt = texts.repartition(texts.count() // TASK_TEXTS + 1, "text")
    listed = materialize(dealt.select("text", F.explode(_with_deletions(F.col("text"))).alias("left")), "deletions")
    shared = listed.groupBy("left").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("left")
    listed = listed.join(shared, "left")
    met = listed.join(listed.withColumnRenamed("text", "other"), "left").filter(F.col("text") < F.col("other")).select("text", "other").distinct()
    close = materialize(met.withColumn("edits", F.levenshtein("text", "other", MOST_EDITS)).filter("edits >= 0"), "close_texts")
    itself = texts.select("text", F.col("text").alias("other"), F.lit(0).alias("edits"))
    return close.unionByName(close.select(F.col("other").alias("text"), F.col("text").alias("other"), "edits")).unionByName(itself)


def similar_customers(people: DataFrame) -> DataFrame:
    """Every pair of ``people`` (phone, name, address) with different phones, close names and close addresses."""
    people = materialize(people, "contacts")
    places = materialize(people.select("name", "address").distinct(), "names_at_addresses")
    close = lambda column: close_texts(places.select(F.col(column).alias("text"))).toDF(column, f"{column}_b", f"{column}_edits")
    reached = places.join(close("address"), "address").join(close("name"), "name")
    known = places.toDF("name_b", "address_b")
    met = materialize(reached.join(known, ["name_b", "address_b"]), "close_contacts")
    a, b = people.toDF("phone_a", "name", "address"), people.toDF("phone_b", "name_b", "address_b")
    pairs = met.join(a, ["name", "address"]).join(b, ["name_b", "address_b"]).withColumnsRenamed({"name": "name_a", "address": "address_a"})
    # Phones differ, so they alone decide which contact comes first.
    return pairs.filter("phone_a < phone_b").select("phone_a", "name_a", "address_a", "phone_b", "name_b", "address_b", "name_edits", "address_edits")


def run_similar_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_customers(contacts(*read_tables(spark, base_dir, "shop_orders", "checkouts")))
