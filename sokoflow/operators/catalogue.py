"""Catalogue jobs: applying product commands, listing, looking up and auditing products.

Commands (insert, replace, delete) carry ``ts`` and ``seq`` and apply in ``(ts, seq)`` order. The
sequential effect is rebuilt with joins and aggregates: each product id has a birth (stored, or an
accepted insert) and a first delete after it; a replace applies when it falls between them, and the
last applied replace per id wins through ``max_by``. No per-id window is needed, so a product with a
huge number of changes is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions.jsonx import parse as parse_json
from sokoflow.functions.numbers import leading_price, leading_quantity, whole_price, whole_quantity
from sokoflow.functions.paths import segment_after, without_query
from sokoflow.functions.text import normalise_title
from sokoflow.plans.numbering import max_or_zero, number_rows
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.schemas import LENGTH_LIMITS
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize

PRODUCT_COLUMNS = ["id", "title", "description", "type", "price", "quantity", "availability", "image_urls", "created_at"]
EDITABLE = ["title", "description", "type", "price", "quantity", "availability", "image_urls"]
TITLE_MAX = LENGTH_LIMITS["products"]["title"]
TYPE_MAX = LENGTH_LIMITS["products"]["type"]


def _key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def newest_first_order() -> list[Column]:
    """created_at descending with nulls first, ties by id descending."""
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


# ---------------------------------------------------------------- cleaning


def numeric_coerce(changes: DataFrame) -> DataFrame:
    """Price and quantity values of insert and replace commands, parsed the lenient way."""
    return (
        changes.filter(F.col("op").isin("insert", "replace"))
        .select("seq", F.col("price").alias("price_text"), F.col("quantity").alias("quantity_text"))
        .distinct()
        .select(
            "seq",
            "price_text",
            leading_price(F.col("price_text")).alias("price_value"),
            "quantity_text",
            leading_quantity(F.col("quantity_text")).alias("quantity_value"),
        )
    )


def _common_reason() -> Column:
    return (
        F.when(F.col("title").isNull(), "missing_title")
        .when(F.length("title") > TITLE_MAX, "title_too_long")
        .when(F.length("type") > TYPE_MAX, "type_too_long")
    )


def classify_commands(changes: DataFrame) -> DataFrame:
    """Distinct commands with parsed ``price_value``/``quantity_value`` and a rejection ``reason``.

    Inserts parse the leading number of the text; replaces need the whole text to be a number or null.
    """
    cmds = changes.distinct()
    is_insert = F.col("op") == "insert"
    price_v = F.when(is_insert, leading_price(F.col("price"))).otherwise(whole_price(F.col("price")))
    qty_v = F.when(is_insert, leading_quantity(F.col("quantity"))).otherwise(whole_quantity(F.col("quantity")))
    cmds = cmds.withColumn("price_value", price_v).withColumn("quantity_value", qty_v)
    bad_price = F.col("price_value").isNull() & (is_insert | F.col("price").isNotNull())
    bad_qty = F.col("quantity_value").isNull() & (is_insert | F.col("quantity").isNotNull())
    reason = (
        F.when(F.col("op") == "delete", F.lit(None).cast("string"))
        .when(~F.col("op").isin("insert", "replace"), "unknown_op")
        .otherwise(
            _common_reason()
            .when(bad_price, "bad_price")
            .when(bad_qty, "bad_quantity")
        )
    )
    return cmds.withColumn("reason", reason)


# ---------------------------------------------------------------- single-kind jobs


def accepted_inserts(products: DataFrame, commands: DataFrame, last_id: int = 0) -> DataFrame:
    """Accepted insert commands as new product rows (plus ``seq``), ids after the highest stored id and ``last_id``."""
    ok = commands.filter((F.col("op") == "insert") & F.col("reason").isNull())
    base = max(max_or_zero(products, "id"), last_id)
    numbered = number_rows(ok, [F.col("ts"), F.col("seq")], name="__rank", start=base + 1)
    return numbered.select(
        F.col("__rank").alias("id"),
        "title",
        "description",
        "type",
        F.col("price_value").alias("price"),
        F.col("quantity_value").alias("quantity"),
        "availability",
        F.coalesce(F.col("image_urls"), F.array().cast("array<string>")).alias("image_urls"),
        F.col("ts").alias("created_at"),
        "seq",
        "ts",
    )


def product_insert(products: DataFrame, changes: DataFrame) -> DataFrame:
    """New catalogue rows from valid insert commands."""
    return accepted_inserts(products, classify_commands(changes)).select(*PRODUCT_COLUMNS)


def _last_values(replaces: DataFrame) -> DataFrame:
    """Per id, the editable values of the last replace by (ts, seq), nulls kept."""
    values = F.struct(*[F.col(c) for c in EDITABLE])
    return replaces.groupBy("id").agg(F.max_by(values, _key()).alias("__new"))


def _overlay(current: DataFrame, last: DataFrame) -> DataFrame:
    """Replace every editable column of matched ids; never fall back to old values."""
    joined = current.join(last, "id", "left")
    matched = F.col("__new").isNotNull()
    cols = [
        F.when(matched, F.col("__new." + c)).otherwise(F.col(c)).alias(c) if c in EDITABLE else F.col(c)
        for c in PRODUCT_COLUMNS
    ]
    return joined.select(*cols)


def _replace_rows(commands: DataFrame) -> DataFrame:
    return commands.filter((F.col("op") == "replace") & F.col("reason").isNull() & F.col("id").isNotNull()).select(
        "id",
        "ts",
        "seq",
        "title",
        "description",
        "type",
        F.col("price_value").alias("price"),
        F.col("quantity_value").alias("quantity"),
        "availability",
        "image_urls",
    )


def product_replace(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The next catalogue after applying the last valid replace per stored id."""
    last = _last_values(_replace_rows(classify_commands(changes)))
    return _overlay(products.select(*PRODUCT_COLUMNS), last)


def product_delete(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue without the ids named by delete commands."""
    ids = changes.filter((F.col("op") == "delete") & F.col("id").isNotNull()).select("id")
    return products.join(ids, "id", "left_anti")


# ---------------------------------------------------------------- the full command feed


def apply_commands(products: DataFrame, changes: DataFrame, last_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Apply a command feed in (ts, seq) order; return (next catalogue, one outcome per command).

    ``last_id`` is the highest id given so far, in case the product that had it is deleted.
    """
    cmds = classify_commands(changes)
    inserted = accepted_inserts(products, cmds, last_id)

    births = products.select("id", F.lit(True).alias("stored"), F.lit(None).cast("struct<ts:timestamp,seq:bigint>").alias("born")).unionByName(
        inserted.select("id", F.lit(False).alias("stored"), _key().alias("born"))
    )
    targeted = cmds.filter(F.col("op").isin("replace", "delete") & F.col("reason").isNull() & F.col("id").isNotNull())
    after_birth = F.col("stored") | (_key() > F.col("born"))
    deaths = (
        targeted.filter(F.col("op") == "delete")
        .join(births, "id")
        .filter(after_birth)
        .groupBy("id")
        .agg(F.min(_key()).alias("died"))
    )
    life = births.join(deaths, "id", "left")

    alive = after_birth & (F.col("died").isNull() | (_key() < F.col("died")))
    events = targeted.join(life, "id", "left").withColumn("__alive", F.coalesce(alive, F.lit(False)))
    applied_replaces = _replace_rows(events.filter((F.col("op") == "replace") & F.col("__alive")))
    last = _last_values(applied_replaces)

    survivors = (
        products.select(*PRODUCT_COLUMNS)
        .unionByName(inserted.select(*PRODUCT_COLUMNS))
        .join(deaths.select("id"), "id", "left_anti")
    )
    next_products = _overlay(survivors, last)

    # A delete applies only at the id's first death; replaces apply while the id is alive.
    applied = F.when(F.col("op") == "delete", F.coalesce(_key() == F.col("died"), F.lit(False))).otherwise(F.col("__alive"))
    target_outcomes = events.select(
        "seq", "op", F.when(applied, F.col("id")).alias("id"),
        F.when(applied, "applied").otherwise("noop").alias("outcome"), F.lit(None).cast("string").alias("reason"),
    )
    insert_outcomes = inserted.select("seq", F.lit("insert").alias("op"), "id", F.lit("applied").alias("outcome"), F.lit(None).cast("string").alias("reason"))
    rejected = cmds.filter(F.col("reason").isNotNull()).select(
        "seq", "op", F.lit(None).cast("bigint").alias("id"), F.lit("rejected").alias("outcome"), "reason"
    )
    untargeted = cmds.filter(F.col("op").isin("replace", "delete") & F.col("reason").isNull() & F.col("id").isNull()).select(
        "seq", "op", F.lit(None).cast("bigint").alias("id"), F.lit("noop").alias("outcome"), F.lit(None).cast("string").alias("reason")
    )
    outcomes = target_outcomes.unionByName(insert_outcomes).unionByName(rejected).unionByName(untargeted)
    return next_products, outcomes


def catalogue_as_of(products: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The catalogue after applying exactly the commands with ts at or before ``as_of``."""
    upto = changes.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return apply_commands(products, upto)[0]


# ---------------------------------------------------------------- reads


def products_available(products: DataFrame) -> DataFrame:
    """Storefront listing: availability true only, newest first, numbered from 1."""
    shown = products.filter(F.col("availability"))
    return number_rows(shown, newest_first_order()).select("position", *PRODUCT_COLUMNS)


def products_newest_first(products: DataFrame) -> DataFrame:
    """Staff listing of the whole catalogue, newest first, numbered from 1."""
    return number_rows(products, newest_first_order()).select(
        "position", "id", "title", "price", "quantity", "availability", "created_at"
    )


def requested_product_ids(requests: DataFrame) -> DataFrame:
    """Product ids asked for by ``GET /api/products/{id}``, one row per distinct log row."""
    seg = segment_after(without_query(F.col("path")), "/api/products/")
    return (
        requests.filter(F.col("method") == "GET")
        .select("seq", "ts", "client", "path")
        .distinct()
        .select(F.when(seg.rlike(r"^[+-]?[0-9]+$"), seg.try_cast("bigint")).alias("requested_id"))
        .filter(F.col("requested_id").isNotNull())
    )


def product_lookup(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Each requested product id with its request count and the product, or a miss."""
    asked = requested_product_ids(requests).groupBy("requested_id").agg(F.count(F.lit(1)).alias("request_count"))
    found = products.select(F.col("id").alias("requested_id"), "title", "price", "availability", F.lit(True).alias("found"))
    return asked.join(found, "requested_id", "left").select(
        "requested_id", "request_count", F.coalesce("found", F.lit(False)).alias("found"), "title", "price", "availability"
    )


def basket_lines(orders: DataFrame, items_col: str = "items") -> DataFrame:
    """Basket lines of JSON baskets: array elements that are objects with integer id and quantity."""
    v = parse_json(F.col(items_col))
    exploded = orders.withColumn("__v", v).filter(F.schema_of_variant("__v").startswith("ARRAY")).select(
        "*", F.posexplode(F.try_variant_get("__v", "$", "array<variant>")).alias("line_no", "__line")
    )
    lid = F.try_variant_get("__line", "$.id", "variant")
    qty = F.try_variant_get("__line", "$.quantity", "variant")
    return exploded.filter(F.schema_of_variant("__line").startswith("OBJECT") & _is_integer(lid) & _is_integer(qty)).select(
        *[c for c in orders.columns],
        "line_no",
        F.try_variant_get(lid, "$", "bigint").alias("product_id"),
        F.try_variant_get(qty, "$", "bigint").alias("line_quantity"),
        "__line",
    )


def _is_integer(v: Column) -> Column:
    return F.schema_of_variant(v) == "BIGINT"


def catalogue_stock_gaps(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Units ordered per product against stored stock; shortfall when orders exceed the quantity."""
    units = basket_lines(orders.select("items")).groupBy("product_id").agg(F.sum("line_quantity").alias("units_ordered"))
    q = F.col("quantity").cast("bigint")
    return units.join(products.select(F.col("id").alias("product_id"), "title", "quantity"), "product_id").select(
        "product_id",
        "title",
        "quantity",
        "units_ordered",
        F.when(q.isNotNull() & (q < F.col("units_ordered")), F.col("units_ordered") - q).otherwise(F.lit(0)).cast("bigint").alias("shortfall"),
    )


def product_title_groups(products: DataFrame) -> DataFrame:
    """Products whose titles match after NFKC, trimming, space folding and lower-casing."""
    return (
        products.withColumn("title_norm", normalise_title(F.col("title")))
        .groupBy("title_norm")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_if(F.col("availability")).alias("available"),
        )
        .filter(F.col("products") >= 2)
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_catalogue_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the product feed to the stored catalogue and publish the next snapshot.

    Writes ``products`` (a new version folder), ``product_rejects`` and ``product_outcomes`` under
    ``out_dir`` and returns the outcomes as written.
    """
    out = out_dir or new_output_dir(spark, "catalogue_ingest")
    next_products, outcomes = apply_commands(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "product_changes"))
    outcomes = materialize(outcomes)
    write_snapshot(next_products, out, "products")
    write_snapshot(outcomes.filter(F.col("outcome") == "rejected"), out, "product_rejects")
    path = write_snapshot(outcomes, out, "product_outcomes")
    return spark.read.parquet(path)


def run_catalogue_snapshot_history(spark: SparkSession, base_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The catalogue as of ``as_of`` (default: the middle of the command feed's time span), written as one version."""
    products = read_table(spark, base_dir, "products")
    changes = read_table(spark, base_dir, "product_changes")
    if as_of is None:
        as_of = changes.agg(F.timestamp_micros(F.floor((F.unix_micros(F.min("ts")) + F.unix_micros(F.max("ts"))) / 2).cast("bigint"))).first()[0]
    out = out_dir or new_output_dir(spark, "catalogue_snapshot_history")
    path = write_snapshot(catalogue_as_of(products, changes, as_of), out, "products")
    return spark.read.parquet(path).select("id", "title", "price", "quantity", "availability", "image_urls", "created_at")


def run_numeric_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_coerce(read_table(spark, base_dir, "product_changes"))


def run_products_available(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_available(read_table(spark, base_dir, "products"))


def run_products_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_newest_first(read_table(spark, base_dir, "products"))


def run_product_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_lookup(read_table(spark, base_dir, "api_requests"), read_table(spark, base_dir, "products"))


def run_product_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_insert(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "product_changes"))


def run_product_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_replace(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "product_changes"))


def run_product_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_delete(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "product_changes"))


def run_catalogue_stock_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_stock_gaps(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "shop_orders"))


def run_product_title_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_title_groups(read_table(spark, base_dir, "products"))


# ---------------------------------------------------------------- reference SQL (DuckDB) of the listings

PRODUCTS_AVAILABLE_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, title, description, type, price, quantity, availability, image_urls, created_at
FROM products WHERE availability
"""

PRODUCTS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, title, price, quantity, availability, created_at
FROM products
"""

PRODUCT_DELETE_SQL = """
SELECT * FROM products
WHERE id NOT IN (SELECT id FROM product_changes WHERE op = 'delete' AND id IS NOT NULL)
"""

_SPACE = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
NUMERIC_COERCE_SQL = rf"""
WITH c AS (
  SELECT DISTINCT seq, price AS price_text, quantity AS quantity_text
  FROM product_changes WHERE op IN ('insert', 'replace')
), t AS (
  SELECT *, regexp_replace(price_text, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS pt,
            regexp_replace(quantity_text, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS qt
  FROM c
), m AS (
  SELECT *, regexp_extract(pt, '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?', 0) AS pm,
            regexp_extract(qt, '^[+-]?[0-9]+', 0) AS qm
  FROM t
)
SELECT seq, price_text,
       CASE WHEN pm <> '' AND abs(round(try_cast(pm AS DECIMAL(38,18)), 2)) < 100000000
            THEN round(try_cast(pm AS DECIMAL(38,18)), 2)::DECIMAL(10,2) END AS price_value,
       quantity_text,
       CASE WHEN qm <> '' AND NOT regexp_matches(qt, '^[+-]?0[xX]') THEN try_cast(qm AS INTEGER) END AS quantity_value
FROM m
"""

CATALOGUE_STOCK_GAPS_SQL = """
WITH lines AS (
  SELECT unnest(CAST(json_extract(items, '$[*]') AS JSON[])) AS line
  FROM shop_orders WHERE json_valid(items) AND json_type(items::JSON) = 'ARRAY'
), typed AS (
  SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS product_id, CAST(json_extract(line, '$.quantity') AS BIGINT) AS q
  FROM lines
  WHERE json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT')
), units AS (SELECT product_id, sum(q) AS units_ordered FROM typed GROUP BY product_id)
SELECT u.product_id, p.title, p.quantity, u.units_ordered::BIGINT AS units_ordered,
       CASE WHEN p.quantity IS NOT NULL AND p.quantity < u.units_ordered THEN u.units_ordered - p.quantity ELSE 0 END::BIGINT AS shortfall
FROM units u JOIN products p ON p.id = u.product_id
"""

PRODUCT_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_requests WHERE method = 'GET'),
s AS (SELECT regexp_extract(regexp_extract(path, '^[^?]*', 0), '^/api/products/([^/]+)$', 1) AS seg FROM d),
ids AS (SELECT try_cast(seg AS BIGINT) AS requested_id FROM s WHERE regexp_matches(seg, '^[+-]?[0-9]+$')),
asked AS (SELECT requested_id, count(*) AS request_count FROM ids WHERE requested_id IS NOT NULL GROUP BY 1)
SELECT a.requested_id, a.request_count, p.id IS NOT NULL AS found, p.title, p.price, p.availability
FROM asked a LEFT JOIN products p ON p.id = a.requested_id
"""

_LEADING = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WHOLE = _LEADING + "$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _money(text: str) -> str:
    wide = f"round(try_cast({text} AS DECIMAL(38,18)), 2)"
    return f"CASE WHEN {text} <> '' AND abs({wide}) < 100000000 THEN {wide}::DECIMAL(10,2) END"


PRODUCT_INSERT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op = 'insert'),
p AS (
  SELECT *, {_money(f"regexp_extract({_trim('price')}, '{_LEADING}', 0)")} AS price_value,
         CASE WHEN regexp_extract({_trim('quantity')}, '^[+-]?[0-9]+', 0) <> '' AND NOT regexp_matches({_trim('quantity')}, '^[+-]?0[xX]')
              THEN try_cast(regexp_extract({_trim('quantity')}, '^[+-]?[0-9]+', 0) AS INTEGER) END AS quantity_value
  FROM c
),
ok AS (
  SELECT * FROM p WHERE title IS NOT NULL AND length(title) <= 255 AND coalesce(length(type) <= 100, true)
    AND price_value IS NOT NULL AND quantity_value IS NOT NULL
)
SELECT (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY ts, seq) AS id,
       title, description, type, price_value AS price, quantity_value AS quantity, availability,
       coalesce(image_urls, []::VARCHAR[]) AS image_urls, ts AS created_at
FROM ok
"""

PRODUCT_REPLACE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op = 'replace' AND id IS NOT NULL),
p AS (
  SELECT *, CASE WHEN regexp_matches({_trim('price')}, '{_WHOLE}') THEN {_money(_trim('price'))} END AS price_value,
         CASE WHEN regexp_matches({_trim('quantity')}, '^[+-]?[0-9]+$') THEN try_cast({_trim('quantity')} AS INTEGER) END AS quantity_value
  FROM c
),
ok AS (
  SELECT * FROM p WHERE title IS NOT NULL AND length(title) <= 255 AND coalesce(length(type) <= 100, true)
    AND (price IS NULL OR price_value IS NOT NULL) AND (quantity IS NULL OR quantity_value IS NOT NULL)
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS n FROM ok) WHERE n = 1)
SELECT o.id,
  CASE WHEN l.id IS NULL THEN o.title ELSE l.title END AS title,
  CASE WHEN l.id IS NULL THEN o.description ELSE l.description END AS description,
  CASE WHEN l.id IS NULL THEN o.type ELSE l.type END AS type,
  CASE WHEN l.id IS NULL THEN o.price ELSE l.price_value END AS price,
  CASE WHEN l.id IS NULL THEN o.quantity ELSE l.quantity_value END AS quantity,
  CASE WHEN l.id IS NULL THEN o.availability ELSE l.availability END AS availability,
  CASE WHEN l.id IS NULL THEN o.image_urls ELSE l.image_urls END AS image_urls,
  o.created_at
FROM products o LEFT JOIN last l ON l.id = o.id
"""


def _commands_sql(ts_filter: str = "") -> str:
    """DuckDB statement of the command feed: parsed values, reasons, new ids, births and first deaths."""
    where = f"WHERE {ts_filter}" if ts_filter else ""
    lead_price = _money(f"regexp_extract({_trim('price')}, '{_LEADING}', 0)")
    whole_price = f"CASE WHEN regexp_matches({_trim('price')}, '{_WHOLE}') THEN {_money(_trim('price'))} END"
    lead_qty = (
        f"CASE WHEN regexp_extract({_trim('quantity')}, '^[+-]?[0-9]+', 0) <> '' AND NOT regexp_matches({_trim('quantity')}, '^[+-]?0[xX]') "
        f"THEN try_cast(regexp_extract({_trim('quantity')}, '^[+-]?[0-9]+', 0) AS INTEGER) END"
    )
    whole_qty = f"CASE WHEN regexp_matches({_trim('quantity')}, '^[+-]?[0-9]+$') THEN try_cast({_trim('quantity')} AS INTEGER) END"
    return f"""
cmd AS (SELECT DISTINCT * FROM product_changes {where}),
parsed AS (
  SELECT *, CASE WHEN op = 'insert' THEN {lead_price} ELSE {whole_price} END AS pv,
            CASE WHEN op = 'insert' THEN {lead_qty} ELSE {whole_qty} END AS qv
  FROM cmd
),
classified AS (
  SELECT *, CASE WHEN op = 'delete' THEN NULL
    WHEN op NOT IN ('insert', 'replace') THEN 'unknown_op'
    WHEN title IS NULL THEN 'missing_title'
    WHEN length(title) > 255 THEN 'title_too_long'
    WHEN length(type) > 100 THEN 'type_too_long'
    WHEN pv IS NULL AND (op = 'insert' OR price IS NOT NULL) THEN 'bad_price'
    WHEN qv IS NULL AND (op = 'insert' OR quantity IS NOT NULL) THEN 'bad_quantity' END AS reason
  FROM parsed
),
inserted AS (
  SELECT (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY ts, seq) AS new_id, *
  FROM classified WHERE op = 'insert' AND reason IS NULL
),
births AS (
  SELECT id, true AS stored, NULL::TIMESTAMPTZ AS bts, NULL::BIGINT AS bseq FROM products
  UNION ALL SELECT new_id, false, ts, seq FROM inserted
),
targeted AS (SELECT * FROM classified WHERE op IN ('replace', 'delete') AND reason IS NULL AND id IS NOT NULL),
deaths AS (
  SELECT t.id, arg_min(t.ts, (epoch_us(t.ts), t.seq)) AS dts, arg_min(t.seq, (epoch_us(t.ts), t.seq)) AS dseq
  FROM targeted t JOIN births b ON b.id = t.id
  WHERE t.op = 'delete' AND (b.stored OR t.ts > b.bts OR (t.ts = b.bts AND t.seq > b.bseq))
  GROUP BY t.id
),
events AS (
  SELECT t.*, d.dts, d.dseq, b.id IS NOT NULL AND (b.stored OR t.ts > b.bts OR (t.ts = b.bts AND t.seq > b.bseq))
         AND (d.dts IS NULL OR t.ts < d.dts OR (t.ts = d.dts AND t.seq < d.dseq)) AS alive
  FROM targeted t LEFT JOIN births b ON b.id = t.id LEFT JOIN deaths d ON d.id = t.id
)
"""


CATALOGUE_INGEST_SQL = "WITH " + _commands_sql() + """
SELECT seq, op, CASE WHEN applied THEN id END AS id, CASE WHEN applied THEN 'applied' ELSE 'noop' END AS outcome, NULL AS reason
FROM (SELECT *, CASE WHEN op = 'delete' THEN coalesce(ts = dts AND seq = dseq, false) ELSE coalesce(alive, false) END AS applied FROM events)
UNION ALL SELECT seq, 'insert', new_id, 'applied', NULL FROM inserted
UNION ALL SELECT seq, op, NULL, 'rejected', reason FROM classified WHERE reason IS NOT NULL
UNION ALL SELECT seq, op, NULL, 'noop', NULL FROM classified WHERE op IN ('replace', 'delete') AND reason IS NULL AND id IS NULL
"""


def _snapshot_sql(ts_filter: str = "") -> str:
    return "WITH " + _commands_sql(ts_filter) + """,
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS n FROM events WHERE op = 'replace' AND alive)
  WHERE n = 1
),
survivors AS (
  SELECT id, title, description, type, price, quantity, availability, image_urls, created_at FROM products
  UNION ALL SELECT new_id, title, description, type, pv, qv, availability, coalesce(image_urls, []::VARCHAR[]), ts FROM inserted
)
SELECT s.id,
  CASE WHEN l.id IS NULL THEN s.title ELSE l.title END AS title,
  CASE WHEN l.id IS NULL THEN s.price ELSE l.pv END AS price,
  CASE WHEN l.id IS NULL THEN s.quantity ELSE l.qv END AS quantity,
  CASE WHEN l.id IS NULL THEN s.availability ELSE l.availability END AS availability,
  CASE WHEN l.id IS NULL THEN s.image_urls ELSE l.image_urls END AS image_urls,
  s.created_at
FROM survivors s LEFT JOIN last l ON l.id = s.id
WHERE s.id NOT IN (SELECT id FROM deaths)
"""


# The catalogue at the default time of the history job: the middle of the command feed's span.
CATALOGUE_SNAPSHOT_HISTORY_SQL = _snapshot_sql(
    "ts <= (SELECT make_timestamp(((epoch_us(min(ts)) + epoch_us(max(ts))) // 2)::BIGINT) FROM product_changes)"
)
