"""Learned jobs: filling missing product categories, scoring payment success at checkout, and
forecasting daily checkouts. All training and scoring run as Spark jobs (Spark ML or aggregates).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.functions.jsonx import parse as parse_json
from sokoflow.functions.numbers import whole_price
from sokoflow.functions.phones import canonical_phone
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize

HOLDOUT_MODULUS = 5  # labelled products with id divisible by this are held out
OUTCOME_HOLDOUT_DAYS = 15
FORECAST_DAYS = 7
FORECAST_HALF_LIFE_DAYS = 14.0


# ---------------------------------------------------------------- product categories


def category_labels(products: DataFrame) -> DataFrame:
    label = F.lower(F.trim(F.col("type")))
    return products.select(
        "id", "title", "description", F.when(label != "", label).alias("label"), F.lower(F.col("title")).alias("title_key")
    )


def product_type_classifier(products: DataFrame, holdout_modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Predict a category for every product from its title and description.

    A title seen among training products takes the majority category of that exact title (with the
    share as confidence); other products take a multinomial Naive Bayes prediction over hashed title
    and description words.
    """
    rows = category_labels(products)
    train = rows.filter(F.col("label").isNotNull() & (F.col("id") % holdout_modulus != 0))
    text = rows.withColumn("title_text", F.coalesce("title", F.lit(""))).withColumn("desc_text", F.coalesce("description", F.lit("")))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="title_text", outputCol="title_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            RegexTokenizer(inputCol="desc_text", outputCol="desc_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="title_words", outputCol="title_tf", numFeatures=1 << 14),
            HashingTF(inputCol="desc_words", outputCol="desc_tf", numFeatures=1 << 14),
            VectorAssembler(inputCols=["title_tf", "desc_tf"], outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=0.5, modelType="multinomial"),
        ]
    )
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    model = pipeline.fit(indexer.transform(text.join(train.select("id"), "id", "left_semi")))
    labels = indexer.labels
    scored = model.transform(text)
    scored = IndexToString(inputCol="prediction", outputCol="nb_label", labels=labels).transform(scored)
    scored = scored.select("id", "title_key", "nb_label", F.array_max(vector_to_array("probability")).alias("nb_conf"))

    by_title = train.groupBy("title_key", "label").agg(F.count(F.lit(1)).alias("n"))
    title_major = by_title.groupBy("title_key").agg(
        F.max_by("label", F.struct(F.col("n"), F.col("label"))).alias("title_label"),
        (F.max("n") / F.sum("n")).alias("title_conf"),
    )
    out = scored.join(title_major, "title_key", "left")
    return out.select(
        "id",
        F.coalesce("title_label", "nb_label").alias("predicted_type"),
        F.coalesce("title_conf", "nb_conf").cast("double").alias("confidence"),
    )


def classifier_accuracy(products: DataFrame, predictions: DataFrame, holdout_modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Held-out accuracy of the predictions and of the exact-title majority baseline."""
    rows = category_labels(products)
    train = rows.filter(F.col("label").isNotNull() & (F.col("id") % holdout_modulus != 0))
    held = rows.filter(F.col("label").isNotNull() & (F.col("id") % holdout_modulus == 0))
    overall = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()["label"]
    title_major = train.groupBy("title_key", "label").count().groupBy("title_key").agg(
        F.max_by("label", F.struct(F.col("count"), F.col("label"))).alias("title_label")
    )
    j = held.join(predictions, "id").join(title_major, "title_key", "left")
    return j.agg(
        F.avg((F.col("predicted_type") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.coalesce(F.col("title_label"), F.lit(overall)) == F.col("label")).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    )


# ---------------------------------------------------------------- payment outcome


def _prior_counts(chk: DataFrame, hist: DataFrame, name: str) -> DataFrame:
    """Per checkout, how many ``hist`` rows of its customer were created strictly before it.

    Both are merged in (customer, time) order with checkouts first on equal times; a checkout's
    position in the merge minus its position among checkouts counts the earlier history rows.
    Numbering is distributed (no per-customer window), so a customer with a huge history is not one task.
    """
    from sokoflow.operators.notifications import keyed_positions

    order_c = [F.col("customer"), F.col("ts"), F.col("k"), F.col("tie")]
    c = chk.select("customer", "ts", F.lit(0).alias("k"), F.col("seq").alias("tie"), "order_id")
    h = hist.select("customer", "ts", F.lit(1).alias("k"), F.lit(0).cast("bigint").alias("tie"), F.lit(None).cast("string").alias("order_id"))
    merged = keyed_positions(c.unionByName(h), order_c, "customer", "upos").filter(F.col("k") == 0)
    own = keyed_positions(c, order_c, "customer", "cpos")
    return merged.join(own.select("order_id", "cpos"), "order_id").select("order_id", (F.col("upos") - F.col("cpos")).alias(name))


def outcome_features(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Checkout-time features: the checkout row and the customer's stored orders created before it."""
    phone = canonical_phone(F.col("phone_number"))
    chk = accepted.select(
        F.col("external_reference").alias("order_id"), "ts", "seq", phone.alias("customer"), "phone_number", "amount",
        "items", "customer_name", "delivery_address",
    )
    hist = orders.select(
        canonical_phone(F.col("customer_phone")).alias("customer"), F.col("created_at").alias("ts"),
        (F.col("payment_status") == "success").alias("paid"),
    ).filter(F.col("customer").isNotNull() & F.col("ts").isNotNull())
    known = chk.filter(F.col("customer").isNotNull())
    prior = _prior_counts(known, hist, "prior_orders").join(_prior_counts(known, hist.filter("paid"), "prior_paid"), "order_id")
    v = parse_json(F.col("items"))
    typed = F.col("phone_number")
    f = chk.join(prior, "order_id", "left").select(
        "order_id", "ts",
        F.log1p(F.coalesce(whole_price(F.col("amount")).cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)).cast("double").alias("lines"),
        F.coalesce("prior_orders", F.lit(0)).cast("double").alias("prior_orders"),
        ((F.coalesce("prior_paid", F.lit(0)) + 1) / (F.coalesce("prior_orders", F.lit(0)) + 2)).cast("double").alias("prior_paid_rate"),
        typed.startswith("+").cast("double").alias("phone_plus"),
        typed.rlike(r"\s").cast("double").alias("phone_spaces"),
        typed.startswith("254").cast("double").alias("phone_254"),
        (F.hour("ts") / 24.0).alias("hour"),
        (F.length("delivery_address") > 80).cast("double").alias("long_address"),
    )
    return f


OUTCOME_FEATURES = ["log_amount", "lines", "prior_orders", "prior_paid_rate", "phone_plus", "phone_spaces", "phone_254", "hour", "long_address"]


def payment_outcome_model(accepted: DataFrame, orders: DataFrame, final: DataFrame, holdout_days: int = OUTCOME_HOLDOUT_DAYS) -> DataFrame:
    """Probability that each accepted order ends successfully paid, from checkout-time features.

    Trains a regularised logistic regression on orders whose checkout falls before the last
    ``holdout_days`` days and scores every accepted order; ``is_holdout`` and ``label`` are kept for
    evaluation. The regularisation strength is chosen on the latest fifth of the training period, so
    that weak features cannot push the predictions far from the base rate.
    """
    feats = outcome_features(accepted, orders)
    labels = final.select("order_id", (F.col("payment_status") == "success").cast("double").alias("label"))
    data = materialize(feats.join(labels, "order_id"), "outcome_features")  # read by the split, the fits and the scoring
    cut = data.agg(F.max("ts")).first()[0]
    data = data.withColumn("is_holdout", F.col("ts") > F.lit(cut) - F.expr(f"INTERVAL {holdout_days} DAYS"))
    train = materialize(data.filter(~F.col("is_holdout")))
    split = train.agg(F.percentile_approx(F.unix_micros("ts"), 0.8)).first()[0]
    fit_part = train.filter(F.unix_micros("ts") <= split)
    val_part = train.filter(F.unix_micros("ts") > split).withColumn("is_holdout", F.lit(True))
    best = None
    for reg in REGULARISATION_GRID:
        scored_val = _outcome_pipeline(reg).fit(fit_part).transform(val_part.unionByName(fit_part.withColumn("is_holdout", F.lit(False))))
        loss = log_loss(scored_val.select(vector_to_array("probability")[1].alias("probability"), "label", "is_holdout")).first()[0]
        if best is None or loss < best[0]:
            best = (loss, reg)
    scored = _outcome_pipeline(best[1]).fit(train).transform(data)
    return scored.select("order_id", vector_to_array("probability")[1].alias("probability"), "label", "is_holdout")


REGULARISATION_GRID = [0.01, 0.1, 1.0, 10.0]


def _outcome_pipeline(reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=OUTCOME_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=50),
        ]
    )


def log_loss(scored: DataFrame) -> DataFrame:
    """Held-out log loss of the model and of predicting the training success rate for every order."""
    rate = scored.filter(~F.col("is_holdout")).agg(F.avg("label")).first()[0]
    eps = 1e-15

    def ll(p):
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

    return scored.filter("is_holdout").agg(
        F.avg(ll(F.col("probability"))).alias("model_log_loss"), F.avg(ll(F.lit(rate))).alias("baseline_log_loss")
    )


# ---------------------------------------------------------------- daily checkouts


def daily_series(accepted: DataFrame) -> DataFrame:
    """Accepted checkouts per UTC day, with 0 for days without any between the first and last day."""
    counts = accepted.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def daily_order_forecast(accepted: DataFrame, horizon: int = FORECAST_DAYS, half_life: float = FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days of the series from all the days before them.

    The series has no clear weekly pattern, so the forecast is its level: the mean of the training days,
    each day weighing half as much as one ``half_life`` days later. The series' first day, which a feed
    usually covers only in part, counts only when it is the only one. The series is one row per day, so its windows are small.
    """
    s = daily_series(accepted).withColumn("back", F.row_number().over(Window.orderBy(F.col("day").desc())))
    train = s.filter(F.col("back") > horizon)
    oldest = F.max("back").over(Window.partitionBy())
    weight = F.when((F.col("oldest") == F.col("back")) & (F.col("back") > horizon + 1), 0.0).otherwise(F.pow(F.lit(0.5), F.col("back") / half_life))
    level = train.withColumn("oldest", oldest).withColumn("w", weight).agg(F.sum(F.col("w") * F.col("n")) / F.sum("w")).first()[0]
    return s.filter(F.col("back") <= horizon).select("day", F.lit(float(level or 0.0)).alias("forecast"), F.col("n").alias("actual"))


def forecast_error(accepted: DataFrame, forecast: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """MAE of the forecast and of the mean of the 7 days before the held-out period."""
    s = daily_series(accepted).withColumn("back", F.row_number().over(Window.orderBy(F.col("day").desc())))
    base = float(s.filter((F.col("back") > horizon) & (F.col("back") <= 2 * horizon)).agg(F.avg("n")).first()[0] or 0.0)
    return forecast.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"), F.avg(F.abs(F.lit(base) - F.col("actual"))).alias("baseline_mae")
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_product_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_type_classifier(read_table(spark, base_dir, "products"))


def _accepted(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    from sokoflow.operators.checkout import accepted_checkouts

    orders = read_table(spark, base_dir, "shop_orders")
    return accepted_checkouts(read_table(spark, base_dir, "checkouts"), orders), orders


def run_payment_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from sokoflow.plans.replay import final_orders, replay_tables

    replayed = replay_tables(spark, base_dir)
    accepted = replayed.decisions.filter("outcome = 'accepted'")
    return payment_outcome_model(accepted, read_table(spark, base_dir, "shop_orders"), final_orders(replayed)).select("order_id", "probability")


def run_daily_order_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted, _ = _accepted(spark, base_dir)
    return daily_order_forecast(accepted)
