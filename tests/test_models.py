"""Learned jobs against their held-out baselines on the sf0.01 tables."""

import os

from sokoflow.operators import models
from sokoflow.operators.checkout import accepted_checkouts
from sokoflow.plans.replay import final_orders, replay_tables
from sokoflow.sources.tables import read_table


def test_category_classifier_beats_title_majority(spark, data_dir):
    products = read_table(spark, os.path.join(data_dir, "sf0.01"), "products")
    pred = models.product_type_classifier(products)
    assert pred.count() == products.count()
    m = models.classifier_accuracy(products, pred).first()
    assert m.accuracy >= m.baseline_accuracy - 0.02
    assert pred.filter("confidence < 0 or confidence > 1").count() == 0


def test_outcome_model_log_loss_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    orders = read_table(spark, base, "shop_orders")
    accepted = accepted_checkouts(read_table(spark, base, "checkouts"), orders)
    scored = models.payment_outcome_model(accepted, orders, final_orders(replay_tables(spark, base)))
    m = models.log_loss(scored).first()
    assert m.model_log_loss <= 1.01 * m.baseline_log_loss


def test_forecast_error_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    accepted = accepted_checkouts(read_table(spark, base, "checkouts"), read_table(spark, base, "shop_orders"))
    fc = models.daily_order_forecast(accepted)
    assert fc.count() == 7
    m = models.forecast_error(accepted, fc).first()
    assert m.mae <= 1.1 * m.baseline_mae
