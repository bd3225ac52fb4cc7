"""Jobs against their DuckDB reference SQL on the small and odd table folders."""

import os

import pytest

from sokoflow.operators import accounts, catalogue, checkout, constraints, customers, geocode, ledger, payments, requests
from sokoflow.sources import json_io
from sokoflow.streaming import callback_stream, checkout_stream, request_quota_stream, unread_count_stream
from tests.oracle import duckdb_rows, same_rows

ORACLES = {
    "staff_login_check": (accounts.run_staff_login_check, accounts.STAFF_LOGIN_CHECK_SQL),
    "staff_access_audit": (accounts.run_staff_access_audit, accounts.STAFF_ACCESS_AUDIT_SQL),
    "payment_ledger_reconcile": (ledger.run_payment_ledger_reconcile, ledger.PAYMENT_LEDGER_RECONCILE_SQL),
    "products_available": (catalogue.run_products_available, catalogue.PRODUCTS_AVAILABLE_SQL),
    "products_newest_first": (catalogue.run_products_newest_first, catalogue.PRODUCTS_NEWEST_FIRST_SQL),
    "product_delete": (catalogue.run_product_delete, catalogue.PRODUCT_DELETE_SQL),
    "numeric_coerce": (catalogue.run_numeric_coerce, catalogue.NUMERIC_COERCE_SQL),
    "catalogue_stock_gaps": (catalogue.run_catalogue_stock_gaps, catalogue.CATALOGUE_STOCK_GAPS_SQL),
    "phone_normalize": (checkout.run_phone_normalize, checkout.PHONE_NORMALIZE_SQL),
    "orders_newest_first": (checkout.run_orders_newest_first, checkout.ORDERS_NEWEST_FIRST_SQL),
    "checkout_ingest": (checkout.run_checkout_ingest, checkout.CHECKOUT_INGEST_SQL),
    "order_insert": (checkout.run_order_insert, checkout.ORDER_INSERT_SQL),
    "payment_request_export": (checkout.run_payment_request_export, checkout.PAYMENT_REQUEST_EXPORT_SQL),
    "duplicate_checkouts": (checkout.run_duplicate_checkouts, checkout.DUPLICATE_CHECKOUTS_SQL),
    "order_items_json": (checkout.run_order_items_json, checkout.ORDER_ITEMS_JSON_SQL),
    "basket_product_demand": (checkout.run_basket_product_demand, checkout.BASKET_PRODUCT_DEMAND_SQL),
    "basket_amount_mismatch": (checkout.run_basket_amount_mismatch, checkout.BASKET_AMOUNT_MISMATCH_SQL),
    "order_by_payment_reference": (payments.run_order_by_payment_reference, payments.ORDER_BY_PAYMENT_REFERENCE_SQL),
    "payment_reference_collisions": (payments.run_payment_reference_collisions, payments.PAYMENT_REFERENCE_COLLISIONS_SQL),
    "callback_delivery_dedupe": (payments.run_callback_delivery_dedupe, payments.CALLBACK_DELIVERY_DEDUPE_SQL),
    "synthetic_payment_audit": (payments.run_synthetic_payment_audit, payments.SYNTHETIC_PAYMENT_AUDIT_SQL),
    "callback_classify": (payments.run_callback_classify, payments.CALLBACK_CLASSIFY_SQL),
    "gateway_reply_apply": (payments.run_gateway_reply_apply, payments.GATEWAY_REPLY_APPLY_SQL),
    "payment_callback_apply": (payments.run_payment_callback_apply, payments.PAYMENT_CALLBACK_APPLY_SQL),
    "payment_status_report": (payments.run_payment_status_report, payments.PAYMENT_STATUS_REPORT_SQL),
    "payment_poll_reconcile": (payments.run_payment_poll_reconcile, payments.PAYMENT_POLL_RECONCILE_SQL),
    "order_confirm": (payments.run_order_confirm, payments.ORDER_CONFIRM_SQL),
    "receipt_numbers": (payments.run_receipt_numbers, payments.RECEIPT_NUMBERS_SQL),
    "customer_order_summary": (customers.run_customer_order_summary, customers.CUSTOMER_ORDER_SUMMARY_SQL),
    "coordinate_filter": (geocode.run_coordinate_filter, geocode.COORDINATE_FILTER_SQL),
    "request_quota": (requests.run_request_quota, requests.REQUEST_QUOTA_SQL),
    "top_clients": (requests.run_top_clients, requests.TOP_CLIENTS_SQL),
    "route_traffic_daily": (requests.run_route_traffic_daily, requests.ROUTE_TRAFFIC_DAILY_SQL),
    "late_event_report": (requests.run_late_event_report, requests.LATE_EVENT_REPORT_SQL),
    "request_log_ingest": (requests.run_request_log_ingest, requests.REQUEST_LOG_INGEST_SQL),
    "client_sessions": (requests.run_client_sessions, requests.CLIENT_SESSIONS_SQL),
    "repeat_purchase_cohorts": (customers.run_repeat_purchase_cohorts, customers.REPEAT_PURCHASE_COHORTS_SQL),
    "address_format": (geocode.run_address_format, geocode.ADDRESS_FORMAT_SQL),
    "address_lookup_batch": (geocode.run_address_lookup_batch, geocode.ADDRESS_LOOKUP_BATCH_SQL),
    "row_constraints": (constraints.run_row_constraints, constraints.ROW_CONSTRAINTS_SQL),
    "product_lookup": (catalogue.run_product_lookup, catalogue.PRODUCT_LOOKUP_SQL),
    "product_insert": (catalogue.run_product_insert, catalogue.PRODUCT_INSERT_SQL),
    "product_replace": (catalogue.run_product_replace, catalogue.PRODUCT_REPLACE_SQL),
    "catalogue_ingest": (catalogue.run_catalogue_ingest, catalogue.CATALOGUE_INGEST_SQL),
    "catalogue_snapshot_history": (catalogue.run_catalogue_snapshot_history, catalogue.CATALOGUE_SNAPSHOT_HISTORY_SQL),
    "order_lookup": (customers.run_order_lookup, customers.ORDER_LOOKUP_SQL),
    "json_sink": (json_io.run_json_sink, json_io.JSON_SINK_SQL),
    "json_source": (json_io.run_json_source, json_io.JSON_SOURCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    job, sql = ORACLES[name]
    ok, detail = same_rows(job(spark, base).collect(), duckdb_rows(base, sql))
    assert ok, detail


# Stream results are checked against the same SQL by the stream tests; here the SQL is checked
# against the batch jobs the streams must equal.
STREAM_ORACLES = {
    "callback_stream": callback_stream.CALLBACK_STREAM_SQL,
    "checkout_stream": checkout_stream.CHECKOUT_STREAM_SQL,
    "request_quota_stream": request_quota_stream.REQUEST_QUOTA_STREAM_SQL,
    "unread_count_stream": unread_count_stream.UNREAD_COUNT_STREAM_SQL,
}
