"""The per-product inventory against reference SQL."""

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.plans import inventory as P


def test_matches_reference_sql(spark, duck, sf_dir):
    check_query(spark, duck, P.product_data_inventory, sf_dir, P.PRODUCT_DATA_INVENTORY_SQL, ["product_id"])


def test_matches_reference_sql_on_odd_rows(spark, odd_dir):
    check_query(spark, duck_for(odd_dir), P.product_data_inventory, odd_dir, P.PRODUCT_DATA_INVENTORY_SQL,
                ["product_id"])


def test_retry_summary_matches_reference_sql(spark, duck, sf_dir, odd_dir):
    key = ["source", "attempts", "status", "succeeded"]
    check_query(spark, duck, P.retry_summary, sf_dir, P.RETRY_SUMMARY_SQL, key)
    check_query(spark, duck_for(odd_dir), P.retry_summary, odd_dir, P.RETRY_SUMMARY_SQL, key)
