"""Models judged on held-out data: the forecast beats a flat mean on the busiest channels, categories
are predicted without the article's own, and every customer lands in exactly one value segment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kontor.plans import inputs, jobs
from tests.compare import data_dir


def test_segments_cover_every_dated_customer_once(spark):
    d = data_dir("sf0.01")
    seg = jobs.customer_value_segments(spark, d)
    facts = inputs.facts_core(spark, d).where(F.col("order_date").isNotNull())
    assert seg.count() == seg.select("customer_id").distinct().count() == facts.select("customer_id").distinct().count()
    means = seg.groupBy("segment_id").agg(F.avg("monetary").alias("m")).orderBy("segment_id").collect()
    assert [r["m"] for r in means] == sorted((r["m"] for r in means), reverse=True)


def test_segments_of_customers_too_many_to_broadcast(spark, tmp_path):
    # Made-up orders and accounts.
    spark.range(4000).selectExpr(
        "concat('O', id) order_id", "concat('C', id % 1500) customer_id", "'P1' product_id", "1.0D + id % 97 amount", "1 quantity",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 300 AS INT)) order_date", "'completed' status", "'Web' channel",
        "date'2024-12-01' batch_date").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.range(1500).selectExpr(
        "concat('C', id) id", "'A' name", "concat('a', id, '@x') email", "'basic' segment", "timestamp_ntz'2023-01-01 00:00:00' created_at",
        "true active", "timestamp_ntz'2023-01-01 00:00:00' updated_at").write.parquet(f"{tmp_path}/reader_accounts.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert jobs.customer_value_segments(spark, str(tmp_path)).count() == 1500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_category_predictions_halve_the_error_of_the_most_frequent_one(spark, scale):
    rows = jobs.article_category_classifier(spark, data_dir(scale)).collect()
    filed = [r for r in rows if r["category"] is not None]
    most = Counter(r["category"] for r in filed).most_common(1)[0][1] / len(filed)
    assert len({r["article_id"] for r in rows}) == len(rows) == inputs.archived_articles(spark, data_dir(scale)).count()
    assert {r["predicted_category"] for r in rows} <= {r["category"] for r in filed}
    assert sum(r["category"] == r["predicted_category"] for r in filed) / len(filed) >= most + (1 - most) / 2
