"""Reports over the lake fact table, the customer dimension and the raw tables.

All are aggregations Spark combines map-side before shuffling. Group keys that can be hot (the
bulk kiosk account, the largest desk) only ever see pre-aggregated rows, and distinct counts use
Spark's two-phase plan, which first shuffles on (group, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.columns import email_domain, exact_sum, normalize_text
from kontor.operators.as_of import join_state_at
from kontor.operators.cleaning import positive_amounts
from kontor.operators.ranking import dense_rank_global
from kontor.operators.versions import ORDER_TIE_ORDER
from kontor.operators.windows import top_k_per_group


def monthly_revenue_by_channel(totals: DataFrame) -> DataFrame:
    """Revenue, fact rows and distinct customers per order year, month and channel, from order
    totals per customer and these keys."""
    return totals.groupBy("order_year", "order_month", "channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("order_rows").alias("order_rows"),
        F.countDistinct("customer_id").alias("customers"),
    )


def customer_order_summary(facts: DataFrame) -> DataFrame:
    """Lifetime orders, revenue, first and last order and channels used per customer id."""
    return facts.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").alias("avg_amount"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        F.countDistinct("channel").alias("channels"),
    )


def top_customers_by_segment(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue per customer segment (ties by id), from order
    totals per customer."""
    rev = totals.groupBy("customer_segment", "customer_id").agg(exact_sum("revenue").alias("revenue"))
    top = top_k_per_group(rev, ["customer_segment"],
                          [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()],
                          k, output="rank_no")
    return top.select("customer_segment", F.col("rank_no").cast("int"), "customer_id", "revenue")


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Customers per first-order month (cohort) and months since then, with the cohort size."""
    months = facts.where(F.col("order_date").isNotNull()) \
        .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id")
    offset = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = active.groupBy("cohort_month", offset.cast("int").alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "customers", "cohort_size")


def inactive_customers(customer_ids: DataFrame, facts: DataFrame, as_of: str = "2025-01-01",
                       days: int = 90) -> DataFrame:
    """Customer ids with no fact row dated in the ``days`` days before ``as_of``."""
    end = F.lit(as_of).cast("date").cast("timestamp_ntz")
    start = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    before = facts.where(F.col("order_date") < end)
    stats = before.groupBy(F.col("customer_id").alias("id")).agg(
        F.max("order_date").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders_before"),
        F.count_if(F.col("order_date") >= start).alias("recent"),
    )
    ids = customer_ids.select("id").distinct()
    joined = ids.join(stats, "id", "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        "id", "last_order_at", F.coalesce(F.col("orders_before"), F.lit(0)).alias("orders_before"))


# Output column for each amount band label of the matrix.
BAND_COLUMNS = {"klein": "klein", "mittel": "mittel", "groß": "gross", "enterprise": "enterprise"}


def band_channel_matrix(facts: DataFrame) -> DataFrame:
    """Fact rows per channel with one column per amount band and a total."""
    m = facts.groupBy("channel").pivot("amount_category", list(BAND_COLUMNS)).count()
    cols = [F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("bigint").alias(out) for b, out in BAND_COLUMNS.items()]
    m = m.select("channel", *cols)
    total = sum((F.col(c) for c in BAND_COLUMNS.values()), F.lit(0))
    return m.withColumn("total_rows", total.cast("bigint"))


def cancellation_rates(current_orders: DataFrame) -> DataFrame:
    """Monthly share of current orders cancelled or refunded, per normalised channel."""
    o = current_orders.where(F.col("order_date").isNotNull()).select(
        F.trunc(F.to_date("order_date"), "month").alias("month"),
        normalize_text("channel").alias("channel"),
        normalize_text("status").alias("status"))
    agg = o.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "refunded").alias("refunded"))
    return agg.withColumn("cancel_share", (F.col("cancelled") + F.col("refunded")) / F.col("orders"))


def product_revenue_ranking(facts: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per product, with a dense revenue rank (1 = highest)."""
    agg = facts.groupBy("product_id").agg(
        exact_sum("amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("order_rows"))
    return dense_rank_global(agg, "revenue", output="revenue_rank")


def author_performance(articles: DataFrame) -> DataFrame:
    """Per author: distinct articles, total of their latest views and the most-viewed article."""
    a = articles.where(F.col("article_id").isNotNull() & F.col("author_id").isNotNull())
    per_article = a.groupBy("author_id", "article_id").agg(F.max("views").alias("views"))
    best = F.min(F.when(F.col("views").isNotNull(),
                        F.struct((-F.col("views").cast("bigint")).alias("neg_views"),
                                 F.col("article_id").alias("article_id"))))
    out = per_article.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("views").cast("bigint").alias("total_views"),
        best.alias("best"))
    return out.select("author_id", "articles", "total_views",
                      F.col("best.article_id").alias("top_article_id"))


def email_domain_distribution(customers: DataFrame) -> DataFrame:
    """Customers and premium customers per e-mail domain, case and surrounding spaces ignored."""
    c = customers.select(
        "id",
        normalize_text(email_domain("email")).alias("domain"),
        normalize_text("segment").alias("segment"))
    return c.groupBy("domain").agg(
        F.countDistinct("id").alias("customers"),
        F.countDistinct(F.when(F.col("segment") == "premium", F.col("id"))).alias("premium"))


def customer_tier_distribution(dim: DataFrame) -> DataFrame:
    """Dimension rows and distinct customers per tenure tier and normalised segment."""
    d = dim.withColumn("segment", normalize_text("segment"))
    return d.groupBy("customer_tier", "segment").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.countDistinct("id").alias("customers"),
        F.count_if(F.col("created_at").isNull()).alias("no_registration"))


def channel_value_profile(raw_orders: DataFrame) -> DataFrame:
    """Each raw channel spelling, the channel it normalises to, its rows and share of all rows."""
    counts = raw_orders.groupBy(F.col("channel").alias("raw_channel")) \
        .agg(F.count(F.lit(1)).alias("order_rows"))
    # The aggregate has one row per spelling, so a whole-table window over it is tiny.
    total = F.sum("order_rows").over(Window.partitionBy())
    return counts.select("raw_channel", normalize_text("raw_channel").alias("normalized"),
                         "order_rows", (F.col("order_rows") / total).alias("share"))


def revenue_reconciliation(facts: DataFrame, revenue: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Day-by-day comparison of fact revenue and rows with the revenue aggregate."""
    keys = ["order_year", "order_month", "order_day"]
    f = facts.groupBy(*keys).agg(F.sum("amount").alias("fact_revenue"),
                                 F.count(F.lit(1)).alias("fact_rows"))
    a = revenue.groupBy(*[F.col(k).alias(f"__a_{k}") for k in keys]).agg(
        F.sum("total_revenue").alias("agg_revenue"),
        F.sum("order_count").cast("bigint").alias("agg_order_count"))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__a_{k}"))
        cond = term if cond is None else cond & term
    j = f.join(a, cond, "full_outer")
    out = j.select(*[F.coalesce(F.col(k), F.col(f"__a_{k}")).alias(k) for k in keys],
                   "fact_revenue", "agg_revenue", "fact_rows", "agg_order_count")
    diff = F.abs(F.col("fact_revenue") - F.col("agg_revenue"))
    scale = F.greatest(F.abs(F.col("fact_revenue")), F.abs(F.col("agg_revenue")), F.lit(1e-12))
    same_rows = F.coalesce(F.col("fact_rows"), F.lit(0)) == F.coalesce(F.col("agg_order_count"), F.lit(0))
    same_rev = F.coalesce(diff <= F.lit(tolerance) * scale,
                          F.col("fact_revenue").isNull() & F.col("agg_revenue").isNull())
    return out.withColumn("matches", F.coalesce(same_rows & same_rev, F.lit(False)))


def orphan_orders(gated_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids of gated orders with no account of exactly that id, with rows and amount."""
    ids = accounts.select(F.col("id").alias("customer_id")).distinct()
    orphans = gated_orders.join(ids, "customer_id", "left_anti")
    return orphans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("amount_total"))


def customer_key_check(accounts: DataFrame) -> DataFrame:
    """Ids held by two or more distinct account rows."""
    cols = [F.col(c) for c in accounts.columns]
    distinct = accounts.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = distinct.groupBy("id").agg(
        F.sum("__copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("active"), F.col("__copies")).otherwise(0)).alias("active_rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"))
    return per_id.where(F.col("distinct_rows") >= 2).select(
        "id", F.col("total_rows").cast("bigint"), "distinct_rows",
        F.col("active_rows").cast("bigint"), "first_updated_at", "last_updated_at")


def batch_health(raw_orders: DataFrame) -> DataFrame:
    """Per raw batch: rows, duplicate rows, late rows, greatest lateness, undated and re-delivered rows."""
    cols = [F.col(c) for c in raw_orders.columns]
    distinct = raw_orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    first = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.min("batch_date").alias("__first_batch"))
    d = distinct.join(first, "order_id", "left")
    lateness = F.datediff(F.col("batch_date"), F.to_date("order_date"))
    copies = F.col("__copies")
    return d.groupBy("batch_date").agg(
        F.sum(copies).cast("bigint").alias("batch_rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum(F.when(lateness >= 1, copies).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
        F.sum(F.when(F.col("order_date").isNull(), copies).otherwise(0)).cast("bigint").alias("no_date_rows"),
        F.sum(F.when(F.col("batch_date") > F.col("__first_batch"), copies).otherwise(0))
        .cast("bigint").alias("redelivered_rows"))


def top_articles_per_category_day(gated_articles: DataFrame, k: int = 3) -> DataFrame:
    """Articles ranked 1..k by views (dense, ties kept) per category and publication day."""
    a = gated_articles.where(F.col("views").isNotNull() & F.col("published_at").isNotNull()) \
        .withColumn("pub_date", F.to_date("published_at"))
    top = top_k_per_group(a, ["category", "pub_date"], [F.col("views").desc()], k,
                          output="rank_in_day", ties=True)
    return top.select("category", "pub_date", F.col("rank_in_day").cast("int"), "article_id",
                      "title", "views")


def approx_daily_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fact rows and an estimate of distinct customers per order day (HyperLogLog++ sketches,
    merged across partitions, relative standard deviation ``rsd``)."""
    return facts.groupBy(F.to_date("order_date").alias("order_day_date")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"))


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fact rows and approximate median and 90th percentile of amounts per channel (quantile
    summaries with rank error about 1/``accuracy``; each result is an observed amount)."""
    return facts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90"))


def heavy_hitter_products(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all fact rows, with their row counts.

    Counts are combined map-side, so only one row per product and partition is shuffled; the
    total is a scalar subquery, so no table is broadcast or joined for it."""
    counts = facts.where(F.col("product_id").isNotNull()).groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("rows"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total) \
        .select("product_id", F.col("rows").cast("double").alias("rows_approx"))


def amount_outliers(facts: DataFrame) -> DataFrame:
    """Fact rows whose amount is far from the customer's median by the MAD rule."""
    from kontor.operators.robust import mad_outliers
    out = mad_outliers(facts.select("customer_id", "order_id", "amount"), "customer_id", "amount")
    return out.select("customer_id", "order_id", "amount", "median_amount", "mad", "score")


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Clusters of customer ids linked, to any depth, by a shared normalised e-mail address."""
    from kontor.operators.graph import link_components
    key = F.lower(F.trim(F.col("email")))
    key = F.when(key.contains("@"), key)
    pairs = accounts.select("id", key.alias("email_key"))
    comp = link_components(pairs, "id", "email_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def revenue_by_segment_at_order(gated_orders: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Monthly revenue, order rows and customers by the segment that each customer had when ordering.
    Every order with a positive amount and a date counts once; unknown customers have no segment."""
    orders = positive_amounts(gated_orders).where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "amount")
    placed = join_state_at(orders, customer_versions, "customer_id", "order_date", "id", "valid_from", ["segment"])
    return placed.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"), normalize_text("segment").alias("segment")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_rows"), F.countDistinct("customer_id").alias("customers"))


def revenue_restatement(raw_orders: DataFrame) -> DataFrame:
    """Orders and revenue of each order day as first reported at the end of that day, and as known
    after the last batch.

    Each version of an order is current from its batch until the order's next one. A day's first
    report counts the versions that were current on that day, so no past state is built anew. Orders
    without a date or a positive amount, and cancelled or refunded ones, do not count."""
    versions = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "batch_date").agg(
        F.min(F.struct(*ORDER_TIE_ORDER)).alias("v"))
    until = F.lead("batch_date").over(Window.partitionBy("order_id").orderBy("batch_date"))
    status = F.coalesce(normalize_text("status"), F.lit(""))
    counted = positive_amounts(versions.select("v.*", "batch_date", until.alias("until"))) \
        .where(F.col("order_date").isNotNull() & ~status.isin("cancelled", "refunded")) \
        .withColumn("order_day", F.to_date("order_date"))
    at_first = (F.col("batch_date") <= F.col("order_day")) & (F.col("until").isNull() | (F.col("until") > F.col("order_day")))
    at_last = F.col("until").isNull()

    def totals(name: str, when: Column) -> list[Column]:
        return [F.count_if(when).alias(f"{name}_orders"),
                F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0.0)).alias(f"{name}_revenue")]

    return counted.where(at_first | at_last).groupBy("order_day").agg(*totals("first", at_first), *totals("final", at_last))


#: Products of one customer that a task pairs with all products of that customer.
PRODUCTS_PER_LOT = 500


def products_bought_together(orders: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the ``top`` other products that most of its buyers also bought.

    Orders are first reduced to the different products of each customer. A customer with very many
    products is dealt in lots over several tasks, and the pairs are counted within each task before
    they move, so at most one row per pair of products leaves it."""
    bought = orders.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    lots = F.ceil(F.count(F.lit(1)) / PRODUCTS_PER_LOT).cast("int").alias("lots")
    bought = bought.join(bought.groupBy("customer_id").agg(lots), "customer_id")
    one = bought.select("customer_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), "lots").cast("int").alias("lot"))
    other = bought.select("customer_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"))
    # Both orders of a pair have the same count, so one is enough.
    pairs = one.join(other, ["customer_id", "lot"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers_both"))
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("also_bought_id"), "customers_both").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("also_bought_id"), "customers_both"))
    best = Window.partitionBy("product_id").orderBy(F.desc("customers_both"), "also_bought_id")
    ranked = both.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= top)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    return ranked.join(buyers, "product_id").select("product_id", "rank_no", "also_bought_id", "customers_both", "customers")


def preview(df: DataFrame, n: int = 5, order: list | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (so a preview can be compared), otherwise
    any ``n`` rows. Spark plans an ordered limit as a top-k per partition, not a full sort."""
    return (df.orderBy(*order) if order else df).limit(n)


def active_customers_by_day(orders: DataFrame, days: int = 28) -> DataFrame:
    """Distinct customers with an order in the last ``days`` days, for every calendar day, per channel
    and over all channels. ``orders`` are sold orders.

    An order day makes its customer active until ``days`` days later or until the customer's next order
    day, whichever comes first. Counting the starts and ends of these periods gives exact distinct
    counts, and only one row per channel and day is left to add up."""
    in_channel = orders.where(F.col("order_date").isNotNull()).select(
        "customer_id", F.lit(False).alias("all_channels"), "channel", F.to_date("order_date").alias("day")).distinct()
    anywhere = in_channel.withColumns({"all_channels": F.lit(True), "channel": F.lit(None).cast("string")}).distinct()
    group = ["all_channels", "channel"]
    next_day = F.lead("day").over(Window.partitionBy("customer_id", *group).orderBy("day"))
    periods = in_channel.unionByName(anywhere).withColumn("end", F.least(F.date_add("day", days), next_day))
    edges = F.inline(F.array(F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))
    changes = periods.select(*group, edges).groupBy(*group, "day").agg(F.sum("change").alias("change"))
    over_days = Window.partitionBy(*group).orderBy("day")
    counts = changes.select(*group, "day", F.sum("change").over(over_days).alias("active_customers"),
                            F.date_sub(F.lead("day").over(over_days), 1).alias("last"))
    end = in_channel.agg(F.max("day")).scalar()
    # A count holds until the next change; the last change of a group always leaves no customer.
    return counts.withColumn("last", F.least("last", end)).where("active_customers > 0 AND day <= last").select(
        F.explode(F.sequence("day", "last")).alias("day"), *group, "active_customers")


def headline_trends(articles: DataFrame, top: int = 10) -> DataFrame:
    """The words whose share of a month's headlines rose most against the month before.

    An article counts once per word and month. Shares are compared as whole numbers: within a month
    all have the same denominator."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.lower))
    dated = articles.where(F.col("article_id").isNotNull() & F.col("title").isNotNull() & F.col("published_at").isNotNull()) \
        .select("article_id", "title", F.trunc("published_at", "month").alias("month"))

    def with_month_before(counts: DataFrame, *keys: str) -> DataFrame:
        both = F.inline(F.array(
            F.struct(F.col("month"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
            F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before"))))
        return counts.select(*keys, both).groupBy("month", *keys).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    in_month = dated.select("article_id", "month").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    totals = with_month_before(in_month).select("month", F.col("now").alias("all_now"), F.col("before").alias("all_before")) \
        .where("all_now > 0 AND all_before > 0")
    with_word = dated.select("article_id", "month", F.explode(words).alias("word")).distinct() \
        .groupBy("month", "word").agg(F.count(F.lit(1)).alias("n"))
    gain = F.expr("CAST(now AS DECIMAL(19, 0)) * all_before - CAST(before AS DECIMAL(19, 0)) * all_now")
    # One row per calendar month.
    risen = with_month_before(with_word, "word").join(F.broadcast(totals), "month").withColumn("gain", gain).where("gain > 0")
    return top_k_per_group(risen, ["month"], [F.desc("gain"), F.asc("word")], top).select(
        "month", "rank_no", "word", F.col("now").alias("articles"), F.col("before").alias("articles_before"),
        (F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before")).alias("rise"))
