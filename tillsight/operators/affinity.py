"""Product affinity: purchases per segment and their lift relative to all retail customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillsight.functions import alias_expressions, sums
from tillsight.functions.numbers import total
from tillsight.operators.ranking import with_rank
from tillsight.operators.skew import join_customers


def product_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate net units, revenue and a 0/1 ``buyers`` flag per customer and stock code."""
    grouped = cleaned.filter("stock_code IS NOT NULL").groupBy(
        "customer_id", "stock_code"
    )
    return grouped.agg(
        *alias_expressions(
            buyers="least(1, count_if(NOT is_cancellation AND quantity > 0))"
        ),
        total("quantity").alias("net_units"),
        total("line_total").alias("revenue"),
    )


def compute_product_affinity(products: DataFrame, segmented: DataFrame) -> DataFrame:
    """Aggregate ``product_totals`` by segment and add buyer share, lift and product rank."""
    segments = segmented.select("customer_id", "segment")
    metric_columns = ("buyers", "net_units", "revenue")
    segment_products = join_customers(products, segments).groupBy(
        "segment", "stock_code"
    )
    segment_products = segment_products.agg(*sums(*metric_columns))

    # The segment grid has 25 cells, which bounds the size of both this broadcast and the window.
    segment_sizes = broadcast(segments.groupBy("segment").count())
    overall_share = (
        f"try_divide(sum(buyers) OVER (PARTITION BY stock_code), {segments.count()})"
    )
    share_exprs = alias_expressions(
        buyer_share="buyers / count",
        lift=f"try_divide(buyers / count, {overall_share})",
    )
    affinity = segment_products.join(segment_sizes, "segment").select(
        *segment_products.columns, *share_exprs
    )
    with_sort_key = affinity.withColumn("fewer", -col("buyers"))
    ranked = with_rank(with_sort_key, ["fewer", "stock_code"], within=["segment"])
    return ranked.selectExpr(*affinity.columns, "rank AS product_rank")
