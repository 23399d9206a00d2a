"""Daily unit economics: costs, profit and customer acquisition cost."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.events import event_date, is_click, is_purchase, purchase_value
from cartlake.functions.measures import total
from cartlake.sources import TableFolder
from cartlake.sources.inputs import CUSTOMER_CHANGES, PRODUCTS, USER_EVENTS
from cartlake.star.products import join_orders_to_catalog_as_of


@dataclass(frozen=True)
class CostModel:
    """Cost and market size inputs. No table records them, so the defaults are planning assumptions.

    Attributes:
        goods_share_of_list_price: Cost of an item as a fraction of its list price.
        fulfilment_per_order: Cost of packing and shipping an order, or of handling a refund.
        marketing_per_click: Advertising spend per click event.
        daily_market_revenue: Total market revenue per day. If None, market share is null.
    """

    goods_share_of_list_price: float = 0.7
    fulfilment_per_order: float = 4.0
    marketing_per_click: float = 0.5
    daily_market_revenue: float | None = None


def unit_economics(
    events: DataFrame,
    products: DataFrame,
    changes: DataFrame,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Compute unit economics per event date. Ratios are null unless the denominator is positive."""
    daily_totals = (
        events.dropna(subset="event_timestamp")
        .groupBy(event_date().alias("business_date"))
        .agg(
            F.count_if(is_purchase()).alias("total_orders"),
            total(purchase_value()).alias("revenue"),
            F.count_if(is_click()).alias("clicks"),
        )
    )
    market_revenue = F.lit(model.daily_market_revenue).cast("double")
    revenue = F.col("revenue")
    cost_of_goods = F.zeroifnull("list_value") * model.goods_share_of_list_price
    fulfilment_cost = F.col("total_orders") * model.fulfilment_per_order
    marketing_cost = F.col("clicks") * model.marketing_per_click
    total_cost = cost_of_goods + fulfilment_cost + marketing_cost
    return (
        daily_totals.join(
            _daily_sales_at_list_price(events, products), "business_date", "left"
        )
        .join(_new_customers(changes), "business_date", "left")
        .select(
            "business_date",
            "total_orders",
            revenue,
            cost_of_goods.alias("cost_of_goods"),
            fulfilment_cost.alias("fulfilment_cost"),
            marketing_cost.alias("marketing_cost"),
            total_cost.alias("total_cost"),
            (revenue - total_cost).alias("profit"),
            F.when(revenue > 0, (revenue - total_cost) / revenue).alias(
                "profit_margin"
            ),
            F.zeroifnull("registrations").alias("new_customers"),
            F.try_divide(marketing_cost, "registrations").alias(
                "customer_acquisition_cost"
            ),
            F.when(market_revenue > 0, revenue / market_revenue).alias("market_share"),
        )
    )


def _daily_sales_at_list_price(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sum daily sales at the list price as of each order, falling back to the amount paid.

    Each order counts as one item, and each refund subtracts one.
    """
    items = F.sum(F.when(F.col("event_value") < 0, -1).otherwise(1))
    orders = join_orders_to_catalog_as_of(
        events, products, items=items, paid=total("event_value")
    )
    value = F.when(F.col("price") > 0, F.col("items") * F.col("price")).otherwise(
        F.col("paid")
    )
    return orders.groupBy(event_date().alias("business_date")).agg(
        F.sum(value).alias("list_value")
    )


def _new_customers(changes: DataFrame) -> DataFrame:
    """Count customers by earliest registration date, falling back to their first change date."""
    signup_date = F.coalesce(F.min("registration_date"), F.to_date(F.min("changed_at")))
    return (
        changes.groupBy("customer_id")
        .agg(signup_date.alias("business_date"))
        .groupBy("business_date")
        .agg(F.count("*").alias("registrations"))
    )


def gold_unit_economics(
    spark: SparkSession, source_dir: str, model: CostModel = CostModel()
) -> DataFrame:
    """Report cost, profit, margin, customer acquisition cost and market share per day."""
    source = TableFolder(spark, source_dir)
    return unit_economics(
        *map(source.read, (USER_EVENTS, PRODUCTS, CUSTOMER_CHANGES)), model
    )
