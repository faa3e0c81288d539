"""Network analytics: supply ranking, flow estimation, and clustering of sellers and orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from lanemart.feeds import B2C
from lanemart.functions.logic import zero_if_null
from lanemart.functions.text import has_text, trimmed
from lanemart.operators.facts import clean_retail_lines
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.geography import add_location_struct, location_struct
from lanemart.operators.graph import (
    connected_components,
    iterate_until_converged,
    page_rank,
)
from lanemart.operators.joins import Lookup
from lanemart.operators.marts import ORDERS
from lanemart.operators.screening import filter_valid_lines
from lanemart.rules import DEFAULT_RULES, Rules
from lanemart.schema import LANE_KEY
from lanemart.scratch import materialize


def district_supply_rank(district_mart: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score districts with PageRank, weighted by the orders they supply to other districts."""

    def district_key(side: str) -> Column:
        return location_struct(side).dropFields("state")

    flows = materialize(
        district_mart.dropna(subset=LANE_KEY)
        .filter(col(ORDERS) > 0)
        .groupBy(
            district_key("delivery").alias("source"),
            district_key("seller").alias("target"),
        )
        .agg(F.sum(ORDERS).alias("weight"))
    )
    districts = flows.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    edges = flows.filter("source != target")
    supply_counts = edges.select(
        col("target").alias("node"),
        col("weight").alias("supplied_orders"),
        lit(1).alias("buyer_districts"),
    )
    ranked = sum_by_keys(["node"], page_rank(districts, edges, damping), supply_counts)
    return ranked.select(
        "node.state_code",
        "node.district",
        "score",
        "supplied_orders",
        "buyer_districts",
    )


def estimate_masked_flows(
    district_mart: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate state-to-state flows, allocating orders with one unknown endpoint to known flows.

    Uses expectation maximisation (EM) for a table with partially classified counts: unknown orders
    are allocated in proportion to the current estimates until convergence. Mostly imputed flows
    would converge slowly, so each iteration first extrapolates them using momentum.
    """
    origin = "seller_state_code"
    destination = "delivery_state_code"
    origin_window = Window.partitionBy(origin)
    destination_window = Window.partitionBy(destination)
    observed = col("observed_orders")
    estimate = col("estimated_orders")

    def sum_masked_orders(endpoint_col: str) -> Column:
        return F.sum(when(isnull(endpoint_col), observed))

    flows = materialize(
        district_mart.groupBy(origin, destination)
        .agg(F.sum(ORDERS).alias("observed_orders"))
        .withColumns(
            {
                "to_unknown": zero_if_null(
                    sum_masked_orders(destination).over(origin_window)
                ),
                "from_unknown": zero_if_null(
                    sum_masked_orders(origin).over(destination_window)
                ),
                "estimated_orders": observed.cast("double"),
                "before": observed.cast("double"),
            }
        )
        .dropna(subset=[origin, destination])
        .filter(observed > 0)
    )

    inflation_factor = estimate / observed
    lookahead = col("guess")
    momentum = (sqrt(inflation_factor) - 1) / (sqrt(inflation_factor) + 1)
    extrapolated = estimate * F.pow(estimate / col("before"), momentum)
    outbound_rate = col("to_unknown") / F.sum(lookahead).over(origin_window)
    inbound_rate = col("from_unknown") / F.sum(lookahead).over(destination_window)
    updates = {
        "before": estimate,
        "estimated_orders": observed + lookahead * (outbound_rate + inbound_rate),
    }

    def update_estimates(df: DataFrame) -> DataFrame:
        return df.withColumn("guess", extrapolated).withColumns(updates)

    # Each EM step removes at least the observed fraction of the error, which bounds what remains.
    error_bound = F.max(F.abs(1 - lookahead / estimate)) * F.max(inflation_factor)
    converged = iterate_until_converged(
        flows, update_estimates, error_bound > tolerance
    )
    return converged.select(origin, destination, observed, estimate)


def cluster_merchants(
    b2c_lines: DataFrame, postal: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each provider key to a merchant using connected components.

    Keys that sell the same item from the same known pincode count as one merchant across apps.
    """
    lines = clean_retail_lines(b2c_lines, B2C, rules).withColumns(
        {"node": col("provider_key"), "pincode": trimmed(col("seller_pincode"))}
    )
    has_match_key = has_text(col("item_id")) & col("place").isNotNull()
    edges = materialize(
        add_location_struct(lines.dropna(subset="node"), postal, "pincode", "place")
        .select(
            "node", when(has_match_key, struct("item_id", "pincode")).alias("token")
        )
        .distinct()
    )
    merchants = connected_components(
        edges.select("node").distinct(), edges.dropna(subset="token")
    )
    return merchants.toDF("provider_key", "merchant_key", "key_count")


def assign_purchase_groups(
    b2c_lines: DataFrame, logistics_fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each B2C order to a group of orders connected by shared checkouts or bookings."""

    def build_edges(
        prefix: str, df: DataFrame, order_id_col: str, transaction_id_col: str
    ) -> DataFrame:
        order_id = col(order_id_col)
        transaction_id = col(transaction_id_col)
        token = when(
            has_text(transaction_id), concat(lit(f"{prefix}:"), transaction_id)
        )
        with_order_id = df.filter(has_text(order_id))
        return with_order_id.select(
            order_id.alias("node"), token.alias("token")
        ).distinct()

    lines = filter_valid_lines(b2c_lines, B2C, rules)
    checkouts = materialize(
        build_edges("checkout", lines, "network_order_id", "network_transaction_id")
    )
    orders = materialize(checkouts.select("node").distinct())
    bookings = build_edges(
        "booking", logistics_fact, "network_retail_order_id", "transaction_id"
    )
    matched_bookings = materialize(
        Lookup.measured(orders).attach_to(bookings, ["node"], "inner")
    )
    edges = checkouts.unionByName(matched_bookings).dropna(subset="token")
    return connected_components(orders, edges).withColumnRenamed(
        "node", "network_order_id"
    )
