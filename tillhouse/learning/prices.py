"""Log-price regressions with product fixed effects.

The fixed effects are never estimated. Demeaning each product's rows eliminates them, so sales and
prices are scanned once and aggregated per product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import JobError
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.history import LISTING_KEY
from tillhouse.operators.marts import deduplicate_products
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import IterationCheckpointer, materialize

_TOLERANCE = 1e-10


def estimate_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the within-product OLS slope of log quantity on log price for each category."""
    log_price = F.log("sale_price")
    log_quantity = F.log("quantity")
    weight = F.when(F.min("sale_price") < F.max("sale_price"), F.count("*"))
    return (
        sales.filter((F.col("quantity") > 0) & (F.col("sale_price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_rows"),
            (weight * F.covar_pop(log_price, log_quantity)).alias("covariation"),
            (weight * F.var_pop(log_price)).alias("variation"),
        )
        .join(
            deduplicate_products(products).filter(all_not_null("category")),
            "product_id",
        )
        .groupBy("category")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.count("*").alias("products"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )


def estimate_competitor_price_levels(
    prices: DataFrame, max_steps: int = 500
) -> DataFrame:
    """Estimate each competitor's price index (market = 100), adjusted for its product mix.

    Fits log price as a product effect plus a competitor effect by least squares. Among competitors
    connected by shared products, the competitor effects have a row-weighted mean of zero. Raises
    `JobError` if the solver doesn't converge in `max_steps`, rather than return an approximation.
    """
    listings = materialize(
        prices.filter(all_not_null(*LISTING_KEY) & (F.col("competitor_price") > 0))
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("rows"), F.avg(F.log("competitor_price")).alias("value")
        )
    )
    competitors = materialize(_compute_mean_residuals(listings))
    effects = _solve_conjugate_gradient(listings, competitors, max_steps)
    return competitors.join(effects, "competitor").select(
        "competitor",
        "observations",
        "products",
        (100 * F.exp("term")).alias("price_index"),
    )


def _compute_mean_residuals(listings: DataFrame) -> DataFrame:
    """Compute each competitor's row-weighted mean deviation from product means, as ``excess``."""
    row_count, value = F.col("rows"), F.col("value")
    means = listings.groupBy("product_id").agg(
        (F.sum(row_count * value) / F.sum(row_count)).alias("mean")
    )
    return (
        lookup_join(listings, means, ["product_id"], "inner")
        .groupBy("competitor")
        .agg(
            F.sum(row_count).alias("observations"),
            F.count("*").alias("products"),
            (F.sum(row_count * (value - F.col("mean"))) / F.sum(row_count)).alias(
                "excess"
            ),
        )
    )


def _solve_conjugate_gradient(
    listings: DataFrame, competitors: DataFrame, max_steps: int
) -> DataFrame:
    """Solve the normal equations by the conjugate gradient method, with vectors in DataFrames.

    Each search direction is a combination of residuals with zero mean among connected competitors,
    so the solution keeps a zero mean too.
    """

    def weighted_dot(df: DataFrame, left_expr: str, right_expr: str) -> float:
        product = F.col("observations") * F.expr(left_expr) * F.expr(right_expr)
        return df.agg(F.sum(product)).first()[0] or 0.0

    term = F.col("term")
    residual = F.col("residual")
    direction = F.col("direction")
    state = competitors.select(
        "competitor",
        "observations",
        F.lit(0.0).alias("term"),
        F.col("excess").alias("residual"),
        F.col("excess").alias("direction"),
    )
    sq_norm = weighted_dot(state, "residual", "residual")
    threshold = _TOLERANCE**2 * weighted_dot(state, "1", "1")
    listing_checkpointer = IterationCheckpointer()
    state_checkpointer = IterationCheckpointer()
    steps = 0
    while not sq_norm <= threshold:
        if (steps := steps + 1) > max_steps:
            raise JobError(
                f"The competitors' price levels did not settle in {max_steps} steps"
            )
        directions = state.select("competitor", direction.alias("value"))
        joined = listing_checkpointer.store(
            lookup_join(listings.drop("value"), directions, ["competitor"], "inner")
        )
        matvec = _compute_mean_residuals(joined).select("competitor", "excess")
        state = state_checkpointer.store(state.join(matvec, "competitor"))
        step_size = sq_norm / weighted_dot(state, "direction", "excess")
        state = state.withColumns(
            {
                "term": term + step_size * direction,
                "residual": residual - step_size * F.col("excess"),
            }
        ).drop("excess")
        sq_norm, prev_sq_norm = weighted_dot(state, "residual", "residual"), sq_norm
        state = state.withColumn(
            "direction", residual + sq_norm / prev_sq_norm * direction
        )
    return state.select("competitor", "term")
