"""Competitor price history as a type 2 slowly changing dimension (SCD2).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for
the current version. Null prices are versioned like any other value.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import event_date, timestamp_ntz_literal
from tillhouse.functions.text import composite_key
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.ordered import SplitWindow, max_row_per_key
from tillhouse.operators.skew import hot_key_condition, lookup_join
from tillhouse.sources.scratch import materialize_if_large

# A listing is one product offered by one competitor.
LISTING_KEY = ("product_id", "competitor")


def filter_valid_observations(prices: DataFrame) -> DataFrame:
    """Return price rows with a non-null listing key and collection timestamp."""
    valid_prices = prices.filter(all_not_null(*LISTING_KEY, "collected_at"))
    return valid_prices.select(*LISTING_KEY, "competitor_price", "collected_at")


def observations(prices: DataFrame) -> DataFrame:
    """Deduplicate valid observations by listing and timestamp, keeping the highest price."""
    grouped = filter_valid_observations(prices).groupBy(*LISTING_KEY, "collected_at")
    return grouped.agg(F.max("competitor_price").alias("competitor_price"))


def get_latest_prices(prices: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest row per listing and `group_columns`, breaking ties by highest price."""
    latest = max_row_per_key(
        prices, [*LISTING_KEY, *group_columns], ["collected_at", "competitor_price"]
    )
    return latest.select(
        *LISTING_KEY, *group_columns, "competitor_price", "collected_at"
    )


def apply_scd2_snapshot(
    history: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    check_columns: Sequence[str],
    run_at: datetime,
) -> DataFrame:
    """Merge a snapshot of `source`, whose keys must be unique and non-null, into the history.

    A new key inserts a version. A change in `check_columns` closes the current version and inserts
    a new one. Keys that are unchanged or absent from the source are not modified.
    """
    run_ts = timestamp_ntz_literal(run_at)
    candidates = source.withColumns(
        {
            "version_id": F.md5(composite_key(*map(F.col, keys), run_ts)),
            "updated_at": run_ts,
            "valid_from": run_ts,
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )
    if history is None:
        return candidates

    version = F.struct(*(name for name in candidates.columns if name not in keys))
    check_values = F.struct(*check_columns)
    is_current = F.isnull("valid_to")
    old = history.filter(is_current).select(
        *keys, version.alias("old"), check_values.alias("old_values")
    )
    new = candidates.select(
        *keys, version.alias("new"), check_values.alias("new_values")
    )

    is_changed = all_not_null("new") & ~F.col("new_values").eqNullSafe(
        F.col("old_values")
    )
    existing_version = F.col("old").withField("valid_to", F.when(is_changed, run_ts))
    new_version = F.when(is_changed, F.col("new"))
    merged = (
        old.join(new, list(keys), "full")
        .select(
            *keys, F.explode(F.array(existing_version, new_version)).alias("version")
        )
        .filter(all_not_null("version"))
        .select(*keys, "version.*")
    )
    return history.filter(~is_current).unionByName(merged)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each key that was valid at `as_of`, if any."""
    as_of_ts = timestamp_ntz_literal(as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return history.filter((F.col("valid_from") <= as_of_ts) & not_expired)


def build_daily_price_versions(prices: DataFrame) -> DataFrame:
    """Build the history that end-of-day snapshots would produce, without replaying them.

    Only each day's last row is shuffled, so a listing's window has at most one row per day.
    """
    day_end = F.date_add(event_date(F.col("collected_at")), 1).cast("timestamp_ntz")
    closing_prices = get_latest_prices(
        filter_valid_observations(prices).withColumn("valid_from", day_end),
        "valid_from",
    )
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("valid_from")
    price = F.struct("competitor_price")
    flagged = closing_prices.withColumn(
        "changed", ~price.eqNullSafe(F.lag(price).over(listing_window))
    )
    return flagged.filter("changed").select(
        *LISTING_KEY,
        F.row_number().over(listing_window).alias("version_no"),
        "competitor_price",
        "collected_at",
        "valid_from",
        F.lead("valid_from").over(listing_window).alias("valid_to"),
    )


def price_versions(prices: DataFrame) -> DataFrame:
    """Build one version per run of consecutive equal prices in a listing, by observation time."""
    is_hot = hot_key_condition(prices, LISTING_KEY)
    asc_window = SplitWindow(LISTING_KEY, ["collected_at"], is_hot)
    desc_window = SplitWindow(LISTING_KEY, [F.desc("valid_from")], is_hot)
    # Wrap the price in a struct to distinguish a null price from no previous observation.
    price = F.struct("competitor_price")
    version_starts = (
        asc_window.previous(observations(prices), before=price)
        .filter(~price.eqNullSafe(F.col("before")))
        .select(
            *LISTING_KEY, "competitor_price", F.col("collected_at").alias("valid_from")
        )
    )
    return desc_window.previous(version_starts, valid_to=F.col("valid_from"))


def get_price_version_changes(
    versions: DataFrame, prices: DataFrame, new_prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `price_versions` rows to delete and to insert as a result of `new_prices`.

    Each affected listing is rebuilt from the version in effect at its earliest new observation,
    even for late-arriving data, so `prices` only needs to go back that far. Unchanged versions
    are excluded from both results.
    """
    since = F.col("since")
    rebuild_starts = materialize_if_large(
        new_prices.groupBy(*LISTING_KEY).agg(F.min("collected_at").alias("since"))
    )
    is_affected = F.isnull("valid_to") | (F.col("valid_to") >= since)
    affected_versions = materialize_if_large(
        lookup_join(versions, rebuild_starts, LISTING_KEY, "inner").filter(is_affected)
    )
    seed_versions = affected_versions.filter(F.col("valid_from") < since)
    later_prices = lookup_join(prices, rebuild_starts, LISTING_KEY, "inner").filter(
        F.col("collected_at") >= since
    )
    seed_prices = seed_versions.withColumnRenamed("valid_from", "collected_at")
    rebuild_input = materialize_if_large(
        filter_valid_observations(seed_prices).unionByName(
            filter_valid_observations(later_prices)
        )
    )
    rebuilt = materialize_if_large(price_versions(rebuild_input))
    existing = affected_versions.select(*rebuilt.columns)
    return existing.subtract(rebuilt), rebuilt.subtract(existing)
