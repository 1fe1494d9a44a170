"""Data quality reports on dropped input rows and on errors in the manually maintained sheets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    trim,
    trunc,
    when,
    xxhash64,
)

from salesmix.functions.dates import DATE_FORMATS, parse_date
from salesmix.operators.advertising import date_ppc_lines
from salesmix.operators.history import read_history_cells
from salesmix.operators.limits import (
    IS_MISSING_LIMIT,
    attach_price_limit,
    type_limits,
    clean_limits,
)
from salesmix.operators.orders import validate_orders, split_channels
from salesmix.operators.screening import screen
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.operators.sizes import can_broadcast
from salesmix.operators.skew import join_lookup
from salesmix.operators.stockouts import date_stockout_lines
from salesmix.schemas import HISTORY_TABLES, TABLE_COLUMNS
from salesmix.session import materialize

# Table name -> (parser, key columns, period column, measure columns).
_ROW_CHECKS = {
    "ppc_lines": (date_ppc_lines, ["marketplace", "asin"], "date", ["ppc_orders"]),
    "stockout_lines": (
        date_stockout_lines,
        ["marketplace", "asin"],
        "month_start",
        ["out_of_stock_days"],
    ),
    "liquidation_limits": (
        type_limits,
        ["sku"],
        "month_start",
        ["normal_value", "limit_value"],
    ),
    **dict.fromkeys(
        HISTORY_TABLES,
        (
            read_history_cells,
            ["sku", "marketplace"],
            "date",
            ["qty_value", "price_value"],
        ),
    ),
}
CHECKED_TABLES = tuple(_ROW_CHECKS)

_ORDER_DATA_COLUMNS = [
    c for c in TABLE_COLUMNS["order_lines"] if c not in ("file_name", "exported_at")
]


def order_exceptions(
    order_lines: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return every order line that is rejected, has no SKU or has no price limit.

    `reason` is a rejection reason, no_sku or no_limit. A line appears once for each of its SKUs
    that has no limit. If a lookup is too large to broadcast, issues are computed per listing,
    channel and month, then joined only to the lines that may be exceptions.
    """
    validated = split_channels(validate_orders(order_lines, date_formats))
    if can_broadcast(listings) and can_broadcast(limits):
        exceptions = _with_reasons(validated, listings, limits)
    else:
        month = trunc(parse_date("order_date", date_formats), "month").alias("date")
        listing_months = (
            split_channels(order_lines).select("asin", "channel", month).distinct()
        )
        issues = _with_reasons(
            listing_months.selectExpr("*", "string(NULL) AS reason"), listings, limits
        )
        issues = materialize(issues.select("asin", "channel", "date", "sku", "reason"))
        exceptions = _attach_issues(_prefilter_suspect_lines(validated, issues), issues)
    detail_columns = ["file_name", "sku", "date", "line_price", "unit_price", "reason"]
    return exceptions.select(*_ORDER_DATA_COLUMNS, *detail_columns)


def _prefilter_suspect_lines(validated: DataFrame, issues: DataFrame) -> DataFrame:
    """Bloom-filter the scan to rejected lines and those whose listing and month may have issues."""
    listing_month_hash = xxhash64("asin", trunc("date", "month"))
    rejected_sentinel = lit(0)
    sentinel_df = validated.sparkSession.range(1).select(rejected_sentinel)
    keys_df = issues.select(listing_month_hash.alias("suspicion")).union(sentinel_df)
    probe_key = when(isnull("reason"), listing_month_hash).otherwise(rejected_sentinel)
    return screen(validated.withColumn("suspicion", probe_key), keys_df, ["suspicion"])[
        0
    ]


def _attach_issues(lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Return rejected lines, plus valid lines joined to issues by listing, channel and month."""
    join_condition = """
        line.reason IS NULL
        AND line.asin <=> fault.asin
        AND line.channel = fault.channel
        AND trunc(line.date, 'month') = fault.date
    """
    return (
        lines.alias("line")
        .join(issues.alias("fault"), expr(join_condition), "left")
        .selectExpr(
            "line.* EXCEPT (reason)",
            "fault.sku",
            "coalesce(line.reason, fault.reason) AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def _with_reasons(
    lines: DataFrame, listings: DataFrame, limits: DataFrame
) -> DataFrame:
    flagged_lines = lines.withColumn("clean", isnull("reason"))
    sku_lookup = listings.withColumn("clean", lit(True))
    mapped = join_lookup(flagged_lines, sku_lookup, ["asin", "clean"], "left")
    reason_sql = f"""
        CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN sku IS NULL THEN 'no_sku'
            WHEN {IS_MISSING_LIMIT} THEN 'no_limit'
        END
    """
    return (
        attach_price_limit(mapped, limits)
        .withColumn("reason", expr(reason_sql))
        .filter("reason IS NOT NULL")
    )


def unmapped_asins(feeds: Mapping[str, DataFrame], listings: DataFrame) -> DataFrame:
    """Count the rows per feed for each ASIN that has no SKU mapping."""
    feed_asins = _union_all(
        df.select(lit(feed).alias("feed"), "asin") for feed, df in feeds.items()
    )
    counts = feed_asins.filter("asin IS NOT NULL").groupBy("feed", "asin").count()
    # Catalyst would push an anti join below the aggregation and shuffle every order line.
    return (
        counts.join(listings, "asin", "left")
        .filter("sku IS NULL")
        .selectExpr("feed", "asin", "count AS row_count")
    )


def skus_missing_product(
    sources: Iterable[DataFrame], products: DataFrame
) -> DataFrame:
    """Return the SKUs from any source that lack a brand or product group, with the reason."""
    reason_sql = """
        CASE
            WHEN listed IS NULL THEN 'not_listed'
            WHEN brand IS NULL THEN 'no_brand'
            WHEN product_group IS NULL THEN 'no_product_group'
        END AS reason
    """
    return (
        _union_all(source.select("sku") for source in sources)
        .filter("sku IS NOT NULL")
        .distinct()
        .join(products.withColumn("listed", lit(True)), "sku", "left")
        .selectExpr("sku", reason_sql)
        .filter("reason IS NOT NULL")
    )


def near_miss_keys(unmatched: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Suggest a reference value for each unmatched `key`, ignoring case and surrounding spaces.

    If there are several `candidates`, the one that sorts first is suggested.
    """
    normalized_key = lower(trim(key))
    suggestions = (
        reference.select(key)
        .distinct()
        .groupBy(normalized_key.alias("folded"))
        .agg(F.min(key).alias("suggestion"), expr("count(*) AS candidates"))
    )
    unmatched_keys = (
        unmatched.select(key).distinct().withColumn("folded", normalized_key)
    )
    return unmatched_keys.join(suggestions, "folded").selectExpr(
        f"'{key}' AS key_kind", f"{key} AS written", "suggestion", "candidates"
    )


def find_invalid_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the advertising, stock-out, limit and history rows that fail validation.

    `status` is the first failed check: missing_key, bad_period or bad_number. `record` holds the
    source row as JSON.
    """
    return _union_all(
        _find_invalid_table_rows(tables[table], table) for table in CHECKED_TABLES
    )


def _find_invalid_table_rows(df: DataFrame, table: str) -> DataFrame:
    parse_rows, keys, period_column, measures = _ROW_CHECKS[table]
    status_sql = f"""
        CASE
            WHEN {_any_null_sql(keys)} THEN 'missing_key'
            WHEN {period_column} IS NULL THEN 'bad_period'
            WHEN {_any_null_sql(measures)} THEN 'bad_number'
        END AS status
    """
    record_sql = f"to_json(struct({', '.join(df.columns)})) AS record"
    validated = parse_rows(df).selectExpr(
        f"'{table}' AS table_name", status_sql, record_sql
    )
    return validated.filter("status IS NOT NULL")


def lookup_conflicts(
    asin_map: DataFrame, product_map: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the keys with conflicting values in the ASIN map, product map or limits sheet."""
    listings = asin_map.filter("sku IS NOT NULL").selectExpr(
        "asin AS lookup_key", "'' AS period", "sku"
    )
    products = product_map.selectExpr(
        "sku AS lookup_key", "'' AS period", "brand", "product_group"
    )
    price_limits = clean_limits(limits).selectExpr(
        "sku AS lookup_key", "left(string(month_start), 7) AS period", "price_limit"
    )
    lookups = {
        "asin_map": listings,
        "product_map": products,
        "liquidation_limits": price_limits,
    }
    return _union_all(
        _find_conflicts(lookup, table) for table, lookup in lookups.items()
    )


def _find_conflicts(lookup: DataFrame, table: str) -> DataFrame:
    return (
        lookup.filter("lookup_key IS NOT NULL")
        .groupBy(*lookup.columns)
        .count()
        .groupBy("lookup_key", "period")
        .agg(expr("count(*) AS answers"), expr("sum(count) AS row_count"))
        .filter("answers > 1")
        .selectExpr(f"'{table}' AS table_name", "*")
    )


def overlapping_order_exports(order_lines: DataFrame) -> DataFrame:
    """Count each order export's duplicate lines, both within the file and against earlier exports.

    To avoid pairwise file comparisons, each distinct line is attributed to the first file that
    contains it. All other lines in a file count as `seen_before`.
    """
    file_stats = order_lines.groupBy("file_name").agg(
        expr("min(exported_at) AS first_exported_at"), expr("count(*) AS line_count")
    )
    # The IDs must be ordered but need not be consecutive, which avoids a single-partition window.
    sorted_files = file_stats.orderBy("first_exported_at", "file_name")
    files = materialize(sorted_files.withColumn("place", monotonically_increasing_id()))
    line_counts = mark_for_exchange_reuse(
        order_lines.groupBy("file_name", *_ORDER_DATA_COLUMNS).count()
    )
    distinct_counts = line_counts.groupBy("file_name").agg(
        expr("count(*) AS different_lines")
    )
    new_line_counts = (
        join_lookup(line_counts, files.select("file_name", "place"), ["file_name"])
        .groupBy(*_ORDER_DATA_COLUMNS)
        .agg(expr("min(place) AS first_place"), expr("min_by(count, place) AS count"))
        .groupBy(expr("first_place AS place"))
        .agg(expr("sum(count) AS new_lines"))
    )
    return (
        files.join(distinct_counts, "file_name")
        .join(new_line_counts, "place", "left")
        .selectExpr(
            "file_name",
            "line_count",
            "line_count - coalesce(new_lines, 0) AS seen_before",
            "line_count - different_lines AS repeated_within",
        )
    )


def _any_null_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
