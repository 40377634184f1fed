"""Every query of the library as a function of (spark, folder).

`folder` holds the input tables as `<name>.parquet`: `l3_events`, `book_open`,
`instruments` and `l1_published`. Each function reads what it needs and returns a
lazy DataFrame, except where a query's parameter is a statistic of the data (a
median or quartiles of seq_num, the session's time range), which is computed
first, or where the query's job is to write a table, which it writes below the
session's shared folder and reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookline.operators import analytics, arrivals, book_views, chains, export, history, liquidity, quote_modes, quotes, trades
from bookline.operators.actions import book_entries as _book_entries
from bookline.operators.actions import route_events
from bookline.operators.book import book_state
from bookline.operators.validation import clean_events, copy_groups, events_from_groups, quarantine
from bookline.plans import jobs
from bookline.plans.workspace import fit_shuffles, run_dir, write_table
from bookline.sinks import files as file_sinks
from bookline.sinks import jdbc
from bookline.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, "l3_events")
    fit_shuffles(spark, feed.count())
    return feed


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_events(_feed(spark, folder))


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return route_events(_clean(spark, folder))


def _staged(spark: SparkSession) -> str:
    return f"{run_dir(spark, 'positions')}/events"


def _state(spark: SparkSession, folder: str):
    return book_state(_clean(spark, folder), stage_to=_staged(spark))


def _books(spark: SparkSession, folder: str):
    """As `_state`, for queries that shuffle the versions in several ways: they are written once too."""
    events, actions, versions = _state(spark, folder)
    return events, actions, write_table(versions, run_dir(spark, "versions"))


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.l1_quotes(_clean(spark, folder), stage_to=_staged(spark))


def _quoted(spark: SparkSession, folder: str):
    """Positioned events, their actions and the quotes, all from the events written once."""
    events, actions, versions = _state(spark, folder)
    return events, actions, quotes.quotes_from_points(events, events, actions, versions)


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, versions = _state(spark, folder)
    return book_views.book_snapshot(versions, book_views.snapshot_point(ev))


# Validation and the clean feed


def l3_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed rows with their reason, written as a quarantine table."""
    return write_table(quarantine(_feed(spark, folder)), run_dir(spark, "quarantine"))


def l3_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The valid feed, one row per distinct event, written as a table."""
    return write_table(_clean(spark, folder), run_dir(spark, "clean_events"))


def l3_project(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_project(_feed(spark, folder))


def l3_route_events(spark: SparkSession, folder: str) -> DataFrame:
    return _actions(spark, folder).drop("sub")


def book_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _book_entries(_actions(spark, folder))


def l3_sequence_sort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_sequence_sort(_clean(spark, folder))


def l3_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_sample(_clean(spark, folder))


def l3_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    groups = copy_groups(feed)
    _, acts, _ = book_state(events_from_groups(groups), stage_to=_staged(spark))
    return analytics.l3_integrity_report(feed, groups, book_views.action_reports(acts))


def l3_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_reference_check(_clean(spark, folder), read_table(spark, folder, "instruments"))


def l3_off_tick_prices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_off_tick_prices(_actions(spark, folder), read_table(spark, folder, "instruments"))


def l3_event_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_event_counts_per_minute(_actions(spark, folder))


def trade_summary_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trade_summary_per_minute(_actions(spark, folder))


def l3_shard_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l3_shard_lag_report(_feed(spark, folder))


def orders_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.orders_distinct_approx(_actions(spark, folder))


# Books


def book_versions(spark: SparkSession, folder: str) -> DataFrame:
    _, _, versions = _state(spark, folder)
    return book_views.book_versions(versions)


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    _, acts, _ = _state(spark, folder)
    return book_views.action_reports(acts)


def book_add(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_add(_reports(spark, folder))


def book_delete(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_delete(_reports(spark, folder))


def book_update(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_update(_reports(spark, folder))


def book_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot(spark, folder)


def book_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_price_rank(_snapshot(spark, folder))


def book_best(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_best(_snapshot(spark, folder))


def book_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_top_n(_snapshot(spark, folder), 5)


def book_depth_levels(spark: SparkSession, folder: str) -> DataFrame:
    return book_views.book_depth_levels(_snapshot(spark, folder), 10)


def book_side_counts(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, versions = _state(spark, folder)
    return book_views.book_side_counts(ev, versions)


def book_best_asof(spark: SparkSession, folder: str) -> DataFrame:
    ev, acts, versions = _state(spark, folder)
    return book_views.book_best_asof(ev, acts, versions)


def book_snapshot_at_times(spark: SparkSession, folder: str) -> DataFrame:
    ev, acts, versions = _state(spark, folder)
    return book_views.book_snapshot_at_times(ev, acts, versions, 300)


def order_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    _, _, versions = _state(spark, folder)
    return book_views.order_lifetimes(versions)


def order_queue_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade of a resting order: the orders and size ahead of it at its price."""
    _, acts, versions = _books(spark, folder)
    return trades.queue_positions(acts, versions)


def order_replace_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Orders cancelled and entered again within a second under new ids, as chains."""
    _, acts, _ = _state(spark, folder)
    return chains.replace_chains(acts, run_dir(spark, "chains"))


def sweep_cost_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """At each five-minute mark: the cost of buying and the value of selling a quantity of 100 at once."""
    ev, _, versions = _state(spark, folder)
    return liquidity.sweep_costs(ev, versions, 100.0, 300)


def l1_decayed_mid(spark: SparkSession, folder: str) -> DataFrame:
    """At each quote: the mean mid price and squared move, fading with a half-life of a minute."""
    return liquidity.decayed_mid(_quotes(spark, folder), 60)


def l3_unmatched_trades(spark: SparkSession, folder: str) -> DataFrame:
    _, acts, versions = _books(spark, folder)
    return book_views.unmatched_trades(acts, versions)


def book_close_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The closing book, written as a table in the opening-book layout."""
    _, _, versions = book_views.resumed_state(_clean(spark, folder), read_table(spark, folder, "book_open"))
    return write_table(book_views.book_close_snapshot(versions), run_dir(spark, "book_close"))


def book_imbalance_minute(spark: SparkSession, folder: str) -> DataFrame:
    events, _, versions = _state(spark, folder)
    return liquidity.book_imbalance_by_minute(events, versions)


def quote_staleness_report(spark: SparkSession, folder: str) -> DataFrame:
    return liquidity.quote_staleness(*_state(spark, folder))


# Quotes


def l1_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return _quotes(spark, folder)


def _case(spark: SparkSession, folder: str, action: str, side: str) -> DataFrame:
    with_trigger = quotes.l1_quotes_with_trigger(_clean(spark, folder), stage_to=_staged(spark))
    return quotes.quotes_by_trigger(with_trigger, action, side)


def l1_add_bid(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "add", "BUY")


def l1_add_ask(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "add", "SELL")


def l1_delete_bid(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "delete", "BUY")


def l1_delete_ask(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "delete", "SELL")


def l1_update_bid(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "update", "BUY")


def l1_update_ask(spark: SparkSession, folder: str) -> DataFrame:
    return _case(spark, folder, "update", "SELL")


def l1_quotes_level_size(spark: SparkSession, folder: str) -> DataFrame:
    return quote_modes.l1_quotes_level_size(_clean(spark, folder), stage_to=_staged(spark))


def l1_quotes_trade_decrement(spark: SparkSession, folder: str) -> DataFrame:
    return quote_modes.l1_quotes_trade_decrement(_clean(spark, folder), stage_to=_staged(spark))


def l1_resume_from_open(spark: SparkSession, folder: str) -> DataFrame:
    return quote_modes.l1_resume_from_open(
        _clean(spark, folder), read_table(spark, folder, "book_open"), stage_to=_staged(spark)
    )


def l1_quotes_seq_range(spark: SparkSession, folder: str) -> DataFrame:
    ev = write_table(_clean(spark, folder), run_dir(spark, "seq_range"))
    lo, hi = quote_modes.quartile_range(ev)
    return quote_modes.l1_quotes_seq_range(ev, lo, hi, stage_to=_staged(spark))


def l1_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l1_spread_stats(_quotes(spark, folder))


def l1_time_weighted_spread(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l1_time_weighted_spread(_quotes(spark, folder))


def l1_mid_bars_minute(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l1_mid_bars_minute(_quotes(spark, folder))


def l1_quote_at_trade(spark: SparkSession, folder: str) -> DataFrame:
    _, actions, quoted = _quoted(spark, folder)
    return analytics.l1_quote_at_trade(actions, quoted)


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    return trades.trade_markouts(*_quoted(spark, folder))


def l2_level_history(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, versions = _books(spark, folder)
    return quote_modes.l2_level_history(ev, versions)


def order_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    _, acts, versions = _state(spark, folder)
    return trades.order_fill_report(acts, versions)


def crossed_book_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.crossed_book_quotes(_quotes(spark, folder))


def l1_quote_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l1_quote_changes(_quotes(spark, folder))


def instrument_activity_top(spark: SparkSession, folder: str) -> DataFrame:
    events, _, quoted = _quoted(spark, folder)
    return analytics.instrument_activity_top(events, quoted, 10)


def l1_spread_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.l1_spread_quantiles_approx(_quotes(spark, folder))


# Export and the stored history


def l1_typed_export(spark: SparkSession, folder: str) -> DataFrame:
    return export.l1_typed_export(_quotes(spark, folder))


def l1_export_overflow(spark: SparkSession, folder: str) -> DataFrame:
    return export.l1_export_overflow(_quotes(spark, folder))


def l1_history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return history.l1_history_dedupe(read_table(spark, folder, "l1_published"))


def l1_publish_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge recomputed quotes into the published table in the database, in place.

    The stored history is loaded into the table, then one transaction replaces each
    recomputed instrument's seq_num range with the new typed quotes; quotes that overflow
    the database types are written beside the run instead. Returns the table read back.
    """
    events, _, quoted = _quoted(spark, folder)
    typed = export.l1_typed_export(quoted)
    write_table(export.l1_export_overflow(quoted), run_dir(spark, "merge_overflow"))
    url = jdbc_url(spark)
    table = "L1_MERGED"
    jdbc.overwrite_table(read_table(spark, folder, "l1_published"), url, table)
    jdbc.replace_ranges(typed, history.recomputed_ranges(events), url, table)
    return jdbc.read_table(spark, url, table)


def l1_append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the quotes of the feed to a stored copy of the published history."""
    stored = f"{run_dir(spark, 'history')}/quotes"
    write_table(read_table(spark, folder, "l1_published").select(*history.DB_QUOTE_COLUMNS), stored)
    return history.append_to_history(export.l1_typed_export(_quotes(spark, folder)), stored)


def l1_published_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return history.l1_published_reconcile(
        read_table(spark, folder, "l1_published"), export.l1_typed_export(_quotes(spark, folder))
    )


# Publishing


def jdbc_url(spark: SparkSession) -> str:
    """The database quotes are published to: `spark.bookline.jdbc.url` when set, else an
    embedded in-memory Derby database, which only the Spark driver's JVM can see."""
    return spark.conf.get("spark.bookline.jdbc.url", "jdbc:derby:memory:bookline;create=true")


def l1_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quotes as a headered CSV folder (overwritten) and read the folder back."""
    path = f"{run_dir(spark, 'quotes_csv')}/quotes"
    file_sinks.write_quotes_csv(_quotes(spark, folder), path)
    return file_sinks.read_quotes_csv(spark, path)


def l1_jdbc_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed quotes to the database table L1_DATA and read the table back."""
    url = jdbc_url(spark)
    jdbc.overwrite_table(export.l1_typed_export(_quotes(spark, folder)), url, "L1_DATA")
    return jdbc.read_table(spark, url, "L1_DATA")


def l1_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed quotes, then count the table's rows in the database."""
    url = jdbc_url(spark)
    jdbc.overwrite_table(export.l1_typed_export(_quotes(spark, folder)), url, "L1_DATA")
    return jdbc.count_rows(spark, url, "L1_DATA")


def l3_sharded_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean feed as 16 ordered headered CSV files and report each file."""
    path = f"{run_dir(spark, 'sharded_feed')}/feed"
    file_sinks.write_sharded_feed(_clean(spark, folder), path, 16)
    return file_sinks.sharded_feed_report(spark, path)


def l3_raw_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file of the raw delivery table: line counts and redelivery."""
    return jobs.raw_file_report(read_table(spark, folder, "l3_raw"))


# Arrival order


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: rows with a parseable time, and those arriving too late to be sequenced."""
    return arrivals.late_report(_feed(spark, folder), 120, 60)


def shard_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: redelivered rows, and rows received after a greater seq_num."""
    return arrivals.shard_order_report(_feed(spark, folder))
