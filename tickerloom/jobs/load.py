"""Idempotent jobs that load the feed into a warehouse."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.exports import (
    stage_metric_export,
    stage_price_export,
    stage_stock_export,
)
from tickerloom.operators.bars import (
    FEED_PRECEDENCE,
    daily_bars,
    build_daily_series,
    summarise_ticker_activity,
    get_traded_tickers,
)
from tickerloom.operators.listings import current_listings
from tickerloom.operators.metrics import with_returns
from tickerloom.operators.star import (
    append_new_stocks,
    metric_rows,
    price_rows,
    storable,
    get_rejected_bars,
    with_stock_id,
)
from tickerloom.schemas import FACT_KEY, FACT_TABLES, STAR_TABLES, TABLE_SCHEMAS
from tickerloom.session import run_concurrently
from tickerloom.sources.tables import StarSchema, table_location
from tickerloom.storage.publishing import (
    BY_MONTH_AND_STOCK,
    BY_STOCK,
    UNPARTITIONED,
    Draft,
    Snapshot,
)
from tickerloom.storage.scratch import checkpoint, spooled, materialize

# Called with each warehouse table's name after it is written and before anything is published.
ProgressCallback = Callable[[str], None]


def import_tables(star: StarSchema, warehouse: str) -> Snapshot:
    """Copy a star schema into a warehouse, partitioning fact tables by month and stock bucket."""
    draft = Draft(star.stocks.sparkSession, warehouse)
    copy_tasks = [
        partial(
            draft.replace,
            name,
            df,
            UNPARTITIONED if name == "stocks" else BY_MONTH_AND_STOCK,
        )
        for name, df in star._asdict().items()
    ]
    run_concurrently(draft.spark, *copy_tasks)
    return draft.publish()


def attach_tables(spark: SparkSession, source_dir: str, warehouse: str) -> Snapshot:
    """Create a warehouse from external tables without copying. Loads never modify the originals."""
    draft = Draft(spark, warehouse)
    for name in STAR_TABLES:
        draft.attach(name, table_location(source_dir, name), TABLE_SCHEMAS[name])
    return draft.publish()


def load_feed(
    feed: DataFrame,
    listings: DataFrame,
    warehouse: str,
    progress: ProgressCallback | None = None,
) -> Snapshot:
    """Insert new stocks and upsert the listed tickers' prices and metrics in a single commit."""
    draft = open_warehouse(feed.sparkSession, warehouse)
    stage_load(draft, feed, current_listings(listings), FEED_PRECEDENCE, progress)
    return draft.publish()


def add_stocks(feed: DataFrame, listings: DataFrame, warehouse: str) -> Snapshot:
    """Insert new tickers that are both listed and traded, then export the stocks table."""
    draft = open_warehouse(feed.sparkSession, warehouse)
    _stage_stocks(draft, feed, current_listings(listings))
    stage_stock_export(draft, draft.read("stocks"))
    return draft.publish()


def upsert_prices(feed: DataFrame, warehouse: str) -> Snapshot:
    """Upsert daily prices for existing stocks and quarantine invalid bars."""
    draft = open_warehouse(feed.sparkSession, warehouse)
    with spooled(with_stock_id(daily_bars(feed), draft.read("stocks"))) as bars:
        _stage_prices(draft, bars)
    return draft.publish()


def upsert_metrics(feed: DataFrame, warehouse: str) -> Snapshot:
    """Upsert metrics computed from the feed's bars only, without the stored price history."""
    draft = open_warehouse(feed.sparkSession, warehouse)
    _stage_metrics(draft, with_stock_id(daily_bars(feed), draft.read("stocks")))
    return draft.publish()


def refresh_touched_stocks(feed: DataFrame, warehouse: str) -> Snapshot:
    """Upsert prices, then recompute metrics over the full history of the affected stocks."""
    draft = open_warehouse(feed.sparkSession, warehouse)
    with spooled(with_stock_id(daily_bars(feed), draft.read("stocks"))) as bars:
        _stage_prices(draft, bars)
        affected_stocks = storable(bars).select("stock_id").distinct()
        bucket_prices = draft.read(
            "daily_prices", draft.cells_in(affected_stocks, BY_STOCK)
        )
        _stage_metrics(
            draft, bucket_prices.join(affected_stocks, "stock_id", "left_semi")
        )
    return draft.publish()


def open_warehouse(
    spark: SparkSession, warehouse: str, *, emptied: bool = False
) -> Draft:
    """Open a draft and create any missing star schema tables. `emptied` drops all tables first."""
    draft = Draft(spark, warehouse)
    if emptied:
        draft.leave_out(*draft.tables)
    for name in STAR_TABLES:
        draft.create_if_absent(name, TABLE_SCHEMAS[name])
    return draft


def stage_load(
    draft: Draft,
    records: DataFrame,
    listings: DataFrame,
    precedence: Sequence[str],
    progress: ProgressCallback | None = None,
) -> None:
    """Stage a load's warehouse tables, quarantine table and three CSV exports in a draft.

    `listings` must have one row per ticker. Invalid bars contribute to their ticker's metrics but
    are excluded from both fact tables. Outputs are written concurrently by default. If `progress`
    is set, the three tables are written sequentially and it is called after each one, so a
    callback that raises aborts the load before any exports are written.
    """
    listings = checkpoint(listings)
    # A single scan of the records identifies both the traded tickers and the hot keys.
    activity = materialize(summarise_ticker_activity(records))
    _stage_stocks(draft, activity, listings)
    stocks = draft.read("stocks")
    listed_stocks = stocks.join(listings, "ticker", "left_semi")
    bars_with_returns = with_returns(
        build_daily_series(records, precedence, activity=activity)
    )
    with spooled(with_stock_id(bars_with_returns, listed_stocks, "left")) as bars:
        valid_bars = storable(bars)
        partitions = draft.cells_to_merge(FACT_TABLES, valid_bars)
        upsert = partial(
            draft.upsert, key=FACT_KEY, cells=partitions, stock_count=stocks.count()
        )
        upsert_tasks = {
            table: partial(upsert, table, df)
            for table, df in zip(
                FACT_TABLES, (price_rows(valid_bars), metric_rows(valid_bars))
            )
        }
        if progress:
            progress("stocks")
            for table in FACT_TABLES:
                upsert_tasks.pop(table)()
                progress(table)
        run_concurrently(
            draft.spark,
            *upsert_tasks.values(),
            partial(draft.replace, "rejected_bars", get_rejected_bars(bars)),
            partial(stage_price_export, draft, valid_bars),
            partial(stage_metric_export, draft, valid_bars),
            partial(stage_stock_export, draft, stocks),
        )


def _stage_stocks(draft: Draft, records: DataFrame, listings: DataFrame) -> None:
    draft.replace(
        "stocks",
        append_new_stocks(draft.read("stocks"), listings, get_traded_tickers(records)),
    )


def _stage_prices(draft: Draft, bars: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        partial(draft.upsert, "daily_prices", price_rows(storable(bars)), FACT_KEY),
        partial(draft.replace, "rejected_bars", get_rejected_bars(bars)),
    )


def _stage_metrics(draft: Draft, bars: DataFrame) -> None:
    with spooled(metric_rows(with_returns(bars, "stock_id"))) as metrics:
        draft.upsert("performance_metrics", metrics, FACT_KEY)
