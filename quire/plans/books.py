"""Jobs over the order table and its snapshots, the scraped catalogue and
the book-search results. Each takes the session and the folder of raw
tables and returns the job's result; sink jobs write under the shared work
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import catalogue, orders, search as search_ops
from quire.operators.clusters import connected_components
from quire.operators.field_types import search_field_drift as field_drift
from quire.operators.master import book_master
from quire.operators.ranking import rank_books
from quire.operators.refetching import refetch_plan
from quire.plans import book_refresh, landing_csv, merge, publish, sinks
from quire.session import fresh_dir, prepare
from quire.sources import listing, search
from quire.sources.pages import nav_link_records
from quire.sources.records import page_records
from quire.sources.tables import read_table

DEFAULT_SEARCH_URL = "https://openlibrary.org/search.json"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- order table and snapshots ---------------------------------------------

def book_orders_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.validate_orders(_t(spark, data_dir, "book_orders"))


def sales_title_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.title_revenue(_t(spark, data_dir, "book_orders"))


def sales_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.snapshot_dedup(_t(spark, data_dir, "order_snapshots"))


def sales_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.snapshot_changes(_t(spark, data_dir, "order_snapshots"))


def snapshot_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of order ids to send to bring a copy of the snapshot before up to date."""
    return orders.changed_ranges(_t(spark, data_dir, "order_snapshots"))


def merge_sales_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot series into the current order table, written as a
    table and read back."""
    out = fresh_dir(spark, "current_orders")
    return publish.write_table(orders.merge_snapshots(_t(spark, data_dir, "order_snapshots")), out)


def snapshot_sales_table(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Snapshot the whole order table under ``stamp`` (default: now, UTC); no
    rows if the shop has no such table."""
    prepare(spark)
    out = fresh_dir(spark, "order_snapshots")
    result = publish.snapshot_orders(
        sinks.read_optional_parquet(spark, f"{data_dir}/book_orders.parquet"), out, stamp)
    if result is None:
        return spark.createDataFrame(
            [], "snapshot string, order_id bigint, book_title string, quantity int, price double")
    return result


def reconcile_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.order_price_reconciliation(_t(spark, data_dir, "book_orders"),
                                                _t(spark, data_dir, "listing_pages"))


# --- scraped catalogue -----------------------------------------------------

def scrape_listing_books(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "books_csv")
    return landing_csv.land_card_records(_t(spark, data_dir, "listing_pages"), out)


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to fetch each catalogue page, with one fetch a day for each on average."""
    return refetch_plan(_t(spark, data_dir, "listing_pages"))


def scraped_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product card with title, price, star rating and availability."""
    return listing.card_detail_records(_t(spark, data_dir, "listing_pages"))


def catalogue_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose availability changed between consecutive usable fetches."""
    return catalogue.stock_changes(_t(spark, data_dir, "listing_pages"))


def listing_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.page_validation(_t(spark, data_dir, "listing_pages"))


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.price_history(_t(spark, data_dir, "listing_pages"))


def book_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price validity intervals, written as the history table and read back."""
    out = fresh_dir(spark, "catalogue_history")
    return publish.write_table(catalogue.catalogue_history(_t(spark, data_dir, "listing_pages")), out)


def catalogue_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.daily_changes(_t(spark, data_dir, "listing_pages"))


def upsert_book_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each landing year's usable fetches into the catalogue table
    keyed by (site, title), oldest first; returns the merged catalogue."""
    root = fresh_dir(spark, "catalogue")
    pages = _t(spark, data_dir, "listing_pages")
    state = merge.KeyedTable(root, ["site", "title"], catalogue.merge_catalogue_partials)
    for batch in merge.batches_by_year(pages, "fetched_at"):
        state.merge(catalogue.catalogue_partials(batch))
    return catalogue.catalogue_view(state.read(spark))


def repair_mis_decoded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.repair_titles(_t(spark, data_dir, "listing_pages"))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.price_percentiles(_t(spark, data_dir, "listing_pages"))


def match_scraped_to_search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.match_scraped_to_search(_t(spark, data_dir, "listing_pages"),
                                             _t(spark, data_dir, "search_responses"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.approx_distinct_titles(_t(spark, data_dir, "listing_pages"),
                                            _t(spark, data_dir, "search_responses"))


# --- book search -----------------------------------------------------------

def build_search_requests(spark: SparkSession, data_dir: str,
                          base_url: str = DEFAULT_SEARCH_URL) -> DataFrame:
    return search_ops.build_requests(_t(spark, data_dir, "search_terms"), base_url)


def search_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.response_validation(_t(spark, data_dir, "search_responses"))


def search_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types that the search service returned, by month."""
    return field_drift(_t(spark, data_dir, "search_responses"))


def rank_books_for_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten own books that answer each configured search best."""
    return rank_books(*(_t(spark, data_dir, name) for name in ("search_terms", "listing_pages", "search_responses")))


def search_docs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.typed_docs(_t(spark, data_dir, "search_responses"))


def ingest_book_search(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "api_books_csv")
    return landing_csv.land_book_records(_t(spark, data_dir, "search_responses"), out)


def search_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.term_summary(_t(spark, data_dir, "search_terms"),
                                   _t(spark, data_dir, "search_responses"))


def author_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.author_counts(_t(spark, data_dir, "search_responses"))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.language_distribution(_t(spark, data_dir, "search_responses"))


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.top_publishers(_t(spark, data_dir, "search_responses"), 20)


def search_term_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each enabled term's newest ok response, for re-fetch ordering."""
    return search_ops.term_freshness(_t(spark, data_dir, "search_terms"),
                                     _t(spark, data_dir, "search_responses"))


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.rank_changes(_t(spark, data_dir, "search_responses"))


def search_result_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.result_dedup(_t(spark, data_dir, "search_responses"))


def book_edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works sharing an ISBN, directly or through a chain, form a cluster."""
    edges = search_ops.work_isbns(_t(spark, data_dir, "search_responses"))
    cc = connected_components(edges, "work_key", "isbn")
    return cc.select("work_key", "cluster", "cluster_size")


# --- all book sources ------------------------------------------------------

def book_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, catalogue and search results per title, written as a table and
    read back."""
    master = book_master(*[_t(spark, data_dir, name) for name in ("book_orders", "listing_pages", "search_responses")])
    return publish.write_table(master, fresh_dir(spark, "book_master"))


def refresh_book_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current books from both web sources through landing files and archive."""
    return book_refresh.refresh_books(
        *[_t(spark, data_dir, name) for name in ("listing_pages", "search_terms", "search_responses")],
        fresh_dir(spark, "book_refresh"))


# --- shared web pages ------------------------------------------------------

def html_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav_link_records(_t(spark, data_dir, "pages"))


def discover_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeating records, such as product cards, on the shop's listing pages and
    on other web pages, without selectors for either."""
    listed, others = (_t(spark, data_dir, name).select(F.lit(name).alias("source"), "page_id", "url", "html")
                      for name in ("listing_pages", "pages"))
    return page_records(listed.unionByName(others))
