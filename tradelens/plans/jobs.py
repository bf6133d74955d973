"""End-to-end jobs: read the tables of a folder, run one analysis, return its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the dashboard's settings for the home country. Tables are read
as ``<tables_dir>/<name>.parquet`` (a file or a folder of files). Jobs that
store results write under ``out_root``, which defaults to a folder inside the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens import schema
from tradelens.operators import (
    approx, baskets, charts, complexity, countries, dependence, development, expectation, income, names,
    outliers, partners, quality, similarity, specialization, totals, vintages)
from tradelens.operators.common import CATCH_ALL_PRODUCT, DEFAULT_YEAR, flows_of_year
from tradelens.plans import refresh, store
from tradelens.session import shared_dir
from tradelens.sources import snapshots, tables
from tradelens.sources.csv_lines import write_line_files
from tradelens.streaming import queries as streams

# Dashboard settings: the home country, the country compared with it by
# default, the product codes of the specialisation examples and the time a
# yearly release is stamped with when none is given.
HOME_COUNTRY = "Verdania"
COMPARED_COUNTRY = "Ostrevia"
RCA_PRODUCT = "738308"
RCA_BASELINE_PRODUCT = "533850"
BREAKDOWN_PRODUCT = "533850"
RELEASE_TIME = _dt.datetime(2019, 1, 1, tzinfo=_dt.timezone.utc)


def default_parameters() -> dict[str, object]:
    """The parameters the jobs use by default, by the names the SQL statements use."""
    return {"country": HOME_COUNTRY, "compared": COMPARED_COUNTRY, "year": DEFAULT_YEAR,
            "year_before": DEFAULT_YEAR - 1,
            "product": RCA_PRODUCT, "baseline": RCA_BASELINE_PRODUCT,
            "breakdown_product": BREAKDOWN_PRODUCT, "min_share": 0.001, "k": 5,
            "exclude": [CATCH_ALL_PRODUCT]}


def _trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_trade(spark, tables.table_path(tables_dir, "trade_flows"))


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_trade_flows(spark, tables.table_path(tables_dir, "trade_flows"))


def _income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_income(spark, tables.table_path(tables_dir, "daily_income"))


def run_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tradelens/runs/{job}/{snapshots.new_snapshot_id()}"


def results_root(spark: SparkSession) -> str:
    """Where jobs store their report tables by default."""
    return f"{shared_dir(spark)}/tradelens/results"


# --- sources ------------------------------------------------------------------

def scan_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trade(spark, tables_dir)


def scan_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _income(spark, tables_dir)


def ingest_trade_csv(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                     load_id: str | None = None) -> DataFrame:
    """Parse trade_csv_lines, store accepted rows and the quarantine; return accepted rows."""
    root = out_root or run_root(spark, "ingest_trade_csv")
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir, "trade_csv_lines"))
    accepted, _ = store.ingest_trade_csv(lines, f"{root}/trade", f"{root}/quarantine",
                                         load_id or snapshots.new_snapshot_id())
    return accepted


def load_trade_csv_files(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                         load_id: str | None = None) -> DataFrame:
    """Write trade_csv_lines out as CSV files, load those files and return the accepted rows."""
    root = out_root or run_root(spark, "load_trade_csv_files")
    files = f"{root}/files/{snapshots.new_snapshot_id()}"
    write_line_files(tables.read_csv_lines(spark, tables.table_path(tables_dir, "trade_csv_lines")), files)
    store.ingest_csv_files(spark, files, f"{root}/trade", f"{root}/quarantine",
                           load_id or snapshots.new_snapshot_id(), named_by_folder=True)
    return store.read_loaded_trade(spark, f"{root}/trade")


def load_trade_release(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                       released_at: _dt.datetime = RELEASE_TIME,
                       store_root: str | None = None) -> DataFrame:
    """Replace one year of the trade store with the release in trade_csv_lines.

    The store sits on trade_flows as its read-only base: the release writes
    only its year, and every other year is read from trade_flows as stored.
    """
    root = store_root or run_root(spark, "load_trade_release")
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir, "trade_csv_lines"))
    return store.load_trade_release(lines, f"{root}/store", year, released_at,
                                    quarantine_root=f"{root}/quarantine",
                                    base_path=tables.table_path(tables_dir, "trade_flows"))


def apply_trade_revisions(spark: SparkSession, tables_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Merge trade_revisions into the trade store that sits on trade_flows as its base."""
    root = store_root or run_root(spark, "apply_trade_revisions")
    revisions = tables.read_revisions(spark, tables.table_path(tables_dir, "trade_revisions"))
    return store.apply_trade_revisions(revisions, f"{root}/store",
                                       base_path=tables.table_path(tables_dir, "trade_flows"))


def release_changes(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Preview of :func:`load_trade_release`: what it would change; the store isn't touched."""
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir, "trade_csv_lines"))
    parsed = store.parse_trade_lines(lines, store.stored_headers(lines, run_root(spark, "release_changes")))
    return store.release_changes(flows_of_year(_flows(spark, tables_dir), year),
                                 store.release_rows(parsed, year, RELEASE_TIME))


def refresh_trade_tables(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                         released_at: _dt.datetime = RELEASE_TIME, out_root: str | None = None) -> DataFrame:
    """Load the release, apply all corrections, conform names, and store the trade table and its totals.

    Every run starts from the delivered tables in a working folder of its own
    and replaces the two tables ``refreshed_trade`` and ``flow_totals`` at the
    end. So a repeated run gives the same tables, and one that stops half way
    leaves the earlier ones readable. Returns the totals.
    """
    work = run_root(spark, "refresh_trade_tables")
    load_trade_release(spark, tables_dir, year, released_at, work)
    corrected = apply_trade_revisions(spark, tables_dir, work)
    names = countries.country_name_map(
        corrected, tables.read_daily_income(spark, tables.table_path(tables_dir, "daily_income")),
        tables.read_countries(spark, tables.table_path(tables_dir, "countries")))
    products = tables.read_products(spark, tables.table_path(tables_dir, "sitc_products"))
    flows = _stored_table(spark, countries.conform_trade(corrected, names, products), "refreshed_trade", out_root)
    return _stored_table(spark, totals.flow_totals(flows), "flow_totals", out_root)


# --- partners -------------------------------------------------------------------

def exports_by_partner(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.exports_by_partner(_trade(spark, tables_dir), country, year)


def imports_by_partner(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.imports_by_partner(_trade(spark, tables_dir), country, year)


def trade_ratio(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.trade_ratio(_trade(spark, tables_dir), country, year)


def trade_ratio_with_code(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.trade_ratio_with_code(_trade(spark, tables_dir), country, year)


def export_destinations(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.export_destinations(_trade(spark, tables_dir), country, year)


def exports_total_vs_partner(spark: SparkSession, tables_dir: str,
                             country: str = COMPARED_COUNTRY, partner: str = HOME_COUNTRY,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.exports_total_vs_partner(_trade(spark, tables_dir), country, partner, year)


def trade_balance_by_partner(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.trade_balance_by_partner(_trade(spark, tables_dir), country, year)


def partner_share_of_exports(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.partner_share_of_exports(_trade(spark, tables_dir), country, year)


def partner_share_change(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                         year_before: int = DEFAULT_YEAR - 1, year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.partner_share_change(_trade(spark, tables_dir), country, year_before, year)


def product_partner_breakdown(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                              product_code: str = BREAKDOWN_PRODUCT,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    return partners.product_partner_breakdown(_trade(spark, tables_dir), country,
                                              product_code, year)


# --- baskets ----------------------------------------------------------------------

def export_basket(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                  min_share: float = 0.001, year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.export_basket(_trade(spark, tables_dir), country, min_share, year)


def import_basket(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                  min_share: float = 0.001, year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.import_basket(_trade(spark, tables_dir), country, min_share, year)


def top_products(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY, k: int = 5,
                 exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                 year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.top_products(_trade(spark, tables_dir), country, k, exclude, year)


def all_country_export_basket(spark: SparkSession, tables_dir: str, min_share: float = 0.001,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.all_country_export_basket(_trade(spark, tables_dir), min_share, year)


def all_country_import_basket(spark: SparkSession, tables_dir: str, min_share: float = 0.001,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.all_country_import_basket(_trade(spark, tables_dir), min_share, year)


def all_country_top_products(spark: SparkSession, tables_dir: str, k: int = 5,
                             exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.all_country_top_products(_trade(spark, tables_dir), k, exclude, year)


def exporter_product_totals(spark: SparkSession, tables_dir: str,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.exporter_product_totals(_trade(spark, tables_dir), year)


def export_concentration(spark: SparkSession, tables_dir: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return baskets.export_concentration(_trade(spark, tables_dir), year)


# --- specialisation ----------------------------------------------------------------

def _stored_report(spark: SparkSession, df: DataFrame, name: str, share_col: str,
                   out_root: str | None) -> DataFrame:
    """Write a small report table (one file) as a new snapshot and read it back, ordered."""
    root = f"{(out_root or results_root(spark)).rstrip('/')}/{name}"
    sid = snapshots.publish(df.coalesce(1), root)
    stored = spark.read.schema(df.schema).parquet(snapshots.snapshot_path(spark, root, sid))
    return stored.orderBy(F.desc_nulls_last(share_col), F.asc("country"))


def commodity_share_vs_income(spark: SparkSession, tables_dir: str,
                              prefixes: Iterable[str] = specialization.COMMODITY_PREFIXES,
                              year: int = DEFAULT_YEAR, out_root: str | None = None) -> DataFrame:
    """Commodity share beside income, stored as a report table and returned."""
    df = specialization.commodity_share_vs_income(_trade(spark, tables_dir),
                                                  _income(spark, tables_dir), prefixes, year)
    return _stored_report(spark, df, "commodity_share_vs_income", "commodity_share", out_root)


def industrial_share_vs_income(spark: SparkSession, tables_dir: str,
                               prefixes: Iterable[str] = specialization.INDUSTRIAL_PREFIXES,
                               year: int = DEFAULT_YEAR, out_root: str | None = None) -> DataFrame:
    """Industrial share beside income, stored as a report table and returned."""
    df = specialization.industrial_share_vs_income(_trade(spark, tables_dir),
                                                   _income(spark, tables_dir), prefixes, year)
    return _stored_report(spark, df, "industrial_share_vs_income", "industrial_share",
                          out_root)


def rca_cross_product(spark: SparkSession, tables_dir: str, product: str = RCA_PRODUCT,
                      baseline: str = RCA_BASELINE_PRODUCT,
                      year: int = DEFAULT_YEAR) -> DataFrame:
    return specialization.rca_cross_product(_trade(spark, tables_dir), _income(spark, tables_dir),
                                            product, baseline, year)


def rca_vs_income(spark: SparkSession, tables_dir: str, product: str = RCA_PRODUCT,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    return specialization.rca_vs_income(_trade(spark, tables_dir), _income(spark, tables_dir),
                                        product, year)


def rca_matrix(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return specialization.rca_matrix(_trade(spark, tables_dir), year)


def sector_shares_by_digit(spark: SparkSession, tables_dir: str,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    return specialization.sector_shares_by_digit(_trade(spark, tables_dir), year)


def sector_share_income_correlation(spark: SparkSession, tables_dir: str,
                                    year: int = DEFAULT_YEAR) -> DataFrame:
    return specialization.sector_share_income_correlation(
        _trade(spark, tables_dir), _income(spark, tables_dir), year)


# --- world totals ---------------------------------------------------------------------

def bilateral_totals(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.bilateral_totals(_trade(spark, tables_dir), year)


def country_trade_totals(spark: SparkSession, tables_dir: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.country_trade_totals(_trade(spark, tables_dir), year)


def all_pairs_trade_ratio(spark: SparkSession, tables_dir: str,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.all_pairs_trade_ratio(_trade(spark, tables_dir), year)


def top_partners_per_country(spark: SparkSession, tables_dir: str, k: int = 5,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.top_partners_per_country(_trade(spark, tables_dir), k, year)


def world_product_totals(spark: SparkSession, tables_dir: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.world_product_totals(_trade(spark, tables_dir), year)


def export_growth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.export_growth_by_year(_trade(spark, tables_dir))


def partner_growth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.partner_growth_by_year(_trade(spark, tables_dir))


def rca_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specialization.rca_by_year(_trade(spark, tables_dir))


# --- charts and pages -------------------------------------------------------------------

def export_map_data(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                    scale: tuple[float, float] = (9, 11), year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.export_map_data(_trade(spark, tables_dir), country, scale, year)


def import_map_data(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                    scale: tuple[float, float] = (6, 11), year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.import_map_data(_trade(spark, tables_dir), country, scale, year)


def ratio_map_data(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                   scale: tuple[float, float] = (0.1, 3), year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.ratio_map_data(_trade(spark, tables_dir), country, scale, year)


def basket_treemap_data(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                        min_share: float = 0.001, year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.basket_treemap_data(_trade(spark, tables_dir), country, min_share, year)


def partner_comparison(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.partner_comparison(_trade(spark, tables_dir), country, year)


def partner_top_products(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                         k: int = 5, exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.partner_top_products(_trade(spark, tables_dir), country, k, exclude, year)


def world_export_map(spark: SparkSession, tables_dir: str, scale: tuple[float, float] = (9, 11),
                     year: int = DEFAULT_YEAR) -> DataFrame:
    return charts.world_export_map(_trade(spark, tables_dir), scale, year)


def overview_page_refresh(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                          year: int = DEFAULT_YEAR, out_root: str | None = None) -> DataFrame:
    root = out_root or f"{results_root(spark)}/overview/{country}"
    return refresh.overview_page_refresh(_trade(spark, tables_dir), country, root, year)


def country_comparison_refresh(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY,
                               k: int = 5, exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                               year: int = DEFAULT_YEAR, out_root: str | None = None) -> DataFrame:
    root = out_root or f"{results_root(spark)}/comparison/{country}"
    return refresh.country_comparison_refresh(_trade(spark, tables_dir), country, root, k,
                                              exclude, year)


# --- quality and income --------------------------------------------------------------------

def dedup_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_trade_rows(_flows(spark, tables_dir))


def trade_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trade_quality_report(
        _flows(spark, tables_dir),
        tables.read_countries(spark, tables.table_path(tables_dir, "countries")),
        tables.read_products(spark, tables.table_path(tables_dir, "sitc_products")))


def name_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_code_conflicts(_flows(spark, tables_dir))


def income_match_gaps(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return income.income_match_gaps(_trade(spark, tables_dir), _income(spark, tables_dir), year)


def latest_income_per_country(spark: SparkSession, tables_dir: str,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    return income.latest_income_per_country(_income(spark, tables_dir), year)


def income_basket_regression(spark: SparkSession, tables_dir: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return income.income_basket_regression(_trade(spark, tables_dir), _income(spark, tables_dir),
                                           year)


def missing_income_estimate(spark: SparkSession, tables_dir: str,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    return income.missing_income_estimate(_trade(spark, tables_dir), _income(spark, tables_dir),
                                          year)


# --- countries across sources -----------------------------------------------------------

def _stored_table(spark: SparkSession, df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Write ``df`` as the new content of the results table ``name`` and read it back."""
    root = f"{(out_root or results_root(spark)).rstrip('/')}/{name}"
    sid = snapshots.publish(df, root)
    return spark.read.schema(df.schema).parquet(snapshots.snapshot_path(spark, root, sid))


def country_name_map(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The country of every spelled name, stored as a table for other jobs to join."""
    names = countries.country_name_map(
        _flows(spark, tables_dir), tables.read_daily_income(spark, tables.table_path(tables_dir, "daily_income")),
        tables.read_countries(spark, tables.table_path(tables_dir, "countries")))
    return _stored_table(spark, names, "country_name_map", out_root)


def country_year_panel(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Trade totals, sector shares and income per country and year, stored for reporting."""
    panel = countries.country_year_panel(
        _flows(spark, tables_dir), tables.read_daily_income(spark, tables.table_path(tables_dir, "daily_income")),
        country_name_map(spark, tables_dir, out_root))
    return _stored_table(spark, panel, "country_year_panel", out_root)


def conform_trade_store(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The trade table with one spelling per country and product; replaces the stored one."""
    conformed = countries.conform_trade(
        _flows(spark, tables_dir), country_name_map(spark, tables_dir, out_root),
        tables.read_products(spark, tables.table_path(tables_dir, "sitc_products")))
    return _stored_table(spark, conformed, "conformed_trade", out_root)


def unusual_flows(spark: SparkSession, tables_dir: str, limit: float = outliers.SCORE_LIMIT) -> DataFrame:
    return outliers.unusual_flows(_trade(spark, tables_dir), limit)


def partners_over_years(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Buyers of every exporter over every range of years, from a stored table of yearly sketches."""
    sketches = _stored_table(spark, approx.yearly_partner_sketches(_trade(spark, tables_dir)),
                             "partner_sketches", out_root)
    return approx.partners_over_years(sketches)


def trade_total_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintages.trade_total_vintages(
        _flows(spark, tables_dir), tables.read_revisions(spark, tables.table_path(tables_dir, "trade_revisions")))


def region_trade_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Trade between world regions with all subtotals, stored for reporting."""
    report = countries.region_trade_report(
        _flows(spark, tables_dir), country_name_map(spark, tables_dir, out_root),
        tables.read_countries(spark, tables.table_path(tables_dir, "countries")))
    return _stored_table(spark, report, "region_trade_report", out_root)


def import_dependence(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return dependence.import_dependence(_trade(spark, tables_dir), year)


def supplier_importance(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                        damping: float = dependence.DAMPING) -> DataFrame:
    return dependence.supplier_importance(_trade(spark, tables_dir), year, damping)


def export_growth_sources(spark: SparkSession, tables_dir: str, year_before: int = DEFAULT_YEAR - 1,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return dependence.export_growth_sources(_trade(spark, tables_dir), year_before, year)


def revision_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintages.revision_effects(
        _flows(spark, tables_dir), tables.read_revisions(spark, tables.table_path(tables_dir, "trade_revisions")))


def expected_trade(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return expectation.expected_trade(_trade(spark, tables_dir), year)


def income_name_suggestions(spark: SparkSession, tables_dir: str,
                            most_difference: float = names.MOST_DIFFERENCE) -> DataFrame:
    return names.income_name_suggestions(
        _flows(spark, tables_dir), tables.read_daily_income(spark, tables.table_path(tables_dir, "daily_income")),
        most_difference)


def export_growth_margins(spark: SparkSession, tables_dir: str, year_before: int = DEFAULT_YEAR - 1,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return totals.export_growth_margins(_trade(spark, tables_dir), year_before, year)


# --- development --------------------------------------------------------------------------

def complexity_income_gap(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return development.complexity_income_gap(_trade(spark, tables_dir), _income(spark, tables_dir), year)


def diversification_targets(spark: SparkSession, tables_dir: str, k: int = 10,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    return development.diversification_targets(_trade(spark, tables_dir), k, year)


def related_product_entry(spark: SparkSession, tables_dir: str, year_before: int = DEFAULT_YEAR - 4,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    return development.related_product_entry(_trade(spark, tables_dir), year_before, year)


# --- approximate aggregates -----------------------------------------------------------------

def approx_distinct_partners(spark: SparkSession, tables_dir: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return approx.approx_distinct_partners(_trade(spark, tables_dir), year)


def approx_flow_value_quantiles(spark: SparkSession, tables_dir: str,
                                year: int = DEFAULT_YEAR) -> DataFrame:
    return approx.approx_flow_value_quantiles(_trade(spark, tables_dir), year)


# --- complexity and similarity -----------------------------------------------------------------

def diversity_ubiquity(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.diversity_ubiquity(_trade(spark, tables_dir), year)


def economic_complexity_index(spark: SparkSession, tables_dir: str,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.economic_complexity_index(_trade(spark, tables_dir), year)


def product_complexity_index(spark: SparkSession, tables_dir: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.product_complexity_index(_trade(spark, tables_dir), year)


def product_proximity(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.product_proximity(_trade(spark, tables_dir), year)


def product_density(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.product_density(_trade(spark, tables_dir), year)


def complexity_outlook(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.complexity_outlook(_trade(spark, tables_dir), year)


def complexity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complexity.complexity_by_year(_trade(spark, tables_dir))


def product_space_backbone(spark: SparkSession, tables_dir: str,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    return complexity.product_space_backbone(_trade(spark, tables_dir), year)


def product_space_links(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                        threshold: float = 0.55) -> DataFrame:
    return complexity.product_space_links(_trade(spark, tables_dir), year, threshold)


def fitness_complexity(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                       iterations: int = 100) -> DataFrame:
    return complexity.fitness_complexity(_trade(spark, tables_dir), year, iterations)


def export_basket_similarity(spark: SparkSession, tables_dir: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    return similarity.export_basket_similarity(_trade(spark, tables_dir), year)


def export_basket_clusters(spark: SparkSession, tables_dir: str, k: int = 8,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    return similarity.export_basket_clusters(_trade(spark, tables_dir), k, year)


# --- streams ----------------------------------------------------------------------------------
# Each stream job reads its table (a file, or a folder of files) as a file
# stream, runs until all of it is processed and returns the stored table. A production deployment
# passes long-lived ``out_root`` folders so reruns resume from the checkpoint.

def _table_stream(spark: SparkSession, tables_dir: str, name: str, struct):
    """Table ``name`` as a file stream: its folder when it is one, else its single file."""
    path = tables.table_path(tables_dir, name)
    if snapshots.is_directory(spark, path):
        return streams.file_stream(spark, path, struct)
    return streams.file_stream(spark, tables_dir, struct, f"{name}.parquet")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_partner_totals(spark: SparkSession, tables_dir: str,
                          out_root: str | None = None) -> DataFrame:
    root = out_root or run_root(spark, "stream_partner_totals")
    flows = _table_stream(spark, tables_dir, "trade_flows", schema.TRADE_FLOWS)
    _await(streams.start_partner_totals(flows, f"{root}/totals", f"{root}/checkpoint"))
    return streams.read_partner_totals(spark, f"{root}/totals")


def stream_apply_revisions(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                           buckets: int = 16) -> DataFrame:
    root = out_root or run_root(spark, "stream_apply_revisions")
    revisions = _table_stream(spark, tables_dir, "trade_revisions", schema.TRADE_REVISIONS)
    _await(streams.start_apply_revisions(revisions, f"{root}/corrections", f"{root}/checkpoint",
                                         buckets=buckets))
    return streams.read_current_corrections(spark, f"{root}/corrections")


def stream_daily_revision_counts(spark: SparkSession, tables_dir: str, lateness: str = "3 days",
                                 out_root: str | None = None) -> DataFrame:
    root = out_root or run_root(spark, "stream_daily_revision_counts")
    revisions = _table_stream(spark, tables_dir, "trade_revisions", schema.TRADE_REVISIONS)
    _await(streams.start_daily_revision_counts(revisions, f"{root}/daily", f"{root}/checkpoint",
                                               lateness))
    return streams.read_daily_revision_counts(spark, f"{root}/daily")


def stream_revision_lag(spark: SparkSession, tables_dir: str, days: int = 365,
                        out_root: str | None = None) -> DataFrame:
    """Flows and revisions read as two streams, each pair within ``days`` appended to a table."""
    root = out_root or run_root(spark, "stream_revision_lag")
    _await(streams.start_revision_lags(
        _table_stream(spark, tables_dir, "trade_flows", schema.TRADE_FLOWS),
        _table_stream(spark, tables_dir, "trade_revisions", schema.TRADE_REVISIONS),
        f"{root}/lags", f"{root}/checkpoint", days))
    return streams.read_revision_lags(spark, f"{root}/lags")


def stream_ingest_trade_lines(spark: SparkSession, tables_dir: str,
                              out_root: str | None = None) -> DataFrame:
    root = out_root or run_root(spark, "stream_ingest_trade_lines")
    lines = _table_stream(spark, tables_dir, "trade_csv_lines", schema.TRADE_CSV_LINES)
    _await(streams.start_ingest_trade_lines(lines, f"{root}/trade", f"{root}/quarantine",
                                            f"{root}/checkpoint"))
    return streams.read_ingested_lines(spark, f"{root}/trade")
