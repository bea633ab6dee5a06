"""Runnable jobs: each takes a session and the folder holding the raw tables
(``{sf_dir}/{name}.parquet``) and returns the job's result as a DataFrame.

Jobs that write (stores, published tables, streams) write into a new folder
under the session's shared checkpoint folder, see :func:`scratch_path`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import companies as co
from ledgerspark.operators import dividends as dv
from ledgerspark.operators import filings as fl
from ledgerspark.operators import growth as gr
from ledgerspark.operators import macro as mc
from ledgerspark.operators import prices as px
from ledgerspark.operators import risk as rk
from ledgerspark.operators import upserts as up
from ledgerspark.operators import merge as mg
from ledgerspark.operators import forecast as fc
from ledgerspark.operators import periods as pr
from ledgerspark.operators import sheets as sh
from ledgerspark.plans import analysis as an
from ledgerspark.plans import capm_backtest as cb
from ledgerspark.plans import filing_reactions as fr
from ledgerspark.plans import ingest as ig
from ledgerspark.plans import portfolio as pf
from ledgerspark.plans import quarterly as qt
from ledgerspark.plans import risk as rp
from ledgerspark.plans import statements as st
from ledgerspark.session import is_folder, materialize, scratch_path, shared_root
from ledgerspark.sources import registry as rg
from ledgerspark.sources import store as so
from ledgerspark.sources import workbooks as wb
from ledgerspark.sources.filing_index import read_filing_index as _read_filing_index
from ledgerspark.streaming import feeds
from ledgerspark.tables import Tables

AS_OF = dt.date(2026, 10, 1)
STORE_CUTOFF = dt.datetime(2024, 1, 1)


def _facts(spark: SparkSession, sf_dir: str) -> st.StatementFacts:
    return st.extract_from_tables(Tables(spark, sf_dir))


def _all_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric facts of every statement sheet, computed once per job."""
    return materialize(_facts(spark, sf_dir).facts)


def _income(spark: SparkSession, sf_dir: str, form: str) -> DataFrame:
    """Numeric facts of one form's income statements, computed once per job."""
    return st.income_from_tables(Tables(spark, sf_dir), form)


def _store_rejects(rejects: DataFrame, path: str | None) -> None:
    """Write what a job could not use to a new folder, if one is named."""
    if path:
        rejects.write.parquet(path)


# -- sheets and facts -------------------------------------------------------

def list_sheets(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Sheets of every workbook that could be opened, with the filing's accession.
    The others go to ``rejects_path``."""
    sheets = Tables(spark, sf_dir).workbook_sheets
    _store_rejects(wb.open_rejects(sheets), rejects_path)
    return wb.list_sheets(sheets)


def classify_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each readable workbook's income, balance-sheet and cash-flow sheet, by exact alias."""
    return sh.classify_sheets(wb.list_sheets(Tables(spark, sf_dir).workbook_sheets))


def match_sheets(spark: SparkSession, sf_dir: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """Statement sheets chosen by loose name pattern, the highest matching sheet index winning."""
    return sh.match_sheets(wb.list_sheets(Tables(spark, sf_dir).workbook_sheets), patterns)


def report_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report year of each readable workbook, read from its first sheet's header rows."""
    t = Tables(spark, sf_dir)
    return wb.report_year(t.workbook_sheets, t.sheet_cells)


def read_workbook_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cell of the chosen statement sheets, tagged with statement type and report year."""
    t = Tables(spark, sf_dir)
    meta = materialize(sh.chosen_sheets(t.workbook_sheets))
    return sh.cells_with_report_year(meta, t.sheet_cells).select(
        "path", "cik", "accession", "statement", "report_year", "sheet_idx", "row_idx", "col_idx", "text")


def label_periods(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Statement cells as long-form facts: account label, occurrence and fiscal year per amount cell.
    Columns without a year and sheets with a repeated one go to ``rejects_path``."""
    stages = _facts(spark, sf_dir)
    _store_rejects(pr.label_rejects(stages.annotated), rejects_path)
    return stages.labelled.drop("col_idx")


def drop_marker_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts without each statement's leading 'Income Statement [Abstract]' marker row."""
    return _facts(spark, sf_dir).unmarked.drop("col_idx")


def cast_amounts(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Facts with amount text converted to numbers; text that is not a number becomes NULL
    and goes to ``rejects_path``."""
    stages = _facts(spark, sf_dir)
    _store_rejects(pr.cast_rejects(stages.unmarked), rejects_path)
    return stages.facts.drop("col_idx")


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Everything the statement ingest could not use, with the stage and reason."""
    t = Tables(spark, sf_dir)
    return st.ingest_rejects(t.workbook_sheets, t.sheet_cells, t.index_lines)


# -- merged statements ------------------------------------------------------

def merge_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlapping reports merged per company statement: first report wins each year, rows by position."""
    return mg.merge_first(_all_facts(spark, sf_dir))


def merge_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlapping reports merged per company statement: latest report wins each year, rows by label."""
    return mg.merge_last(_all_facts(spark, sf_dir))


def merge_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-year statement per company: first report wins each year, every label of any report kept."""
    return mg.merge_statements(_all_facts(spark, sf_dir))


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged statements completed to a full label-by-year grid, zeros where nothing was reported."""
    return mg.fill_missing(_all_facts(spark, sf_dir))


def formatted_statement(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Every company's multi-year income statement from one form, merged and zero-filled."""
    return st.formatted_statement(_income(spark, sf_dir, form), form)


def annual_statements(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Income, balance-sheet and cash-flow statements of annual reports."""
    stages = st.extract_from_tables(Tables(spark, sf_dir), forms=(form,))
    return st.annual_statements(materialize(stages.facts), form)


def _formatted_once(spark: SparkSession, sf_dir: str, form: str) -> DataFrame:
    return materialize(formatted_statement(spark, sf_dir, form))


def pivot_statement(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """The income statement of one form as an account-by-year matrix, years ascending."""
    return mg.pivot_statement(_formatted_once(spark, sf_dir, form))


# -- growth and forecasts ---------------------------------------------------

def revenue_series(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Each company's revenue per fiscal year, 'Revenue' outranking 'Net sales'."""
    return gr.revenue_series(formatted_statement(spark, sf_dir, form))


def growth_series(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Year-over-year revenue growth per company."""
    return gr.growth_series(revenue_series(spark, sf_dir, form))


def latest_growth(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Each company's most recent revenue growth rate."""
    return gr.latest_growth(growth_series(spark, sf_dir, form))


def insert_growth_row(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """The income statement of one form with a 'Growth rate' line directly under revenue."""
    statement = _formatted_once(spark, sf_dir, form)
    return gr.insert_growth_row(statement, gr.growth_series(gr.revenue_series(statement)))


def statement_with_growth(spark: SparkSession, sf_dir: str, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Restated income statement (latest report wins, no zero fill) with a growth line."""
    return st.statement_with_growth(_income(spark, sf_dir, form), form)


def forecast_periods(spark: SparkSession, sf_dir: str, periods: int = 5, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Each company's historical fiscal years plus the years to project."""
    return fc.forecast_periods(_formatted_once(spark, sf_dir, form), periods)


def forecast_accounts(spark: SparkSession, sf_dir: str, periods: int = 5, form: str = st.ANNUAL_FORM) -> DataFrame:
    """Every income-statement account projected at the latest revenue growth, rounding up each year."""
    statement = _formatted_once(spark, sf_dir, form)
    growth = gr.latest_growth(gr.growth_series(gr.revenue_series(statement)))
    return fc.forecast_accounts(statement.drop("line_no"), growth, periods)


def forecast_statement(spark: SparkSession, sf_dir: str, periods: int = 5,
                       form: str = st.ANNUAL_FORM) -> DataFrame:
    """Every company's annual income statement with history and projected years."""
    return st.forecast_statement(_income(spark, sf_dir, form), periods, form)


# -- comparable figures -------------------------------------------------------

def _facts_with_units(spark: SparkSession, sf_dir: str, statements: tuple[str, ...] | None, *forms: str) -> DataFrame:
    return materialize(an.facts_with_units(st.extract_from_tables(Tables(spark, sf_dir), statements, forms)))


def scaled_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-year annual statements in whole dollars and shares, whatever units the reports use."""
    return an.scaled_statements(_facts_with_units(spark, sf_dir, None, st.ANNUAL_FORM))


def restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every annual figure that a later report or amendment changed."""
    facts = _facts_with_units(spark, sf_dir, None, st.ANNUAL_FORM, f"{st.ANNUAL_FORM}/A")
    return an.restatements(facts, read_filing_index(spark, sf_dir))


def company_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profitability, liquidity and leverage of every company and year, ranked against the market."""
    return an.company_ratios(scaled_statements(spark, sf_dir))


def common_size_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every company's statement lines as shares of revenue or total assets, beside the market's median."""
    return an.common_size_statements(scaled_statements(spark, sf_dir))


def forecast_backtest(spark: SparkSession, sf_dir: str, periods: int = 5, form: str = st.ANNUAL_FORM) -> DataFrame:
    """The statement forecast made from every earlier year, beside what was then reported."""
    statement = _formatted_once(spark, sf_dir, form)
    return an.forecast_backtest(statement, gr.growth_series(gr.revenue_series(statement)), periods)


def quarterly_statements(spark: SparkSession, sf_dir: str, form: str = "10-Q") -> DataFrame:
    """Every company's quarterly figures by period end and length of period."""
    t = Tables(spark, sf_dir)
    return qt.quarterly_statements(t.workbook_sheets, t.sheet_cells, t.index_lines, form)


def trailing_twelve_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every company's income over the last twelve months at each quarter's end."""
    t = Tables(spark, sf_dir)
    return qt.trailing_twelve_months(t.workbook_sheets, t.sheet_cells, t.index_lines)


def price_earnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly price-earnings ratio of every stock, from the annual report known at the time."""
    t = Tables(spark, sf_dir)
    stages = st.extract_from_tables(t, (st.INCOME,), (st.ANNUAL_FORM,))
    return an.price_earnings(t.price_bars, resolve_cik(spark, sf_dir), stages, _read_filing_index(t.index_lines))


def income_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five projected years of net income of every stock, discounted at its CAPM expected return."""
    t = Tables(spark, sf_dir)
    facts = _facts_with_units(spark, sf_dir, (st.INCOME,), st.ANNUAL_FORM)
    return an.income_valuation(rp.capm(t.price_bars, t.registry, t.macro_obs), resolve_cik(spark, sf_dir), facts,
                               st.forecast_statement(facts))


# -- filings ------------------------------------------------------------------

def read_filing_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every quarterly master index line parsed into one row per filing."""
    return _read_filing_index(Tables(spark, sf_dir).index_lines)


def find_filings(spark: SparkSession, sf_dir: str, form: str = fl.ANNUAL_FORM) -> DataFrame:
    """Annual reports (form exactly 10-K) of every registry company."""
    t = Tables(spark, sf_dir)
    return fl.find_filings(_read_filing_index(t.index_lines), t.registry, form)


def find_filings_suffix(spark: SparkSession, sf_dir: str, form: str = fl.ANNUAL_FORM) -> DataFrame:
    """Annual-report lookup with the loose form match that also accepts 'NT 10-K'."""
    t = Tables(spark, sf_dir)
    return fl.find_filings(_read_filing_index(t.index_lines), t.registry, form, match="suffix")


def pending_index_files(spark: SparkSession, sf_dir: str, first_year: int = 2015,
                        last_year: int = 2026) -> DataFrame:
    """Quarterly index files not yet landed, with their download addresses."""
    return fl.pending_index_files(spark, Tables(spark, sf_dir).landed_files, first_year, last_year)


def report_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Workbook download manifest of every registry company's annual reports, marking landed ones."""
    return fl.report_urls(find_filings(spark, sf_dir), Tables(spark, sf_dir).landed_files)


# -- companies --------------------------------------------------------------

def read_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The company registry, one row per entry in file order."""
    return rg.read_companies(Tables(spark, sf_dir).registry)


def write_companies(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite the stored company table with the registry and read it back."""
    path = path or scratch_path(spark, "companies")
    rg.write_companies(read_companies(spark, sf_dir), path)
    return rg.read_companies(rg.read_company_table(spark, path))


def resolve_cik(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each traded stock symbol mapped to its filer id by the registry's first-match rule."""
    t = Tables(spark, sf_dir)
    return co.resolve_cik(co.stock_requests(t.price_bars), t.registry)


def resolve_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each traded stock symbol mapped to the market index it is measured against."""
    t = Tables(spark, sf_dir)
    return co.resolve_benchmark(co.stock_requests(t.price_bars), t.registry)


# -- macro series -----------------------------------------------------------

def read_macro_series(spark: SparkSession, sf_dir: str,
                      series: tuple[str, ...] = mc.DEFAULT_SERIES) -> DataFrame:
    """Latest-vintage monthly values of the chosen series as numbers, by default CPI and the three-month bill."""
    return mc.read_macro_series(Tables(spark, sf_dir).macro_obs, series)


def latest_observation(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The last observation of each macro series on or before a date."""
    return mc.latest_observation(read_macro_series(spark, sf_dir), as_of)


def inflation_rate(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF,
                   base_date: dt.date = mc.DEFAULT_BASE) -> DataFrame:
    """Cumulative CPI inflation from the base month to the latest observation."""
    return mc.inflation_rate(read_macro_series(spark, sf_dir), base_date, as_of)


def risk_free_rate(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF,
                   base_date: dt.date = mc.DEFAULT_BASE) -> DataFrame:
    """The risk-free rate from the latest bill rate, as originally written and as a fraction."""
    return mc.risk_free_rate(read_macro_series(spark, sf_dir), base_date, as_of)


# -- prices and risk --------------------------------------------------------

def read_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One adjusted close per symbol and day, the latest delivery winning."""
    return px.read_prices(Tables(spark, sf_dir).price_bars)


def lookback_window(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF,
                    years: int = 5) -> DataFrame:
    """Clean closes of the last N calendar years up to a date."""
    return px.lookback_window(read_prices(spark, sf_dir), as_of, years)


def resample_prices(spark: SparkSession, sf_dir: str, interval: str = "month") -> DataFrame:
    """One closing price per symbol and interval (day, week or month)."""
    return px.resample_prices(lookback_window(spark, sf_dir), interval)


def log_returns(spark: SparkSession, sf_dir: str, interval: str = "month") -> DataFrame:
    """Log returns between consecutive resampled closes of each symbol."""
    return px.log_returns(resample_prices(spark, sf_dir, interval))


def align_prices(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, years: int = 5,
                 interval: str = "month") -> DataFrame:
    """Each stock and its benchmark index on one calendar, returns taken after alignment."""
    t = Tables(spark, sf_dir)
    return rp.aligned(t.price_bars, t.registry, as_of, years, interval)


def market_return(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, years: int = 5,
                  interval: str = "month") -> DataFrame:
    """Mean log return of each benchmark index over the lookback window, not annualised."""
    return rp.market_returns(Tables(spark, sf_dir).price_bars, as_of, years, interval)


def return_covariance(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, years: int = 5,
                      interval: str = "month") -> DataFrame:
    """Sample covariance of each stock's returns with its benchmark's, over complete pairs."""
    return rk.return_covariance(align_prices(spark, sf_dir, as_of, years, interval))


def market_variance(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, years: int = 5,
                    interval: str = "month") -> DataFrame:
    """Sample variance of the benchmark returns on each stock's aligned calendar."""
    return rk.market_variance(align_prices(spark, sf_dir, as_of, years, interval))


def beta(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, years: int = 5,
         interval: str = "month") -> DataFrame:
    """Each stock's beta: complete-pair covariance over all-return market variance."""
    return rk.beta(align_prices(spark, sf_dir, as_of, years, interval))


def capm(spark: SparkSession, sf_dir: str, path: str | None = None, as_of: dt.date = AS_OF,
         years: int = 5, interval: str = "month") -> DataFrame:
    """CAPM per stock, written to the risk table at ``path`` and read back."""
    t = Tables(spark, sf_dir)
    path = path or scratch_path(spark, "risk")
    rp.capm(t.price_bars, t.registry, t.macro_obs, as_of, years, interval).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def capm_by_interval(spark: SparkSession, sf_dir: str, as_of: dt.date = rp.DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Beta, market return and CAPM of every stock from daily, weekly and monthly closes."""
    t = Tables(spark, sf_dir)
    return rp.capm_by_interval(t.price_bars, t.registry, t.macro_obs, as_of, years)


def adjusted_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjusted closes of every stock, rebuilt from closes, dividends and splits."""
    t = Tables(spark, sf_dir)
    return dv.adjusted_closes(t.price_bars, t.price_events)


def capm_backtest(spark: SparkSession, sf_dir: str, years: int = 5) -> DataFrame:
    """The return CAPM expected of each stock at every month's end, beside that of the next twelve months."""
    t = Tables(spark, sf_dir)
    return cb.capm_backtest(t.price_bars, resolve_benchmark(spark, sf_dir), t.macro_obs, years)


def filing_reactions(spark: SparkSession, sf_dir: str, form: str = fl.ANNUAL_FORM, days: int = 5,
                     window: int = 250) -> DataFrame:
    """How far each stock moved beyond its market when its company filed a report."""
    t = Tables(spark, sf_dir)
    stocks = co.resolve(co.stock_requests(t.price_bars), t.registry)
    return fr.filing_reactions(t.price_bars, stocks, _read_filing_index(t.index_lines), form, days, window)


def optimal_portfolio(spark: SparkSession, sf_dir: str, as_of: dt.date = AS_OF, min_returns: int = 24) -> DataFrame:
    """For each market index, the long-only mix of its stocks with the most excess return per unit of risk."""
    t = Tables(spark, sf_dir)
    return pf.optimal_portfolio(t.price_bars, t.registry, t.macro_obs, as_of, min_returns)


# -- statement store and published tables -----------------------------------

def _statement_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return sh.chosen_sheets(t.workbook_sheets, _read_filing_index(t.index_lines))


def write_statement_csv(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Append every extracted statement sheet to the CSV store and read the store back."""
    path = path or scratch_path(spark, "statement-store")
    ig.store_new_statements(spark, _statement_sheets(spark, sf_dir), Tables(spark, sf_dir).sheet_cells, path)
    return so.read_statement_store(spark, path)


def read_statement_csv(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Every stored statement read back from the CSV store as cells, in row order."""
    return write_statement_csv(spark, sf_dir, path)


def pending_statements(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = STORE_CUTOFF,
                       path: str | None = None) -> DataFrame:
    """Store the statements of workbooks landed before ``cutoff``, then list
    the extracted statements still missing from the store."""
    t = Tables(spark, sf_dir)
    path = path or scratch_path(spark, "statement-store")
    early = t.landed_files.where(F.col("landed_at") < F.lit(cutoff)).select("path")
    sheets = materialize(_statement_sheets(spark, sf_dir))
    ig.store_new_statements(spark, sheets.join(early, "path", "left_semi"), t.sheet_cells, path)
    missing = so.pending_statements(sheets, so.stored_statements(spark, path))
    return missing.select("cik", "accession", "form", "statement")


def write_statement_tables(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Publish numeric statement facts, replacing each company statement wholesale."""
    path = path or scratch_path(spark, "statement-tables")
    so.publish_facts(_facts(spark, sf_dir).facts, path)
    return so.read_published_facts(spark, path)


def ingest_filings(spark: SparkSession, sf_dir: str, form: str = fl.ANNUAL_FORM,
                   path: str | None = None) -> DataFrame:
    """End-to-end ingest from the index and landed workbooks to the statement store."""
    t = Tables(spark, sf_dir)
    path = path or scratch_path(spark, "statement-store")
    result = ig.ingest_filings(spark, t.registry, t.index_lines, t.workbook_sheets, t.sheet_cells,
                               t.landed_files, path, form,
                               manifest_path=f"{path}-manifest", rejects_path=f"{path}-rejects")
    return result.store


# -- keyed current-value tables and streams -----------------------------------

def upsert_prices(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Merge every price delivery into a new price table and read its current rows."""
    path = path or scratch_path(spark, "prices")
    up.upsert_prices(spark, path, Tables(spark, sf_dir).price_bars)
    return up.read_price_table(spark, path)


def upsert_macro_series(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Merge every published vintage into a new table and read its current rows."""
    path = path or scratch_path(spark, "macro")
    up.upsert_macro_series(spark, path, Tables(spark, sf_dir).macro_obs)
    return up.read_macro_table(spark, path)


def _feed(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a table: its folder of part files, or the folder
    around its single file and that file's name."""
    path = f"{sf_dir.rstrip('/')}/{name}.parquet"
    return (path, None) if is_folder(spark, path) else (sf_dir, f"{name}.parquet")


def stream_price_bars(spark: SparkSession, sf_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Apply landed price deliveries as a stream to the current price table and read it."""
    shared_root(spark)
    table = table or scratch_path(spark, "prices")
    checkpoint = checkpoint or scratch_path(spark, "prices-checkpoint")
    source, files = _feed(spark, sf_dir, "price_bars")
    feeds.stream_price_bars(spark, source, table, checkpoint, files=files).awaitTermination()
    return up.read_price_table(spark, table)


def stream_filing_index(spark: SparkSession, sf_dir: str, table: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Apply landed index lines as a stream to the de-duplicated filings table and read it."""
    shared_root(spark)
    table = table or scratch_path(spark, "filings")
    checkpoint = checkpoint or scratch_path(spark, "filings-checkpoint")
    source, files = _feed(spark, sf_dir, "index_lines")
    feeds.stream_filing_index(spark, source, table, checkpoint, files=files).awaitTermination()
    return feeds.read_filings_table(spark, table)
