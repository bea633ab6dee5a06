"""Registry lookups and filing-index parsing on small made-up inputs."""

from ledgerspark.operators import companies as co
from ledgerspark.operators import filings as fl
from ledgerspark.sources.filing_index import read_filing_index

REGISTRY = "entry_pos bigint, reg_key string, cik_str bigint, ticker string, title string, exchange string"


def test_first_entry_in_file_order_wins(spark):
    registry = spark.createDataFrame(
        [(0, "10", 1001, "ACME", "ACME CORP", "^IDX0"),
         (1, "2", 9999, "ACME", "ACME OTHER", "^IDX1"),
         (2, "3", 1002, "BOLT", "BOLT INC", None)], REGISTRY)
    requests = spark.createDataFrame([("acme",), ("BOLT",), ("NONE",)], "request string")
    out = {r["request"]: (r["cik"], r["benchmark"]) for r in co.resolve(requests, registry).collect()}
    assert out == {"acme": (1001, "^IDX0"), "BOLT": (1002, None), "NONE": (None, None)}


def test_index_parsing_and_form_matching(spark):
    text = [
        "Description: Master Index",
        "CIK|Company Name|Form Type|Date Filed|Filename",
        "--------------------------------------------------",
        "1001|ACME CORP|10-K|2021-02-19|edgar/data/1001/0000001001-21-000007.txt",
        "1001|ACME CORP|NT 10-K|2021-02-01|edgar/data/1001/0000001001-21-000003.txt",
        "1001|ACME CORP|10-K/A|2021-03-05|edgar/data/1001/0000001001-21-000011.txt",
        "10011|OTHER INC|10-K|2021-02-20|edgar/data/10011/0000010011-21-000001.txt",
        "1001|ACME CORP|10-K|2021-02-19",
        "",
    ]
    rows = [("master2021QTR1.idx", i + 1, line) for i, line in enumerate(text)]
    # The same filing listed again in the next quarter's file counts once.
    rows.append(("master2021QTR2.idx", 1, text[3] + "  "))
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    filings = read_filing_index(lines)
    assert filings.count() == 4
    first = filings.where("accession = '0000001001-21-000007'").collect()[0]
    assert first["source_file"] == "master2021QTR1.idx"
    registry = spark.createDataFrame([(0, "0", 1001, "ACME", "ACME CORP", "^IDX0")], REGISTRY)
    exact = {r["accession"] for r in fl.find_filings(filings, registry).collect()}
    assert exact == {"0000001001-21-000007"}
    loose = {r["accession"] for r in fl.find_filings(filings, registry, match="suffix").collect()}
    assert loose == {"0000001001-21-000007", "0000001001-21-000003"}
    landed = spark.createDataFrame([], "path string, size_bytes bigint, landed_at timestamp")
    url = fl.report_urls(fl.find_filings(filings, registry), landed).collect()[0]["url"]
    assert url == ("https://www.sec.gov/Archives/edgar/data/1001/000000100121000007/"
                   "Financial_Report.xlsx")


def test_pending_index_quarters(spark):
    landed = spark.createDataFrame([("data/edgar_master_index/master2021QTR1.idx", 10, None)],
                                   "path string, size_bytes bigint, landed_at timestamp")
    out = fl.pending_index_files(spark, landed, 2021, 2021).orderBy("quarter").collect()
    assert [r["quarter"] for r in out] == [2, 3, 4]
    assert out[0]["url"] == "https://www.sec.gov/Archives/edgar/full-index/2021/QTR2/master.idx"


def test_index_files_that_are_not_utf8_are_read_as_latin1(spark, scratch):
    from ledgerspark.sources.filing_index import read_index_text
    # A made-up index file with an accented company name in ISO-8859-1.
    text = ("CIK|Company Name|Form Type|Date Filed|Filename\n"
            "1001|CAFÉ CORP|10-K|2021-02-19|edgar/data/1001/0000001001-21-000007.txt\n")
    with open(f"{scratch}/master2021QTR1.idx", "wb") as fh:
        fh.write(text.encode("latin-1"))
    lines = read_index_text(spark, f"{scratch}/master2021QTR1.idx")
    filings = read_filing_index(lines).collect()
    assert [r["company_name"] for r in filings] == ["CAFÉ CORP"]
    assert lines.where("line_no = 1").collect()[0]["source_file"] == "master2021QTR1.idx"


def test_price_reader_keeps_only_requested_symbols(spark):
    import datetime as dt
    from ledgerspark.operators import prices as px
    t = dt.datetime(2024, 1, 3)
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0, 1.0, 0, t), ("B", dt.date(2024, 1, 2), 2.0, 2.0, 0, t)],
        "symbol string, price_date date, close double, adj_close double, volume bigint, loaded_at timestamp")
    wanted = spark.createDataFrame([("B",), ("B",), ("C",)], "symbol string")
    assert [r["symbol"] for r in px.read_prices(bars, wanted).collect()] == ["B"]


def test_sheet_choice_by_alias_and_by_pattern(spark):
    from ledgerspark.operators import sheets as sh
    from ledgerspark.sources.workbooks import list_sheets
    path = "edgar/data/1001/000000100121000007/Financial_Report.xlsx"
    names = ["Document and Entity Information", "Consolidated Statements of Oper",
             "Consolidated Statements of Inco", "Consolidated Balance Sheets",
             "Consolidated Statements of Cash"]
    ws = spark.createDataFrame([(path, 1001, i, n, "ok") for i, n in enumerate(names)],
                               "path string, cik bigint, sheet_idx int, sheet_name string, status string")
    sheets = list_sheets(ws)
    by_alias = {r["statement"]: r["sheet_idx"] for r in sh.classify_sheets(sheets).collect()}
    assert by_alias == {"income": 1, "balance": 3, "cash": 4}
    by_pattern = {r["statement"]: r["sheet_idx"] for r in sh.match_sheets(sheets).collect()}
    assert by_pattern == {"income": 2, "cash flow": 4}
