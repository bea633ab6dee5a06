"""Merging a company's overlapping reports into one multi-year statement.

A group is one company statement ``(cik, form, statement)``; its reports are
ordered by ``(report_year, accession)``. A whole year column comes from one
report (the winner), never cell by cell. No task sees more than one company's
statement at a time, and what meets there is one row per label, not raw cells.

Facts that repeat much take little room when stored, so a planner may think them small
enough to be copied to every task. The joins therefore ask for a merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerspark.operators.periods import UNIT_COLUMNS
from ledgerspark.session import tasks_for

GROUP = ["cik", "form", "statement"]


def _report() -> Column:
    return F.struct("report_year", "accession")


def usable_facts(facts: DataFrame) -> DataFrame:
    """Facts that can be merged: those with a known form and report year."""
    return facts.where(F.col("form").isNotNull() & F.col("report_year").isNotNull())


def year_winners(facts: DataFrame, prefer: str = "first") -> DataFrame:
    """Per group and fiscal year, the report that supplies the year: the
    earliest (``prefer='first'``) or latest (``'last'``) report carrying it."""
    pick = F.min if prefer == "first" else F.max
    return facts.groupBy(*GROUP, "fiscal_year").agg(pick(_report()).alias("w")) \
        .select(*GROUP, "fiscal_year", F.col("w.report_year").alias("report_year"),
                F.col("w.accession").alias("accession"))


def first_report_rows(facts: DataFrame) -> DataFrame:
    """The rows (``row_idx, account, occurrence``) of each group's first report."""
    first = facts.groupBy(*GROUP).agg(F.min(_report()).alias("f")) \
        .select(*GROUP, F.col("f.report_year").alias("report_year"), F.col("f.accession").alias("accession"))
    return facts.hint("merge").join(first, [*GROUP, "report_year", "accession"]) \
        .select(*GROUP, "row_idx", "account", "occurrence").distinct()


def merge_by_position(facts: DataFrame, prefer: str = "first") -> DataFrame:
    """Rows of the first report, each year's amount from the winner's cell at
    the same ``row_idx`` (NULL when absent there)."""
    facts = usable_facts(facts)
    rows = first_report_rows(facts)
    winners = year_winners(facts, prefer)
    grid = rows.join(winners, GROUP)
    amounts = facts.select(*GROUP, "report_year", "accession", "row_idx", "fiscal_year", "amount")
    merged = grid.join(amounts.hint("merge"), [*GROUP, "report_year", "accession", "row_idx", "fiscal_year"], "left")
    return merged.select(*GROUP, "row_idx", "account", "occurrence", "fiscal_year", "amount")


def merge_by_label(facts: DataFrame, prefer: str = "last") -> DataFrame:
    """Rows of the first report, each year's amount from the winner's cell with
    the same ``(account, occurrence)`` (NULL when the winner lacks it)."""
    facts = usable_facts(facts)
    rows = first_report_rows(facts)
    winners = year_winners(facts, prefer)
    grid = rows.join(winners, GROUP)
    amounts = facts.select(*GROUP, "report_year", "accession", "account", "occurrence",
                           "fiscal_year", "amount")
    merged = grid.join(amounts.hint("merge"), [*GROUP, "report_year", "accession", "account", "occurrence",
                                 "fiscal_year"], "left")
    return merged.select(*GROUP, "row_idx", "account", "occurrence", "fiscal_year", "amount")


def merge_first(facts: DataFrame) -> DataFrame:
    """First report carrying a year wins; rows align by sheet position."""
    return merge_by_position(facts, "first")


def merge_last(facts: DataFrame) -> DataFrame:
    """Latest report carrying a year wins; rows align by label."""
    return merge_by_label(facts, "last")


def _whole(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cells_of(years: Column, cells: Column, units: list[str]) -> Column:
    """The label's cells in each of ``years``; a year without any gets one cell with a NULL amount."""
    def of_year(year: Column) -> Column:
        found = F.filter(cells, lambda c: c["fiscal_year"] == year)
        none = F.struct(year.alias("fiscal_year"), F.lit(None).cast("double").alias("amount"), *[F.col(u) for u in units])
        return F.when(F.size(found) > 0, found).otherwise(F.array(none))
    return F.flatten(F.transform(years, of_year))


def merged_labels(facts: DataFrame, prefer: str = "first") -> DataFrame:
    """One row per group and label of any report: ``line_no``, numbered from 1 by
    (earliest report holding the label, its row there), ``cells``, the label's
    year, amount and units in the reports that supply each year, and ``years``,
    all years of the group.

    The facts are reduced once to one row per report and label. Reports are laid
    out by themselves, so a company with very many is spread over tasks; only the
    merged labels of one company statement come together for numbering. Facts that repeat
    much are small when shuffled but not when sorted, so their number says how many tasks share them.
    """
    facts = usable_facts(facts)
    units = [c for c in UNIT_COLUMNS if c in facts.columns]
    report = [*GROUP, "report_year", "accession"]
    label = ["account", "occurrence"]
    tasks = tasks_for(facts)
    # Reports have few years. Found by hashing and laid out by year, they spare the winners a sort of all facts.
    years = facts.select(*report, "fiscal_year").distinct().repartition(tasks, *GROUP, "fiscal_year")
    supplied = year_winners(years, prefer).repartition(tasks, *report) \
        .groupBy(*report).agg(F.collect_list("fiscal_year").alias("supplied"))
    # Groupings would sort the rows twice each, since they keep only a few lists in a hash table.
    line = Window.partitionBy(*report, *label, *units).orderBy("row_idx")
    reported = facts.repartition(tasks, *report).select(
        *report, *label, *units, F.row_number().over(line).alias("place"), F.min("row_idx").over(_whole(line)).alias("row_idx"),
        F.collect_list(F.struct("fiscal_year", "amount", *units)).over(_whole(line)).alias("cells")).where("place = 1")
    used = reported.join(supplied, report, "left") \
        .withColumn("used", _cells_of(F.col("supplied"), F.col("cells"), units))
    seen = F.struct("report_year", "accession", "row_idx")
    same_label = Window.partitionBy(*GROUP, *label).orderBy(seen)
    merged = used.repartition(tasks, *GROUP, *label).select(
        *GROUP, *label, F.row_number().over(same_label).alias("place"), seen.alias("seen"),
        F.flatten(F.collect_list("used").over(_whole(same_label))).alias("cells")).where("place = 1")
    group = Window.partitionBy(*GROUP)
    return merged.select(
        *GROUP, *label, "cells", F.row_number().over(group.orderBy("seen", *label)).alias("line_no"),
        F.array_distinct(F.flatten(F.collect_set("cells.fiscal_year").over(group))).alias("years"))


def merge_statements(facts: DataFrame, prefer: str = "first") -> DataFrame:
    """Multi-year statement per group with no label lost: each year from its
    winning report, rows aligned by label, every label of any report numbered
    by ``line_no``. One row per label the winner holds, per year, with the
    label's units there if the facts carry them."""
    units = [c for c in UNIT_COLUMNS if c in facts.columns]
    return merged_labels(facts, prefer).select(*GROUP, "account", "occurrence", "line_no", F.inline("cells")) \
        .select(*GROUP, "account", "occurrence", "fiscal_year", "line_no", "amount", *units)


def fill_missing(facts: DataFrame, prefer: str = "first") -> DataFrame:
    """The merged statements of ``facts`` as full label-by-year grids; amounts
    that are NULL or absent become 0 with ``is_filled`` true.

    A grid holds every label of any report of the group. A label found only in
    reports that supply no year is therefore a line of zeros.
    """
    grid = merged_labels(facts.drop(*UNIT_COLUMNS), prefer)
    return grid.select(*GROUP, "account", "occurrence", "line_no",
                       F.inline(_cells_of(F.col("years"), F.col("cells"), []))) \
        .select(*GROUP, "account", "occurrence", "fiscal_year", "line_no",
                F.coalesce("amount", F.lit(0.0)).alias("amount"), F.col("amount").isNull().alias("is_filled"))


def pivot_statement(statement: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Display form: one row per label, one column per fiscal year ascending.

    Spark computes the distinct years (a small, bounded set) to fix the
    output schema and sorts them; the pivot itself is one aggregation.
    """
    keys = keys or [c for c in ("cik", "form", "statement", "line_no", "account", "occurrence")
                    if c in statement.columns]
    years = [r[0] for r in statement.select("fiscal_year").distinct().orderBy("fiscal_year").collect()]
    return statement.groupBy(*keys).pivot("fiscal_year", years).agg(F.first("amount"))
