"""Spend lines with padded fields, junk lines and empty reissues."""

from __future__ import annotations

from lakeshore.plans.spend import spend_records, supplier_monthly_totals_of, supplier_spend_top_of

HEADER = "Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Reference,Amount,"


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(f"spend/unit1/2021/03/{name}.csv", n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_padding_inside_quotes_is_trimmed_and_junk_lines_do_not_widen(spark):
    record = 'Dept,Unit,"  March 2021 ",Fees,Area,"  Hale, Orme & Co ",1,R1,"  £30,000.50 ",'
    lines = lines_of(spark, {"spend-over-25k-2021-03": ["Title", HEADER.replace("Supplier", '" Supplier "'), record, "," * 2000]})
    (row,) = spend_records(lines).collect()
    assert (row["Supplier"], float(row["Amount"]), str(row["Date"])) == ("Hale, Orme & Co", 30000.5, "2021-03-01")


def test_an_empty_reissue_replaces_the_first_issue(spark):
    record = "Dept,Unit,March 2021,Fees,Area,Hale,1,R1,30000,"
    lines = lines_of(spark, {"spend-over-25k-2021-03": ["Title", HEADER, record], "spend-over-25k-2021-03-rev2": ["Title", HEADER]})
    records = spend_records(lines)
    assert supplier_monthly_totals_of(records, lines).count() == 0
    assert supplier_spend_top_of(records, lines).count() == 0
    first = lines.where("file_name not like '%rev2%'")
    assert [(r["Supplier"], r["total"], r["records"]) for r in supplier_monthly_totals_of(records, first).collect()] == [("Hale", 30000.0, 1)]
