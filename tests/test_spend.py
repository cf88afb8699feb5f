"""Spend-file parsing, checks and publishing on small files built here.

All suppliers, references and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans import spend
from lakeshore.sources.spend_csv import promoted_headers

HEADER = "Department Family,Entity,Date,Expense Type,Expense Area,Supplier,Transaction Number,Reference,Amount,"


def lines_frame(spark, files: dict[str, list[str]], partitions: int = 1):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    return df.repartition(partitions) if partitions > 1 else df


def path(unit: str, year: int, month: int, rev: bool = False) -> str:
    suffix = "-rev2" if rev else ""
    return f"spend/{unit}/{year}/{month:02d}/spend-over-25k-{year}-{month:02d}{suffix}.csv"


def row(date, etype, area, supplier, ref, amount) -> str:
    return f'Dept,U1,{date},{etype},{area},{supplier},9,{ref},"{amount}",'


def test_header_found_whatever_the_title_width(spark):
    files = {
        path("u1", 2021, 1): ["Title only", HEADER, row("January 2021", "IT", "Ops", "Acme", "R1", "£30,000.00")],
        path("u1", 2021, 2): ["Title,,,,,,,,,,,,,,", "", HEADER, row("February 2021", "IT", "Ops", "Acme", "R2", "1")],
        path("u1", 2021, 3): ["", "Title", 'Date,"Expense Type",Supplier, Reference ,Amount (£),'],
    }
    together = promoted_headers(lines_frame(spark, files))
    split = promoted_headers(lines_frame(spark, files, partitions=5))
    got = sorted(tuple(r) for r in together.collect())
    assert got == sorted(tuple(r) for r in split.collect())
    third = [r for r in got if r[0].endswith("2021-03.csv")]
    assert [r[2] for r in third] == ["Date", "Expense Type", "Supplier", "Reference", "Amount (£)", None]
    first = [r for r in got if r[0].endswith("2021-01.csv")]
    assert len(first) == 10 and first[-1][2] is None


def test_kept_columns_exact_names_in_file_order(spark):
    files = {
        path("u1", 2021, 1): ["t", HEADER],
        path("u1", 2021, 2): ["t", "Date,Supplier,Expense Area,Expense Type,Reference,Amount,Supplier Postcode"],
        path("u1", 2021, 3): ["t", "Date,Expense type,Expense Area,Supplier,Reference,Amount (£),"],
        path("u1", 2021, 4): ["t", "Date,Date,Other"],
    }
    lines = lines_frame(spark, files)
    kept = {r["file_name"][-11:-4]: r["kept"] for r in spend.file_kept_columns(lines).collect()}
    assert kept["2021-01"] == ["Date", "Expense_Type", "Expense_Area", "Supplier", "Reference", "Amount"]
    assert kept["2021-02"] == ["Date", "Supplier", "Expense_Area", "Expense_Type", "Reference", "Amount"]
    assert kept["2021-03"] == ["Date", "Expense_Area", "Supplier", "Reference"]
    assert kept["2021-04"] == ["Date", "Date"]


def test_amounts_dates_and_dropped_rows(spark):
    files = {
        path("u1", 2021, 3): [
            "Expenditure over £25,000,,,,,,,,",
            HEADER,
            row("March 2021", "IT", "Ops", "Acme", "R1", "£31,250.40"),
            'Dept,U1,March 2021,IT,Ops,"Comma, Ltd",9,R2,31250.40,',
            row("March 2021", "IT", "Ops", "Acme", "R3", "n/a"),
            row("March 2021", "IT", "Ops", "Acme", "R4", "(1,250.00)"),
            row("Mar-21", "IT", "Ops", "Acme", "R5", "-£5"),
            'Dept,U1,March 2021,,, Padded Supplier ,9,R6,,',
            ",,,,,,,,,",
            "",
            'Total,,,,,,"£1,000,000.00",,',
        ],
        path("u1", 2021, 4): ["t", HEADER, row("Apr-21", "IT", "Ops", "Acme", "R7", "26000")],
        path("u1", 2021, 5): ["t", "Supplier,Reference,Amount", "Acme,R8,1"],
    }
    lines = lines_frame(spark, files)
    recs = {r["Reference"]: r for r in spend.ingest_spend(lines).collect()}
    assert sorted(recs) == ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8"]
    assert recs["R1"]["Amount"] == pytest.approx(31250.4)
    assert recs["R2"]["Supplier"] == "Comma, Ltd" and recs["R2"]["Amount"] == pytest.approx(31250.4)
    assert recs["R3"]["Amount"] is None and recs["R4"]["Amount"] is None
    assert recs["R5"]["Amount"] == -5.0
    assert recs["R6"]["Supplier"] == "Padded Supplier" and recs["R6"]["Expense_Type"] is None
    assert recs["R1"]["Date"] == dt.date(2021, 3, 1)
    assert recs["R5"]["Date"] is None  # a short date in a long-date file
    assert recs["R7"]["Date"] == dt.date(2021, 4, 1)  # the file falls back to the short format
    assert recs["R8"]["Date"] is None
    fallback = {r["file_name"][-11:-4]: r for r in spend.date_fallback_of(lines).collect()}
    assert fallback["2021-03"]["date_format"] == "MMMM yyyy" and fallback["2021-03"]["unparsed"] == 1
    assert fallback["2021-04"]["date_format"] == "MMM-yy" and fallback["2021-04"]["parsed"] == 1
    assert fallback["2021-05"]["date_format"] is None and fallback["2021-05"]["unparsed"] == 1


def test_validation_reports_every_rule(spark):
    files = {
        path("u1", 2021, 1): ["t", HEADER, row("January 2021", "IT", "Ops", "Acme", "R1", "25000.00")],
        path("u1", 2021, 2): ["t", HEADER, row("February 2021", "IT", "Ops", "Acme", "R2", "24999.99")],
        path("u1", 2021, 3): ["t", HEADER, row("March 2021", "IT", "Ops", "Acme", "R3", "n/a")],
        path("u1", 2021, 4): ["t", HEADER],
        path("u1", 2021, 5): ["t", "Date,Supplier,Reference,Amount", "May 2021,Acme,R4,30000"],
    }
    result = spend.validate_files(lines_frame(spark, files)).collect()
    by_file = {}
    for r in result:
        by_file.setdefault(r["file_name"][-11:-4], {})[r["rule"]] = (r["passed"], r["valid"])
    assert all(len(v) == 4 for v in by_file.values())
    assert by_file["2021-01"]["supplier_minimum"] == (True, True)
    assert by_file["2021-02"]["supplier_minimum"] == (False, False)
    assert by_file["2021-03"]["supplier_minimum"] == (True, True)
    assert by_file["2021-04"]["has_rows"] == (False, False)
    assert by_file["2021-04"]["has_date"] == (False, False)
    assert by_file["2021-05"]["schema"] == (False, False)
    assert by_file["2021-05"]["has_rows"] == (True, False)


def _files_for_publishing() -> dict[str, list[str]]:
    return {
        path("u1", 2021, 1): [
            "t", HEADER,
            row("January 2021", "IT", "Ops", "Acme", "R1", "30000"),
            row("January 2021", "Legal", "", "Bolt", "R2", "40000"),
            row("", "IT", "Ops", "Acme", "R9", "50000"),
        ],
        path("u1", 2021, 1, rev=True): [
            "t", HEADER,
            row("January 2021", "IT", "Ops", "Acme", "R1", "31000"),
        ],
        path("u1", 2021, 2): [
            "t", HEADER,
            row("February 2021", "IT", "Ops", "Acme", "R3", "20000"),
        ],
        path("u1", 2021, 3): [
            "t", HEADER,
            row("February 2021", "Rent", "Ops", "Crane", "R4", "26000"),
            row("March 2021", "IT", "Ops", "ACME", "R5", "27000"),
        ],
        path("u2", 2021, 1): [
            "t", HEADER,
            row("January 2021", "IT", "Ops", "Acme", "R1", "90000"),
        ],
        path("u2", 2021, 2): ["t", "Date,Supplier,Reference,Amount", "February 2021,Dune,R6,1"],
    }


def _sequential_model(records, validity):
    """Load files one by one in (year, month, issue) order, as plain Python."""
    attrs = {}
    for name in {r["file_name"] for r in records} | set(validity):
        parts = name.split("/")
        attrs[name] = (parts[1], int(parts[2]), int(parts[3]), 2 if "-rev2" in name else 1)
    curated, fact, dims = {}, {}, set()
    for name in sorted(attrs, key=lambda n: (attrs[n][0], attrs[n][1:], n)):
        if not validity.get(name):
            continue
        unit = attrs[name][0]
        mine = [r for r in records if r["file_name"] == name]
        for part in {(r["Date"].year, r["Date"].month) if r["Date"] else None for r in mine}:
            curated[(unit, part)] = [
                r for r in mine if ((r["Date"].year, r["Date"].month) if r["Date"] else None) == part
            ]
        zone = [r for (u, _), rs in curated.items() if u == unit for r in rs]
        dims |= {(unit, "supplier", r["Supplier"]) for r in zone}
        dims |= {(unit, "expense_type", r["Expense_Type"]) for r in zone}
        for r in zone:
            key = (unit, r["Date"], r["Expense_Type"], r["Expense_Area"], r["Supplier"], r["Reference"])
            fact[key] = r["Amount"]
    return curated, fact, dims


def test_spend_files_read_from_a_folder_in_latin_1(spark, workdir):
    from pathlib import Path

    from lakeshore.sources.spend_csv import read_spend_files

    root = workdir.removeprefix("file:")
    target = Path(root) / "spend" / "u9" / "2021" / "03"
    target.mkdir(parents=True)
    content = "\r\n".join(
        ["Expenditure over £25,000", HEADER, row("March 2021", "IT", "Ops", "Café Noël", "R1", "£26,000.50"), ""]
    )
    (target / "spend-over-25k-2021-03.csv").write_bytes(content.encode("iso-8859-1"))
    (target / "notes.txt").write_text("not a spend file")
    lines = read_spend_files(spark, root)
    assert lines.count() == 4
    recs = spend.spend_records(lines).collect()
    assert [(r["Supplier"], r["Amount"], r["Date"]) for r in recs] == [("Café Noël", 26000.5, dt.date(2021, 3, 1))]
    assert spend.with_file_attributes(lines).select("unit").distinct().collect()[0]["unit"] == "u9"


def _made_up_files() -> dict[str, bytes]:
    """Files as bytes with every kind of line end, one inside quotes, odd white space, and some without records."""
    rows = [row("March 2021", "IT", "Ops", "Café Noël ", "R1", "£26,000.50"), row("March 2021", "IT", " \x01 ", '"Split\nLtd"', "R2", "90000"), row("March 2021", "IT", "Ops", '" \x1fAcme "', "R3", "50000")]
    name = lambda month, unit="u1": f"file:/data/{path(unit, 2021, month)}"
    return {
        name(3): "\r".join(["", " \t", "Title £25,000", "\x00", HEADER, *rows]).encode("latin-1"),
        name(4): "\r\n".join(["Title", HEADER, rows[0].replace("March", "April"), ""]).encode("latin-1"),
        name(5): b"", name(6): b"Title only", name(7): b"\nTitle\n" + HEADER.encode(),
        name(4, "u2"): "\n".join(["Title", HEADER, rows[0]]).encode("utf-8"),
        "file:/data/spend/u1/about.txt": "\n".join(["Title", HEADER, rows[0]]).encode("latin-1"),
    }
