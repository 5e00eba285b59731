"""Jobs over delivered files: hand-written sheets in mixed formats with the rows they must give."""

import datetime as dt
import os
import tracemalloc
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aqueduct.operators.ledger import PeriodLabelConflict
from aqueduct.plans import deliveries
from aqueduct.sources.deliveries import MissingColumn
from aqueduct.sources import sheets
from aqueduct.sources.sheets import UnsupportedFormat
from aqueduct.sources.workbooks import workbook_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
JAN, FEB, MAR = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def put_workbook(folder, name, sheet_data, shared=(), book=""):
    """A workbook with the given sheet XML; style 1 is the built-in date, style 2 ``mmm-yy``, style 3 a plain number."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}">{book}<sheets><sheet name="a" sheetId="1" r:id="r7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="x"><Relationship Id="r7" Type="{REL}/worksheet" Target="worksheets/first.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="mmm\\-yy"/><numFmt numFmtId="171" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{''.join(f'<si><r><t>{s}</t></r></si>' for s in shared)}</sst>",
        "xl/worksheets/first.xml": f"<worksheet {MAIN}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    with zipfile.ZipFile(path, "w") as z:
        for part, text in parts.items():
            z.writestr(part, text)
    return path


def test_workbook_cells_keep_dates_gaps_and_odd_characters(scratch):
    cells = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" s="1"><v>44927</v></c><c r="D1" s="2"><v>44958.5</v></c><c r="E1" s="3"><v>44927</v></c></row>'
             '<row r="2"/><row r="5"><c r="B5"><v>12.0</v></c><c r="C5"><v>0.1</v></c><c t="inlineStr"><is><t>a_x000D_b</t></is></c><c t="b"><v>1</v></c></row>')
    path = put_workbook(scratch, "a.xlsx", cells, shared=["Name"])
    with open(path, "rb") as f:
        assert list(workbook_rows(f.read())) == [["Name", None, "2023-01-01 00:00:00", "2023-02-01 12:00:00", "44927"], [], [], [],
                                                 [None, "12", "0.1", "a\rb", "1"]]
    path = put_workbook(scratch, "b.xlsx", '<row><c s="1"><v>43465</v></c></row>', book='<workbookPr date1904="1"/>')
    with open(path, "rb") as f:
        assert list(workbook_rows(f.read())) == [["2023-01-01 00:00:00"]]


def test_workbooks_that_come_together_are_opened_one_at_a_time(scratch):
    path = put_workbook(scratch, "a.xlsx", '<row r="1"><c><v>7</v></c></row>')
    with zipfile.ZipFile(path, "a") as z:
        z.writestr("xl/media/picture.png", bytes(1_000_000))  # made up, so that the file is large
    with open(path, "rb") as file:
        batch = pa.record_batch({"path": [f"{k}.xlsx" for k in range(20)], "content": [file.read()] * 20})
    tracemalloc.start()
    try:
        found = [row for rows in sheets._rows_of_files(iter([batch])) for row in rows.to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()
    assert found == [{"file": f"{k}.xlsx", "sheet_row": 0, "cells": ["7"]} for k in range(20)]


def test_bill_sheets_match_cells_with_their_own_headers(spark, scratch):
    source = f"{scratch}/bills"
    put(source, "b.csv", "﻿Subscription Number,Notes,Jan-23,Feb-23\n7,\"x, y\",1.5,abc\nB-1,,9,9\n8.0,,,3\n")
    put(source, "c.CSV/2.csv", "2023-02,Subscription Number\n60,8\n")  # the later part of a sheet, with its columns the other way round
    put(source, "c.CSV/1.csv", "Subscription Number,2023-02\n9,50\n")
    put_workbook(source, "a.xlsx", '<row r="1"><c r="A1" s="1"><v>44986</v></c><c r="B1" t="s"><v>0</v></c></row>'
                 '<row r="2"><c r="A2"><v>4</v></c><c r="B2"><v>7</v></c></row><row r="3"><c r="B3"><v>7</v></c></row>', shared=["Subscription Number"])
    found = deliveries.ingest_bill_sheets(spark, source, "value", f"{scratch}/out")
    assert sorted((r.subscription_id, r.period, r.value, r.source_file) for r in found.collect()) == [
        (7, JAN, 1.5, "b.csv"), (7, FEB, 0.0, "b.csv"), (7, MAR, 4.0, "a.xlsx"), (8, JAN, 0.0, "b.csv"), (8, FEB, 3.0, "b.csv"), (9, FEB, 50.0, "c.CSV")]
    bad = spark.read.parquet(f"{scratch}/out/non_numeric_cells").collect()
    assert sorted((os.path.basename(r.file), r.row, r.header, r.text) for r in bad) == [
        ("b.csv", 0, "Feb-23", "abc"), ("b.csv", 1, "Subscription Number", "B-1")]
    assert [r.header for r in spark.read.parquet(f"{scratch}/out/non_date_headers").collect()] == ["Notes"]
    assert "period=2023-02-01" in os.listdir(f"{scratch}/out/ledger")


@pytest.mark.parametrize("header, error, named", [
    ("Subscription,Jan-23", MissingColumn, ("bad.csv", "Subscription Number")),
    ("Subscription Number,Jan-23,2023-01", PeriodLabelConflict, ("bad.csv", "Jan-23", "2023-01")),
    ("Subscription Number,01/23,01/23", PeriodLabelConflict, ("bad.csv", "01/23"))])
def test_bill_sheets_with_wrong_headers_are_refused(spark, scratch, header, error, named):
    put(f"{scratch}/bills", "good.csv", "Subscription Number,Jan-23\n1,2\n")
    put(f"{scratch}/bills", "bad.csv", f"{header}\n1,2,3\n")
    with pytest.raises(error) as raised:
        deliveries.ingest_bill_sheets(spark, f"{scratch}/bills", "volume", f"{scratch}/out")
    assert all(text in str(raised.value) for text in named) and "good.csv" not in str(raised.value)
    assert not os.path.exists(f"{scratch}/out/ledger")


def test_link_sheets(spark, scratch):
    source = f"{scratch}/links"
    put(source, "1.csv", "Block Number,Remarks,Subscription Number\n5,,10\n6,,10.9\n,,\nTEMP,,11\n")
    put_workbook(source, "2.xlsx", '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row><row r="2"/>'
                 '<row r="3"><c r="A3"><v>11</v></c><c r="B3"><v>8</v></c></row>', shared=["Subscription Number", "Block Number"])
    found = deliveries.ingest_link_sheets(spark, source, f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [(0, 0, 2), (10, 5, 0), (11, 8, 5)]
    bad = spark.read.parquet(f"{scratch}/out/non_numeric_keys").collect()
    assert [(os.path.basename(r.file), r.row, r.header, r.text) for r in bad] == [("1.csv", 3, "Block Number", "TEMP")]
    put(source, "3.csv", "Subscription Number\n1\n")
    with pytest.raises(MissingColumn, match="3.csv: no column 'Block Number'"):
        deliveries.ingest_link_sheets(spark, source, f"{scratch}/again")


def test_survey_files_number_rows_over_all_formats(spark, scratch):
    source = f"{scratch}/survey"
    put(source, "1.csv", "X,Y,Zone,Block Number,DMA,Status\n1.5,2.5,1,3,4, Meter \n,,,,,\n1,1,1,1,1,demolished\n")
    put_workbook(source, "2 b+c.xlsx", '<row r="1"><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row><row r="2"/><row r="3"><c t="s"><v>2</v></c><c><v>7</v></c></row>',
                 shared=["Status", "Zone", "illegal connection"])
    pq.write_table(pa.table({"X": [0.1 + 0.2], "Y": [1e-9], "Zone": [2.0], "Status": ["N/A"]}), f"{source}/3.parquet")
    found = deliveries.ingest_survey_files(spark, source, f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [
        (0, 1.5, 2.5, 1, 3, 4, " Meter ", "Legal"), (1, None, None, None, None, None, None, "No Data"),
        (3, None, None, None, None, None, None, "No Data"), (4, None, None, 7, None, None, "illegal connection", "Illegal"),
        (5, 0.1 + 0.2, 1e-9, 2, None, None, None, "No Data")]
    put(source, "notes.txt", "x")
    with pytest.raises(UnsupportedFormat, match="notes.txt"):
        deliveries.ingest_survey_files(spark, source, f"{scratch}/again")
