"""CSV import: values come back as written, odd lines are kept aside, wrong headers are refused."""

import csv
import datetime as dt

import pytest

from churnscope.sources.csv_import import import_customers
from churnscope.sources.stored import read_stored
from churnscope.sources.tables import SNAPSHOT_COLUMNS, SchemaError

TEXTS = [' outer spaces ', 'said "no", twice', "two\nlines", "carriage\r\nreturn", "Côte d\u2019Ivoire", '"', ",", "NULL", "-", "x" * 100_000, "back\\slash", "\t"]


def row(key, **values):
    given = {"signup_date": "2024-02-29", "plan": "Suite", "monthly_price": "105", "apps_used": "3", "tenure_months": "5", "churned": "0", "upsell_flag": "1"}
    return {"customer_id": key} | given | values


def write(path, rows, columns=SNAPSHOT_COLUMNS, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", lineterminator=ending)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_values_come_back_whatever_the_order_of_columns(spark, tmp_path, ending):
    folder = tmp_path / "in"
    folder.mkdir()
    rows = [row(f"k{n}", industry=text, country=text) for n, text in enumerate(TEXTS)]
    rows.append(row("bare", plan="", churn_month="7.0", seats="0003", apps_used="9223372036854775807"))
    write(folder / "1.csv", rows, ending=ending)
    last = [n for n in SNAPSHOT_COLUMNS if n != "country"] + ["region", "country"]
    write(folder / "2.csv", [row("other", country="here", region="ignored"), *rows[2:5]], last, ending)
    loaded = import_customers(spark, str(folder), str(tmp_path / "out"))
    assert loaded.columns == SNAPSHOT_COLUMNS
    got = {r.customer_id: r for r in loaded.collect()}
    assert loaded.count() == len(got) == len(TEXTS) + 2
    assert [got[f"k{n}"].country for n in range(len(TEXTS))] == TEXTS == [got[f"k{n}"].industry for n in range(len(TEXTS))]
    bare = got["bare"]
    assert (bare.plan, bare.churn_month, bare.seats, bare.apps_used, bare.signup_date) == (None, 7, 3, 2**63 - 1, dt.date(2024, 2, 29))
    assert got["other"].country == "here" and got["other"].industry is None
    assert read_stored(spark, str(tmp_path / "out/customer_import_quarantine")).count() == 0


def test_lines_that_do_not_fit_are_kept_with_their_text(spark, tmp_path):
    columns = ",".join(SNAPSHOT_COLUMNS)
    good = "a,2024-01-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0,,0"
    bad = {
        "b,2024-13-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0,,0": ["signup_date"],
        'c,01/02/2024,Free,0,1.5,1,0,many,1-10,"Retail, ""new""",Peru,5,0,,0': ["signup_date", "apps_used", "seats"],
        "d,2024-01-01,Free,99999999999999999999,1,1,0,1,1-10,Retail,Peru,5,0,,0": ["monthly_price"],
        "e,2024-01-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0": ["number of fields"],
        "f,2024-01-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0,,0,more": ["number of fields"],
        "g,2024-01-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0,,0,more,and more": ["number of fields"],
        ",2024-01-01,Free,0,1,1,0,1,1-10,Retail,Peru,5,0,,0": ["customer_id"],
    }
    (tmp_path / "export.csv").write_text("\n".join([columns, good, good, *bad]) + "\n")
    loaded = import_customers(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    assert [r.customer_id for r in loaded.collect()] == ["a"]
    kept = read_stored(spark, str(tmp_path / "out/customer_import_quarantine")).collect()
    assert {r.line: r.faults for r in kept} == bad
    assert all(r.file.endswith("export.csv") for r in kept)


def test_headers_are_checked(spark, tmp_path):
    write(tmp_path / "short.csv", [row("a")], [n for n in SNAPSHOT_COLUMNS if n != "plan"])
    with pytest.raises(SchemaError, match="short.csv has 0 columns named 'plan'"):
        import_customers(spark, str(tmp_path / "short.csv"), str(tmp_path / "out"))
    write(tmp_path / "twice.csv", [row("a")], [*SNAPSHOT_COLUMNS, "seats"])
    with pytest.raises(SchemaError, match="2 columns named 'seats'"):
        import_customers(spark, str(tmp_path / "twice.csv"), str(tmp_path / "out"))
    write(tmp_path / "none.csv", [])
    assert import_customers(spark, str(tmp_path / "none.csv"), str(tmp_path / "out")).count() == 0
