import csv
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from ledgerflow.schema import RAW_COLUMNS
from ledgerflow.settings import NULL_TOKENS
from ledgerflow.sources import landing
from ledgerflow.streaming.jobs import LANDING_SCHEMA

B = dt.date(2024, 8, 6)
HEADER = ",".join(RAW_COLUMNS)


def lines_frame(spark, files: dict[str, list[str]], batch=B):
    rows = [
        (name, batch, i + 1, text)
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_headers_matched_by_name_with_bom_cr_and_extras(spark):
    # Made-up landing files for the test.
    files = {
        "a.csv": [
            "\ufeffdate,merchant,amount,account_id,category,transaction_id,currency,status,fee_amount,memo\r",
            '2024-08-05,"Kell ""Iron"" Co, Ltd",1,234.5,ACC1,NA,T1,usd,completed,0.10,"note, x"\r',
        ],
        "b.csv": [
            HEADER,
            "T2,2024-08-05, acme ,Wire Transfer,96.515,usd,completed,ACC2,N/A",
            "",
            "T3,2024-08-05,acme,Wire Transfer,-0.005,usd,completed,ACC2,NULL",
            "T4,2024-08-05,acme,Wire Transfer,abc,usd,completed,ACC2,1.00",
            "T5,2024-08-05,acme,Wire Transfer,5.00,usd",
            "T6,2024-08-05,acme,Wire Transfer, 7.25 ,usd,completed,ACC2,0.10",
        ],
    }
    classified = {(r.file_name, r.line_no): r for r in landing.classify_lines(lines_frame(spark, files)).collect()}
    # a.csv line 2 has an unquoted comma in the amount, so its field count is wrong.
    assert classified[("a.csv", 2)].reason == "field_count"
    ok = classified[("b.csv", 2)]
    assert ok.reason is None
    assert (ok.merchant, ok.amount, ok.fee_amount) == (" acme ", Decimal("96.52"), None)
    assert classified[("b.csv", 4)].amount == Decimal("-0.01")
    assert classified[("b.csv", 5)].reason == "bad_number"
    assert classified[("b.csv", 6)].reason == "field_count"
    assert classified[("b.csv", 7)].amount == Decimal("7.25")
    assert ("b.csv", 3) not in classified


def test_quoted_fields_and_null_tokens(spark):
    files = {
        "q.csv": [
            HEADER + ",memo",
            'T1,2024-08-05,"Kell ""Iron"" Co",NULL,"1,234.50",usd,completed,ACC1,null,"a, b"',
        ]
    }
    row = landing.landing_csv_ingest(lines_frame(spark, files)).first()
    assert row.merchant == 'Kell "Iron" Co'
    assert row.category is None and row.fee_amount is None
    assert row.amount == Decimal("1234.50")


def test_file_missing_a_raw_column_is_rejected_whole(spark):
    files = {
        "m.csv": [
            "transaction_id,date,merchant,category,AMOUNT,currency,status,account_id,fee_amount",
            "T1,2024-08-05,acme,Wire,5.00,usd,completed,ACC1,0.10",
            "",
            "T2,2024-08-05,acme,Wire,5.00,usd,completed,ACC1,0.10",
        ]
    }
    lines = lines_frame(spark, files)
    assert landing.landing_csv_ingest(lines).count() == 0
    bad = landing.landing_bad_lines(lines).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(2, "missing_columns"), (4, "missing_columns")]
    report = landing.validate_headers(lines).first()
    assert report.missing == ["amount"] and not report.valid
    with pytest.raises(ValueError, match="m.csv: amount"):
        landing.require_valid_headers(landing.validate_headers(lines))


def test_scans_restrict_to_one_file_or_run_date(spark):
    files = {"x.csv": [HEADER, "T1,2024-08-05,a,b,1.00,usd,completed,ACC1,0.10"]}
    other = {"y.csv": [HEADER, "T2,2024-08-05,a,b,1.00,usd,completed,ACC1,0.10"]}
    lines = lines_frame(spark, files).unionByName(lines_frame(spark, other, dt.date(2024, 8, 7)))
    assert [r.transaction_id for r in landing.csv_scan(lines, "y.csv").collect()] == ["T2"]
    assert [r.transaction_id for r in landing.run_date_scan(lines, B).collect()] == ["T1"]
    assert landing.run_date_scan(lines, dt.date(2030, 1, 1)).count() == 0
    assert landing.csv_scan(lines, "absent.csv").count() == 0


def _money(text):
    digits = text.replace(",", "")
    try:
        value = Decimal(digits)
    except InvalidOperation:
        return "bad"
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force(rows):
    """Parse the landed lines with Python's csv module, file by file."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    accepted, rejected = [], []
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r.line_no)
        head = lines[0].line.removesuffix("\r").removeprefix("\ufeff")
        header = next(csv.reader([head]))
        missing = [c for c in RAW_COLUMNS if c not in header]
        for r in lines[1:]:
            text = r.line.removesuffix("\r")
            if text == "":
                continue
            if missing:
                rejected.append((name, r.line_no, "missing_columns"))
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                rejected.append((name, r.line_no, "field_count"))
                continue
            values = {c: fields[header.index(c)] for c in RAW_COLUMNS}
            values = {c: None if v in NULL_TOKENS else v for c, v in values.items()}
            for c in ("amount", "fee_amount"):
                if values[c] is not None:
                    values[c] = _money(values[c])
            if "bad" in (values["amount"], values["fee_amount"]):
                rejected.append((name, r.line_no, "bad_number"))
                continue
            accepted.append(tuple(values[c] for c in RAW_COLUMNS) + (r.batch_date, name, r.line_no))
    return sorted(accepted, key=str), sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_brute_force_parse(spark, data_dir, folder):
    import os

    path = f"{data_dir}/{folder}/landing_lines.parquet"
    if not os.path.exists(path):
        pytest.skip("no landed lines in this folder")
    lines = spark.read.parquet(path)
    want_ok, want_bad = brute_force(lines.collect())
    got_ok = sorted((tuple(r) for r in landing.landing_csv_ingest(lines).collect()), key=str)
    got_bad = sorted((r.file_name, r.line_no, r.reason) for r in landing.landing_bad_lines(lines).collect())
    assert got_bad == want_bad
    assert got_ok == want_ok


def test_ingest_job_writes_raw_rows_and_quarantine_in_one_pass(spark, data_dir, scratch):
    from ledgerflow.plans.jobs import landing_ingest_job, read_ingested

    lines = spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet")
    result = landing_ingest_job(spark, lines, f"{scratch}/ingest")
    raw, quarantine = read_ingested(spark, result)
    assert result.counts["accepted"] == raw.count() == landing.landing_csv_ingest(lines).count()
    assert result.counts["rejected"] == quarantine.count() == landing.landing_bad_lines(lines).count()
    again = landing_ingest_job(spark, lines, f"{scratch}/ingest")
    assert again.counts == result.counts
    assert read_ingested(spark, again)[0].count() == result.counts["accepted"]


def test_a_quote_is_special_only_where_a_field_begins(spark):
    lines = ['a,5" pipe,b,c', '"x, ""y""",z', ',"",', '"open, to the end']
    rows = spark.createDataFrame([(t,) for t in lines], "t string").select(landing.split_fields(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["a", '5" pipe', "b", "c"], ['x, "y"', "z"], ["", "", ""], ["open, to the end"]]


def test_money_is_rounded_once(spark):
    rows = spark.createDataFrame([("1.00499999999999",), ("1.005",), ("-1.005",), ("1" * 17,)], "t string")
    assert [str(r[0]) for r in rows.select(landing.to_money(F.col("t"))).collect()] == ["1.00", "1.01", "-1.01", "None"]
