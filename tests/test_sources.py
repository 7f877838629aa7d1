"""Raw ``.cdr`` text files and CSV hand-offs."""

import datetime as dt
import os

from cdrlens.sources.cdr import read_cdr_files, split_cdr_lines
from cdrlens.sources.results import read_csv, write_csv

# Made-up record lines for the test.
FILE_A = "2026-07-01 10:00:00;10;0600000001;NA;1.50;;success;155;sid=1\n2026-07-01 10:01:00;10;0600000002;;;;Suivi conso\n"
FILE_B = ";11;;PASS_X;abc;007;No balance;*155#;sid=3\n"


def test_read_cdr_files_keeps_texts_and_file_names(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, text in (("cdr_n000_2026070110.cdr", FILE_A), ("cdr_n001_2026070110.cdr", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = split_cdr_lines(read_cdr_files(spark, f"{folder}/*.cdr")).toPandas()
    assert len(rows) == 3
    assert set(rows.source_file) == {"cdr_n000_2026070110.cdr", "cdr_n001_2026070110.cdr"}
    short = rows[rows.msg == "Suivi conso"].iloc[0]
    assert short.short_code == "" and short.parameters == ""
    b = rows[rows.source_file.str.startswith("cdr_n001")].iloc[0]
    assert (b.timestamp, b.subscriber, b.offer, b.price, b.result_code) == ("", "", "PASS_X", "abc", "007")
    assert rows[rows.parameters == "sid=1"].iloc[0].offer == "NA"


def test_csv_roundtrip_keeps_types_and_nulls(spark, scratch):
    df = spark.createDataFrame(
        [(dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 10, 30), 5, None, 'é, "quoted"'), (dt.date(2026, 7, 2), None, 0, 0.1234, "")],
        "date date, ts timestamp, n long, rate double, t string",
    )
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.date) == sorted(df.collect(), key=lambda r: r.date)
