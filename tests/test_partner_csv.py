"""Partner CSV lines: header binding by name, quoting, byte-order mark, carriage returns,
blank and malformed lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.sources import partner_csv as P
from campaignlens.sources.partner_csv import read_csv_lines
from campaignlens.sources.tables import EXPORT_LINES_SCHEMA

# Made-up partner export: reordered header with an extra column, quoted commas and quotes.
HEADER = "\ufeffad_id,user_id,age,gender,location,ad_platform,ad_category,ad_type,device_type,day_of_week," \
         "impressions,clicks,conversion,engagement_score,campaign_note\r"
LINES = [
    HEADER,
    'AD1,U1,34.0,M,"Cote d\'Ivoire, Abidjan",Facebook,"Food, Drink",Image,Mobile,Monday,100,5,1,0.25,"say ""hi"""\r',
    "AD2,U2,NA,f,USA,TikTok,Travel,Video,Desktop,Friday,12.5,N/A,0,NaN,\r",
    "",
    "AD3,U3,40,F,UK,Twitter\r",
    "AD4,U4,-3,F,UK,Twitter,Travel,Video,Desktop,Friday,7,7,0,1e-1,note",
]


def _lines(spark):
    rows = [("landing/partner_export_20260101_000000.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def test_parse_binds_by_name_and_types_fields(spark):
    got = {r["line_no"]: r for r in P.parse_partner_lines(_lines(spark)).collect()}
    assert sorted(got) == [2, 3, 6]
    first = got[2]
    assert (first["user_id"], first["ad_id"], first["age"]) == ("U1", "AD1", 34)
    assert first["location"] == "Cote d'Ivoire, Abidjan" and first["ad_category"] == "Food, Drink"
    assert first["engagement_score"] == 0.25
    second = got[3]
    assert second["age"] is None and second["impressions"] is None and second["clicks"] is None
    assert second["engagement_score"] is None and second["conversion"] == 0
    assert got[6]["age"] == -3 and got[6]["engagement_score"] == 0.1


def test_extra_columns_can_be_kept(spark):
    rows = P.parse_partner_lines(_lines(spark), keep_extra=True).collect()
    notes = {r["line_no"]: dict(r["extra_fields"])["campaign_note"] for r in rows}
    assert notes[2] == 'say "hi"' and notes[6] == "note"


def test_malformed_lines_quarantined(spark):
    bad = P.malformed_lines(_lines(spark)).collect()
    assert [(r["line_no"], r["expected_fields"], r["found_fields"]) for r in bad] == [(5, 15, 6)]
    assert bad[0]["line"] == "AD3,U3,40,F,UK,Twitter\r"


def test_schema_drift(spark):
    row = P.csv_schema_drift(_lines(spark)).collect()[0]
    assert row["has_bom"] and row["header_fields"] == 15
    assert row["missing"] == [] and row["extra"] == ["campaign_note"] and row["reordered"]


def test_awkward_fields(spark):
    # Made-up fields: very long, with line separators, text after a quote, a quote never closed.
    from campaignlens.sources.partner_csv import clean_line, split_fields, unquote

    long = "x, " * 40_000
    cases = {
        f'a,"{long}",b': ["a", long, "b"],
        '"one\u0085two\rthree",4': ["one\u0085two\rthree", "4"],
        '"ab"cd,e': ["abcd", "e"],
        '"say ""hi""",': ['say "hi"', ""],
        '"open,e': ['"open', "e"],
        "a\r\r": ["a\r"],
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    found = lines.select("line", F.transform(split_fields(clean_line(F.col("line"))), unquote).alias("fields")).collect()
    assert {r["line"]: r["fields"] for r in found} == cases


def test_header_scan_is_filtered_in_the_file(spark, small_dir):
    from campaignlens.sources.partner_csv import headers
    from campaignlens.sources.tables import read_export_lines

    plan = headers(read_export_lines(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(line_no,1)" in plan


@pytest.mark.parametrize("block_bytes", ["1k", "128m"])
def test_lines_of_files_keep_their_numbers(spark, tmp_path, block_bytes):
    # Made-up lines: blank ones, carriage returns, text beyond ASCII, and a name with odd characters.
    texts = {"a+b c%20.csv": [f"é{i},{'x' * (i % 90)}\r" if i % 7 else "" for i in range(900)], "sub/b.csv": ["only"]}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_csv_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, start=1)}
