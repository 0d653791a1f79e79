"""Partner drops in a refresh, against own drops, and the types of their columns.  All rows are made up."""

from __future__ import annotations

import random
import re

from campaignlens.config import AD_COLUMN_NAMES, MISSING_TOKENS
from campaignlens.operators import gold as G
from campaignlens.operators.bronze import price, rates_ignoring_case, to_bronze
from campaignlens.operators.partners import partner_discrepancies, with_partner_campaigns
from campaignlens.operators.silver import to_silver
from campaignlens.plans import refresh as RF
from campaignlens.plans import storage as S
from campaignlens.sources import partner_csv as P
from campaignlens.sources.tables import EXPORT_LINES_SCHEMA
from tests.edge_rows import EXPECTED_PLATFORMS, edge_frame, rate_card

FILE = "landing/partner_export_20250101_000000.csv"


def _lines(spark, *lines, file=FILE):
    return spark.createDataFrame([(file, i, line) for i, line in enumerate(lines, 1)], EXPORT_LINES_SCHEMA)


def _partner_row(user, ad, platform="Facebook", age=30, impressions=10, clicks=1, conversion=0):
    return f"{user},{ad},{age},M,usa,{platform},Tech,Image,Mobile,Monday,{impressions},{clicks},{conversion},0.5"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_own_rows_win_over_partner_rows(spark):
    lines = _lines(
        spark, ",".join(AD_COLUMN_NAMES),
        _partner_row("U1", "A1", "Snapchat", conversion=5),  # an older file, but own rows have this pair
        _partner_row("U16", "A1"),  # the own row of this pair is invalid and still decides
        _partner_row("P1", "A1"), _partner_row("P1", "A1", "Twitter"), _partner_row("P2", "A1", "Reddit"), _partner_row("P3", "A1", age=7),
        "too,few,fields",
    )
    root, stamp = S.fresh_store(spark), "20260105_000000"
    reports = RF.run_all_layers(spark, edge_frame(spark), rate_card(spark), root, stamp, None, lines)
    silver = S.read_snapshot(spark, reports["silver"].path)
    table = {r["ad_platform"]: r for r in with_partner_campaigns(reports["gold"].tables["platform_performance"], silver).collect()}
    own = {platform: row[0] for platform, row in EXPECTED_PLATFORMS.items()}
    assert {p: r["total_campaigns"] for p, r in table.items()} == own | {"Facebook": 3, "Reddit": 1}
    assert {p: r["partner_campaigns"] for p, r in table.items() if r["partner_campaigns"]} == {"Facebook": 1, "Reddit": 1}
    assert [tuple(r) for r in silver.where("user_id = 'P1'").select("source", "export_file", "line_no").collect()] == [("partner", FILE, 4)]
    assert reports["silver"].metrics == {"rows_in": 22, "duplicate_rows": 5, "invalid_rows": 7, "rows_removed": 12, "rows_remaining": 10}
    quarantine = S.finished_snapshot(spark, root, "landing_parsed", "partner_quarantine", stamp)
    assert [r["reason"] for r in S.read_snapshot(spark, quarantine).collect()] == ["expected 14 fields, found 3"]


def test_without_partner_rows_nothing_changes(spark):
    raw, rates = edge_frame(spark), rate_card(spark)
    reports = RF.run_all_layers(spark, raw, rates, S.fresh_store(spark), None, None, _lines(spark))
    assert _rows(reports["gold"].tables["platform_performance"]) == _rows(G.platform_performance(to_silver(to_bronze(raw, rates))))


def test_discrepancies(spark):
    parsed = P.parse_partner_lines(_lines(
        spark, ",".join(AD_COLUMN_NAMES),
        _partner_row("U1", "A1", "LinkedIn", clicks=2, conversion=1),  # same figures, other spend
        _partner_row("U3", "A1", impressions=8, clicks="NA"), _partner_row("U3", "A1", impressions=8, clicks=0),
        _partner_row("NA", "A1"), _partner_row("nobody", "A1"),
    )).withColumnRenamed("file_name", "export_file")
    found = partner_discrepancies(to_bronze(edge_frame(spark), rate_card(spark)), price(parsed, rate_card(spark)))
    assert [tuple(r) for r in found.collect()] == [
        ("U3", "A1", "raw/ad_export_20260101_000000.csv", 3, FILE, 3, 8, 8, 0, None, 0, 0, 0.0, None)
    ]


def test_rates_ignoring_case(spark):
    spelled = spark.createDataFrame([(p,) for p in ("Facebook", "facebook", "FACEBOOK", " LinkedIn", "LINKEDIN", "TikTok", "null", None)], "ad_platform string")
    card = spark.createDataFrame([("Facebook", 1.0), ("LinkedIn", 5.0), ("LINKEDin", 6.0)], "ad_platform string, cost_per_click double")
    more = dict(map(tuple, rates_ignoring_case(spelled, card).collect()))
    assert more == {"Facebook": 1.0, "LinkedIn": 5.0, "LINKEDin": 6.0, "facebook": 1.0, "FACEBOOK": 1.0, "LINKEDIN": 6.0}


def test_any_header_lands_with_all_its_values(spark):
    lines = _lines(spark, "user_id,,note,note,clicks,,user_id", "U1,a,b,c,3,,U9", "U2,,,,3\r,x,", "U3,1,2,3,4.0,6,7\r")
    rows = {r["line_no"]: r for r in P.parse_partner_lines(lines, keep_extra=True).collect()}
    assert [(r["user_id"], r["clicks"]) for _, r in sorted(rows.items())] == [("U1", 3), ("U2", None), ("U3", 4)]
    assert [tuple(f) for f in rows[2]["extra_fields"]] == [("", "a"), ("note", "b"), ("note", "c"), ("", ""), ("user_id", "U9")]


def test_inferred_types_equal_a_scan(spark):
    draw = random.Random(8)
    kinds = [["7", "-12", "3.0", "9223372036854775807"], ["9223372036854775808", "4"], ["1.5", ".5", "2.", "-3e5", "+7"], ["1", "x"], [" 1"], ["", "NA"], ["5\v", "1e", "."]]
    columns = [draw.choice(kinds) + draw.choice([[], ["", "null"]]) for _ in range(30)]
    rows = [[draw.choice(values) for values in columns] for _ in range(40)]
    names = ["same" if i % 3 else f"c{i}" for i in range(30)]
    got = P.infer_column_types(_lines(spark, ",".join(names), *map(",".join, rows), "", "too,few")).orderBy("position").collect()

    def kind(values):
        if all(re.fullmatch(r"-?[0-9]+(\.0+)?", v) and abs(int(v.split(".")[0])) < 2**63 for v in values):
            return "bigint"
        return "double" if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values) else "string"

    for i, r in enumerate(got):
        filled = [row[i] for row in rows if row[i] not in MISSING_TOKENS]
        assert tuple(r) == (FILE, i + 1, names[i], len(filled), 40 - len(filled), kind(filled) if filled else None)
    assert len(got) == 30
    empty = P.infer_column_types(_lines(spark, "a,b")).collect()
    assert [(r["filled"], r["inferred_type"]) for r in empty] == [(0, None)] * 2
