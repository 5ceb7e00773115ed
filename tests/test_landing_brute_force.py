"""Bronze parsing and strict validation of the stored landing lines, against plain Python."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from quotelake.operators import quality as Q
from quotelake.sources import landing
from quotelake.sources.tables import read_manifest, read_quote_lines

STEP = Decimal("1e-10")


def p_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def p_price(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(STEP, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= 38 else None


def p_volume(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def parse(line):
    f = line.split(",")
    get = lambda i: f[i] if i < len(f) else None
    return (p_date(get(0)), *[p_price(get(i)) for i in range(1, 6)], p_volume(get(6)))


def reason(line):
    f = line.split(",")
    if len(f) != 7:
        return "malformed"
    checks = [p_date] + [p_price] * 5 + [p_volume]
    if any(x != "" and c(x) is None for x, c in zip(f, checks)):
        return "malformed"
    if any(x == "" for x in f):
        return "missing_value"
    d, o, h, lo, c, a, v = parse(line)
    if any(p <= 0 for p in (o, h, lo, c, a)):
        return "non_positive_price"
    if v < 0:
        return "negative_volume"
    if lo > h or not (lo <= o <= h) or not (lo <= c <= h):
        return "ohlc_order"
    return None


def _data_lines(spark, data_dir):
    manifest = {r.file_name: r.ticker for r in read_manifest(spark, data_dir).collect()}
    lines = [r for r in read_quote_lines(spark, data_dir).collect()
             if r.line_no != 1 and r.line != "" and r.file_name in manifest]
    return manifest, sorted(lines, key=lambda r: (r.file_name, r.line_no))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_parse_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    manifest, lines = _data_lines(spark, data_dir)
    expected = sorted(((r.file_name, r.line_no, manifest[r.file_name], *parse(r.line)) for r in lines), key=repr)
    parsed = landing.parse_landing(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir))
    got = sorted((tuple(r) for r in parsed.select("SourceFile", "LineNo", "Ticker", "Date", "Open", "High", "Low",
                                                  "Close", "AdjClose", "Volume").collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    manifest, lines = _data_lines(spark, data_dir)
    seen, expected = set(), {}
    for r in lines:
        why = reason(r.line)
        if why is None:
            key = (manifest[r.file_name], *parse(r.line))
            why = "duplicate" if key in seen else None
            seen.add(key)
        expected[(r.file_name, r.line_no)] = why
    validated = Q.validate_lines(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir))
    got = {(r.SourceFile, r.LineNo): r.Reason for r in validated.collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejection_summary_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    manifest, lines = _data_lines(spark, data_dir)
    seen, counts = set(), {}
    for r in lines:
        why = reason(r.line)
        if why is None:
            key = (manifest[r.file_name], *parse(r.line))
            why = "duplicate" if key in seen else None
            seen.add(key)
        k = (r.file_name, manifest[r.file_name], why or "clean")
        counts[k] = counts.get(k, 0) + 1
    summary = Q.rejection_summary(Q.validate_lines(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir)))
    assert {(r.SourceFile, r.Ticker, r.Reason): r.Lines for r in summary.collect()} == counts
