"""Compared URL form, host, validity and resolution on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentiscope.functions.urls import canonical_url, is_valid_link, resolve, url_host


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    return dict((r.u, r.x) for r in df.select("u", expr(F.col("u")).alias("x")).collect())


def test_canonical(spark):
    got = _one(spark, canonical_url, [
        "HTTPS://WWW.Shop.Example.COM:443/A?B#C",
        "http://a.example.com:80/x",
        "http://a.example.com:8080/x",
        "https://a.example.com:80/x",
        "https://user@A.example.com/x",
        "megamart/item/no-scheme",
        "mailto:X@Example.com",
    ])
    assert got["HTTPS://WWW.Shop.Example.COM:443/A?B#C"] == "https://www.shop.example.com/A?B#C"
    assert got["http://a.example.com:80/x"] == "http://a.example.com/x"
    assert got["http://a.example.com:8080/x"] == "http://a.example.com:8080/x"
    assert got["https://a.example.com:80/x"] == "https://a.example.com:80/x"
    assert got["https://user@A.example.com/x"] == "https://user@a.example.com/x"
    assert got["megamart/item/no-scheme"] == "megamart/item/no-scheme"
    assert got["mailto:X@Example.com"] == "mailto:X@Example.com"


def test_host(spark):
    got = _one(spark, url_host, [
        "https://WWW.A.example.com:443/x", "https://u:p@h.example.com/", "mailto:x@example.com",
        "megamart/item/no-scheme", "/rel", "javascript:void(0)", "http://localhost:8080/",
    ])
    assert got["https://WWW.A.example.com:443/x"] == "WWW.A.example.com"
    assert got["https://u:p@h.example.com/"] == "h.example.com"
    assert got["mailto:x@example.com"] == ""
    assert got["javascript:void(0)"] == ""
    assert got["megamart/item/no-scheme"] is None and got["/rel"] is None
    assert got["http://localhost:8080/"] == "localhost"


def test_valid_links(spark):
    valid = ["http://a.example.com", "HTTPS://A.EXAMPLE.COM:443/x?y#z", "ftp://files.example.org/g.pdf",
             "http://10.0.0.1:8080/", "https://a-b.example.co.uk/?q"]
    invalid = ["/x", "#top", "?page=2", "mailto:x@example.com", "javascript:void(0)", "http://localhost/",
               "http://localhost:8080/x", "https://a.example.com/a b", "http://a.example.com/\n",
               "gopher://a.example.com/", "http://256.1.1.1/", "https://a.example.c0m/", "", "http://example/"]
    got = _one(spark, is_valid_link, valid + invalid)
    assert all(got[v] for v in valid), [v for v in valid if not got[v]]
    assert not any(got[v] for v in invalid), [v for v in invalid if got[v]]


def test_resolve(spark):
    base = "http://a.example.com/b/c/d;p?q"
    cases = {
        "g": "http://a.example.com/b/c/g", "./g": "http://a.example.com/b/c/g",
        "g/": "http://a.example.com/b/c/g/", "/g": "http://a.example.com/g",
        "//g.example.com/x": "http://g.example.com/x", "?y": "http://a.example.com/b/c/d;p?y",
        "#s": "http://a.example.com/b/c/d;p?q#s", "../g": "http://a.example.com/b/g",
        "../../g": "http://a.example.com/g", "/./g/../h": "http://a.example.com/h",
        "mailto:x@example.com": "mailto:x@example.com", "HTTPS://X.example.com/Y": "HTTPS://X.example.com/Y",
    }
    df = spark.createDataFrame([(base, k) for k in cases], "base string, ref string")
    got = {r.ref: r.x for r in df.select("ref", resolve(F.col("base"), F.col("ref")).alias("x")).collect()}
    assert got == cases


def test_resolve_keeps_case_and_empty_parts(spark):
    cases = [
        ("HTTPS://A.example.com/B/c", "d", "HTTPS://A.example.com/B/d"),
        ("http://a.example.com/b?q", "#", "http://a.example.com/b?q#"),
        ("http://a.example.com/b", "c?", "http://a.example.com/c?"),
        ("http://a.example.com/b", "//h.example.com/a/../b", "http://h.example.com/b"),
        ("http://a.example.com/b?q", "//h.example.com", "http://h.example.com"),
        ("http://a.example.com", "g", "http://a.example.com/g"),
        ("http://a.example.com/b/c/", "..", "http://a.example.com/b/"),
        ("http://a.example.com/b/c", "../../../g/.", "http://a.example.com/g/"),
        ("http://a.example.com/b/c", "..", "http://a.example.com/"),
        ("http://a.example.com/b?q#f", "", "http://a.example.com/b?q"),
        ("http://a.example.com/b", "x//y/../z", "http://a.example.com/x//z"),
        ("no-scheme/b", "c", "c"),
        ("http://a.example.com/b", None, None),
    ]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, base string, ref string, want string")
    wrong = df.withColumn("got", resolve(F.col("base"), F.col("ref"))).where("not (got <=> want)").collect()
    assert not wrong, wrong
