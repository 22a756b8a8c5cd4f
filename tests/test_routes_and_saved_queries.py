"""Route decoding and the read-only guard of saved query exports."""

from __future__ import annotations

import pytest

from farebox.plans.exports import run_saved_query, statement_body
from farebox.plans.routes import decode_route
from golden import route


def test_decode_reads_every_point_whole():
    points = decode_route(route("1 Elm St", 'Say "hi"; then 2', "3 Third Ave"))
    assert [p["address"] for p in points] == ["1 Elm St", 'Say "hi"; then 2', "3 Third Ave"]
    assert [p["point"] for p in points] == [0, 1, 2]
    assert points[0]["zip_code"] == "00000"


def test_decode_multibyte_lengths():
    assert decode_route(route("Niño 😀 Way"))[0]["address"] == "Niño 😀 Way"


def test_decode_rejects_malformed():
    good = route("1 First Ave")
    assert decode_route(None) is None
    assert decode_route("a:0:{}") is None
    assert decode_route(good.replace("s:11:", "s:12:")) is None
    assert decode_route(good[:-1]) is None


def test_decode_non_string_member_is_null():
    text = 'a:1:{i:0;a:5:{s:3:"lat";d:1.5;s:3:"lng";s:3:"2.5";s:7:"address";s:1:"x";s:8:"zip_code";i:33900;s:4:"note";N;}}'
    p = decode_route(text)[0]
    assert p["lat"] is None and p["zip_code"] is None and p["address"] == "x"


def test_guard_accepts_reads(spark):
    assert statement_body(spark, "-- note\nSELECT 1;\n") == "SELECT 1"
    assert statement_body(spark, "/* c */ with a as (select 1) select * from a") is not None
    assert statement_body(spark, "SELECT ';' AS semi") == "SELECT ';' AS semi"


def test_guard_refuses_writes_and_batches(spark):
    for text in ["", "  -- only a comment\n", "DELETE FROM posts", "SELEC 1", "SELECT 1; DROP TABLE posts;",
                 "-- SELECT\nDROP TABLE x", "UPDATE postmeta SET meta_value = '2'"]:
        assert statement_body(spark, text) is None, text


@pytest.mark.parametrize("text, rows", [
    (r"SELECT 'it\'s; fine' AS x", 1),
    ("SELECT \"a;b\" AS x, `;` FROM (SELECT 2 AS `;`) -- ; no more", 1),
    ("/* ; */ wItH \U0001f600 AS (SELECT 1) SELECT 'reflect(1)' ;  ", None),
    ("SELECT explode(array(1, 2)) AS n LIMIT 1", 1),
])
def test_reads_run_whatever_their_texts_hold(spark, text, rows):
    status, df = run_saved_query(spark, text)
    assert (status, df and df.count()) == (("ok", rows) if rows else ("failed", None))


@pytest.mark.parametrize("text", [
    "SELECT reflect('java.lang.System', 'setProperty', 'a', 'b')",
    "SELECT (SELECT java_method('java.lang.Math', 'abs', 1)) AS x",
    "WITH x AS (SELECT try_reflect('java.lang.Math', 'abs', 1) AS a) SELECT 1 FROM x",
    "SELECT TRANSFORM(1) USING 'cat'",
    "SELECT * FROM (FROM range(2) MAP id USING 'cat')",
    "WITH x AS (SELECT 1 AS a) INSERT INTO posts SELECT * FROM x",
    "SELECT 1;;",
    "SELECT 'a\\\\'; DROP TABLE posts",
])
def test_statements_that_could_act_are_refused(spark, text):
    assert run_saved_query(spark, text) == ("refused", None)
