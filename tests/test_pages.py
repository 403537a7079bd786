import json
import os
import re

import duckdb
import pytest

from hustings.operators.archive import parse_records
from hustings.plans import page_jobs as J
from hustings.sources import pages as PG
from tests.oracle import assert_same


def _brute_force(tables_dir):
    """Regex statement of the generated markup: one <li> per post element."""
    out = []
    rows = duckdb.sql(f"SELECT page_id, body FROM '{tables_dir}/result_pages.parquet'").fetchall()
    for page_id, body in rows:
        try:
            env = json.loads(body)
        except (TypeError, ValueError):
            continue
        html = env.get("items_html") if isinstance(env, dict) else None
        if not isinstance(html, str) or not html.strip():
            continue
        for li in html.split("<li ")[1:]:
            m = re.search(r'<div class="([^"]*\bjs-stream-tweet\b[^"]*)"', li)
            if not m or "withheld-tweet" in m.group(1):
                continue
            tid = re.search(r'data-tweet-id="([^"]*)"', li).group(1)
            t = re.search(r'data-time="([^"]*)"', li)
            rt = re.search(r'ProfileTweet-action--retweet[^>]*><span class="ProfileTweet-actionCount" '
                           r'data-tweet-stat-count="([^"]*)"', li)
            fv = re.search(r'ProfileTweet-action--favorite[^>]*><span class="ProfileTweet-actionCount" '
                           r'data-tweet-stat-count="([^"]*)"', li)
            num = lambda x: int(x.group(1).replace(",", "")) if x and x.group(1).replace(",", "").isdigit() else None
            out.append((page_id, tid, num(t), num(rt), num(fv)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_matches_markup(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    df = J.extract_posts_from_pages(spark, d)
    assert df.columns == PG.POST_COLUMNS
    got = sorted((r["page_id"], r["id"], int(r["date"].timestamp()) if r["date"] else None, r["retweets"],
                  r["favorites"]) for r in df.collect())
    expected = sorted(_brute_force(d))
    assert got == expected and got


def _page(items):
    return json.dumps({"min_position": "c1", "has_more_items": True, "items_html": items, "new_latent_count": 0})


# Made-up page markup for the test, covering the awkward cases.
POST = ('<li><div class="tweet js-stream-tweet" data-tweet-id="{id}" data-permalink-path="/u{id}/status/{id}">'
        '<a class="js-user-profile-link" data-user-id="77"><span class="username js-action-profile-name">@<b>{user}</b>'
        '</span></a><small class="time"><span class="js-short-timestamp" data-time="1571702340"></span></small>'
        '<p class="js-tweet-text">{text}</p>{geo}'
        '<span class="ProfileTweet-action--retweet"><span class="ProfileTweet-actionCount" '
        'data-tweet-stat-count="{rt}"></span></span>'
        '<a href="/x" data-expanded-url="https://a.example/1">x</a><a href="/y">y</a><br>'
        '<a data-expanded-url="https://b.example/2">z</a></div></li>')


def test_made_up_pages(spark):
    withheld = ('<li><div class="tweet js-stream-tweet withheld-tweet" data-tweet-id="9">'
                '<div class="withheld-tweet">gone</div></div></li>')
    inside = '<div class="withheld-tweet">' + POST.format(id=8, user="z", text="t", geo="", rt=1) + '</div>'
    pages = [
        (1, _page(POST.format(id=1, user="Ana", text="Hi <s>@</s> desk_1 &amp;   <s>#</s> Qu&eacute;bec ##a x@example.com",
                              geo='<span class="Tweet-geo" title="Ottawa, ON"></span>', rt="1,234")
                  + withheld + inside + POST.format(id=2, user="b", text="plain", geo="", rt="n/a"))),
        (2, _page("   ")),
        (3, '{"min_position": "c", "items_html": "<li><div class'),
        (4, None),
        (5, "<html><body>502 Bad Gateway</body></html>"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, body string")
    rows = PG.extract_posts(df).orderBy("id").collect()
    assert [r["id"] for r in rows] == ["1", "2"]
    a, b = rows
    assert a["text"] == "Hi @desk_1 & #Québec ##a x@example.com"
    assert a["mentions"] == "@desk_1 @example"
    assert a["hashtags"] == "#Québec # #a"
    assert a["retweets"] == 1234 and a["favorites"] is None
    assert a["username"] == "Ana" and a["author_id"] == 77
    assert a["geo"] == "Ottawa, ON" and b["geo"] == ""
    assert a["formatted_date"] == "Mon Oct 21 23:59:00 +0000 2019"
    assert a["urls"] == "https://a.example/1,https://b.example/2"
    assert a["permalink"] == "https://social.example/u1/status/1"
    assert b["retweets"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cursor_chain_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(J.page_cursor_chain(spark, d), J.PAGE_CURSOR_CHAIN_SQL, d)


def test_merge_keeps_newest_fetch(spark, sf01):
    merged = J.merge_page_posts_by_id(spark, sf01).collect()
    posts = J.extract_posts_from_pages(spark, sf01).collect()
    assert sum(r["copies"] for r in merged) == len(posts)
    assert len({r["id"] for r in merged}) == len(merged)
    fetched = dict(duckdb.sql(f"SELECT page_id, fetched_at FROM '{sf01}/result_pages.parquet'").fetchall())
    newest = {}
    for p in posts:
        key = (fetched[p["page_id"]], p["page_id"])
        if p["id"] not in newest or key > newest[p["id"]]:
            newest[p["id"]] = key
    for r in merged:
        assert r["page_id"] == newest[r["id"]][1]


def test_page_archive_round_trips(spark, sf01):
    lines = J.export_archive_from_pages(spark, sf01)
    parsed = parse_records(lines.withColumnRenamed("line", "value")).collect()
    posts = [p for p in J.extract_posts_from_pages(spark, sf01).collect() if p["date"] is not None]
    assert len(parsed) == len(posts)
    key = lambda r: (r["username"], r["text"], r["hashtags"], r["id"], r["permalink"])
    assert sorted(map(key, parsed)) == sorted(map(key, posts))
