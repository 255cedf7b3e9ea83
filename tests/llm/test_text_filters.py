"""Repeated lines, URL rules and source mixing on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasweave.llm.line_repeats import kept_text, repeated_lines
from atlasweave.llm.source_mixture import apportion, mix_sources, source_targets
from atlasweave.llm.url_rules import Rule, judge_urls
from tests.llm.samples import by_id, frame

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def test_repeated_lines_stay_in_the_first_document_only(spark):
    everywhere = "this line stands in every document"
    rows = [(1, None), (2, ""), (3, "short\nshort"), (4, "short")]
    rows += [(k, f"{everywhere}\nown line number {k}\n  {everywhere.upper()}\t\nÉcole des langues") for k in range(10, 90)]
    rows += [(90, "école des langues\n" + "\n".join(f"row {k % 150} of a very long text" for k in range(300))), (91, "row 149 of a very long text")]
    docs = frame(spark, rows)
    found = docs.join(repeated_lines(docs), "doc_id", "left")
    got = by_id(found.select("doc_id", F.coalesce("n_dropped", F.lit(0)), kept_text(F.col("text"), F.col("bitmap"))))

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(ASCII_LOWER)

    first: dict[str, int] = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            first[key(line)] = min(i, first.get(key(line), i))
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        assert got[i] == (len(lines) - len(kept), "\n".join(kept)), i
    assert repeated_lines(frame(spark, [])).count() == 0


def test_block_reaches_aliases_and_allow_comes_first(spark):
    canonical = '<html><LINK href="http://bad.org/x" rel="canonical"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=/moved?a=1&amp;b=2">'
    pages = [
        (1, "http://bad.org/x#top", None),
        (2, "https://Mirror.net/copy?id=3", canonical),
        (3, "http://good.com/copy", canonical),
        (4, "http://mirror.net/copy", None),
        (5, None, canonical),
        (6, "no address", ""),
        (7, "http://away.net/old", refresh),
        (8, "http://away.net/moved?a=1&b=2", '<link rel=canonical href=//mirror.net/copy?id=3>'),
        (9, "http://notbad.org/x", None),
        (10, "http://sub.bad.org/yes/1", None),
    ]
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/yes/"), Rule("allow", "good.com", "/")]
    got = by_id(judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules))
    assert {i: r[3] for i, r in got.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "block", 9: "allow", 10: "allow"}
    assert got[2][:3] == ("mirror.net", "/copy", None)
    assert got[5] == ("", "", None, "allow")
    assert got[10] == ("sub.bad.org", "/yes/1", "bad.org/yes/", "allow")


def test_relative_and_quoted_links_lead_to_aliases(spark):
    def refresh(target):
        return f'<meta http-equiv="refresh" content="0; url=\'{target}\'">'

    pages = [
        (1, "http://a.net/de/x.html", refresh("../es/y.html")),
        (2, "http://a.net/de/x.html?v=2", '<link rel="canonical" href="./../es/./z.html#part">'),
        (3, "http://b.net/de/x", '<base href="//a.net/es/"><link rel="canonical" href="w">'),
        (4, "http://b.net", refresh("es/")),
        (5, "http://b.net/q", refresh("mailto:someone")),
        (6, "http://b.net/r", refresh("#top")),
        (7, "http://b.net/s?go=1", refresh("?to=http://a.net/es/")),
        (7, "http://b.net/s?go=1", refresh("?to=http://a.net/es/")),
        (8, "http://b.net/a/b", refresh("../../../es/v")),
    ]
    schema = "page_id long, url string, html string, address string, own string"
    rules = [Rule("block", "net", "/es/")]
    got = judge_urls(spark.createDataFrame([(*p, "x", "y") for p in pages], schema), rules).collect()
    assert sorted(r["page_id"] for r in got if r["verdict"] == "block") == [1, 2, 3, 4, 8]
    assert len(got) == len(pages)
    assert judge_urls(spark.createDataFrame([], schema), rules).count() == 0


@pytest.mark.parametrize("votes,seats", [([53, 24, 23], 7), ([1, 1, 1], 2), ([0, 5], 3), ([0, 0], 3), ([1000, 1, 1, 1], 10)])
def test_apportion_takes_the_highest_quotients(votes, seats):
    given = np.zeros(len(votes), int)
    for _ in range(seats if sum(votes) else 0):
        given[int(np.argmax(np.array(votes) / (2 * given + 1)))] += 1
    assert apportion(np.array(votes), seats).tolist() == given.tolist()


def test_targets_stop_at_the_cap_and_share_the_excess():
    assert source_targets({"b": 100, "a": 10, None: 50}, [5, 2, 1], 3) == pytest.approx({"a": 30, "b": 130 * 2 / 3, None: 130 / 3})


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (k % 50), "en", ["hot", "b", None, "d"][k % 7 % 4]) for k in range(2000)] + [(5000, None, "en", "none"), (5000, None, "en", "none")]
    mixed = mix_sources(frame(spark, rows), block_words=16, shard_words=2000)
    got = mixed.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(frame(spark, rows[::-1]), block_words=16, shard_words=2000).collect()))
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    source = {r[0]: r[3] for r in rows}
    for s in ("hot", "b", None, "d", "none"):
        own = [r for r in got if source[r["doc_id"]] == s]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=64)
    assert mix_sources(frame(spark, [])).count() == 0
