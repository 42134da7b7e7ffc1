"""Main text of made-up web pages."""

import pytest

from mandi.llm import wrappers
from mandi.llm.wrappers import align, extract, fold

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">A</a></li><li>B</li></ul></nav><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p><b>First  part<br>goes
on.<p>Second &lt;b&gt;</p>%s<div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy; us</footer>"""


def test_main_text(spark):
    rows = [(1, "http://x.org/1", PAGE % ""), (2, "http://x.org/2", PAGE % "<ul><li>one<li>two</ul>"), (3, "http://x.org/3", None),
            (4, None, "<p>No host"), (5, "http://y.org", "<div><div>Only <i>divs</i></div><form>Name</form></div>"), (6, "http://x.org/4", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    text = "Head & line\nFirst part goes on.\nSecond <b>"
    assert got == {1: text, 2: f"{text}\none\ntwo", 3: "", 4: "No host", 5: "Only divs", 6: ""}
    assert extract(pages.limit(0)).collect() == []


def test_pages_of_one_host_may_differ_in_structure(spark):
    bodies = ["<p>one</p>", "<pre>two</pre>", "<blockquote>three</blockquote>", "<ul><li>four</li></ul>", "<ol><li>five</li></ol><p>six</p>"]
    rows = [(i, "http://x.org/", f"<nav>Menu</nav><article><h1>Head</h1>{body}</article>") for i, body in enumerate(bodies)]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Head\none", "Head\ntwo", "Head\nthree", "Head\nfour", "Head\nfive\nsix"]


def test_wrapper_has_repeated_and_optional_groups():
    page = lambda n, *more: fold(["ul", *["li", "#", "/li"] * n, "/ul", *more])
    item = ("+", "li", "#", "/li")
    assert page(3) == ["ul", item, "/ul"]
    assert align(page(3), page(1, "p", "#")) == ["ul", item, "/ul", ("?", "p"), ("?", "#")]


def test_names_that_only_look_like_asides(spark):
    pages = {
        '<body class="has-sidebar"><p>One</p><div id="site-footer">Us</div>': "One",
        '<body><article class="post no-comments"><p>Two</p><div class="comment-list">Nice</div></article>': "Two",
        '<article><p class="share-price">Three</p><p class="ad">Buy</p><p>more</p></article>': "Three\nmore",
        "<nav>Menu</nav><div><p>No article here</p></div>": "No article here",
        '<article><p>Five <svg class="i"/>stays</p><svg><text>not</text></svg><p>end</p></article>': "Five stays\nend",
    }
    for hosts in (1, 5):
        rows = [(i, f"http://h{i % hosts}.org/{i}", page) for i, page in enumerate(pages)]
        found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
        assert [r.text for r in found] == list(pages.values())


def test_long_groups_fold():
    row = ["tr", *[x for i in range(20) for x in ("td", f"#table/{i}", "/td")], "/tr"]
    assert fold(["table", *row * 3, "/table"]) == ["table", ("+", *row), "/table"]


@pytest.mark.parametrize("text", ["text", "note"])
def test_hosts_with_more_structures_than_a_task_aligns(spark, monkeypatch, text):
    monkeypatch.setattr(wrappers, "GATHERED", 4)
    bodies = ["".join(f"<{tag}>{tag}{i}</{tag}>" for j, tag in enumerate(("p", "pre", "h2", "h3", "section")) if i >> j & 1) for i in range(1, 32)]
    rows = [(i, f"http://h{i % 2}.org", f"<nav>Menu</nav><article>{body}</article>", "old") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, f"page_id long, url string, html string, {text} string")
    found = {r.page_id: r.text for r in extract(pages).collect()}
    tags = lambda i: [f"{tag}{i}" for j, tag in enumerate(("p", "pre", "h2", "h3", "section")) if i >> j & 1]
    assert found == {i - 1: "\n".join(tags(i)) for i in range(1, 32)}
