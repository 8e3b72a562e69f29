"""Operators on web pages; all pages and URLs are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tillroll.llm.html_text import extract_pages, main_text
from tillroll.llm.url_rules import judge_urls, label_urls, mine_rules

LONG = "This paragraph says a good deal about rivers, stones and the lamps that people carry at night."
LONG_LIST = [f"{k}. {LONG}" for k in range(30)]
AROUND = {
    "ul": "<ul>" + "".join(f"<li>{x}" for x in LONG_LIST) + "</ul>",
    "table": "<table>" + "".join(f"<tr><td>{x}" for x in LONG_LIST) + "</table>",
    "blockquote": "<blockquote>" + "".join(f"<p>{x}" for x in LONG_LIST) + "</blockquote>",
    "section": "<section>" + "".join(f"<p>{x}" for x in LONG_LIST) + "</section>",
    "div": "<div>" + "".join(f"<p>{x}" for x in LONG_LIST) + "</div>",
}
LINKS = "<div><a href=/1>Home</a> <a href=/2>News</a></div><ul><li><a href=/3>Weather today</a><li><a href=/4>Contact</a></ul>"
PAGES = {
    "article": (
        f"<html><head><title>T</title><script>var x='</p>';</script></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
        f"<article><header><h1>Rivers &amp; stones</h1></header><p>{LONG}<p>Yes.\n  No.<br>Perhaps.</p><aside>Buy this</aside>"
        f"<div class='ad-box'>{LONG} Buy now!</div><p>{LONG}</article><section id=comments><p>{LONG} I agree.</p></section>"
        "<footer>&copy; me</footer></body></html>",
        f"Rivers & stones\n{LONG}\nYes. No. Perhaps.\n{LONG}",
    ),
    "plain blocks": (
        f"<div class=top-menu><a>A</a><a>B</a></div><div id=content><h2>Lamps</h2><div>{LONG}</div><ul><li>One<li>Two</ul><div>{LONG}</div></div>"
        f"<div class='sidebar'>{LONG}</div><form>{LONG}<input></form>",
        f"Lamps\n{LONG}\nOne\nTwo\n{LONG}",
    ),
    "no markup": ("just\n words", "just words"),
    "only a menu": ("<nav>Home</nav>", ""),
    "open end": (f"<article><p>{LONG}<b>bold", f"{LONG}bold"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


@pytest.mark.parametrize("name", AROUND)
@pytest.mark.parametrize("page", ["<div id=content>{}</div>", "{}", "<div>" + LINKS + "<div id=content>{}</div></div>" + LINKS])
def test_text_around_a_long_part(name, page):
    """The heading, what leads to the long part and what follows it are text; menus without a telling name aren't."""
    sources = "<ul><li><a href=/a>A river guide</a><li><a href=/b>Lamps</a></ul>"
    inner = f"<h1>Rivers</h1><p>By <a href=/j>J. Stone</a></p><p>A short intro.</p>{AROUND[name]}{sources}<p>That is all there is to say.</p>"
    want = ["Rivers", "By J. Stone", "A short intro.", *LONG_LIST, "A river guide", "Lamps", "That is all there is to say."]
    assert main_text(f"<html><body>{page.format(inner)}</body></html>") == "\n".join(want)


def test_heading_beside_a_menu():
    html = f"<body><div>{LINKS}<h1>Rivers</h1>{AROUND['div']}</div></body>"
    assert main_text(html) == "\n".join(["Rivers", *LONG_LIST])


def test_very_long_page():
    text = main_text("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>")
    assert text.count("\n") == 4999


def test_extract_pages(spark):
    rows = [(k, name, html, "x") for k, (name, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_pages(pages).collect()
    assert {r["url"]: r["text"] for r in found} == {name: text for name, (_, text) in PAGES.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert extract_pages(pages.limit(0)).count() == 0


def test_ids_made_from_headings_stay():
    parts = ['<h2 id="related-work">Related work</h2>', '<h2 id="search">Search</h2>', '<p id="share-of-votes">Share of votes</p>']
    parts += ['<section id="notice-period"><p>Notice period</p></section>', '<div class="ad-box">Buy now</div>', '<div id="x" class="share">Share</div>']
    for tag in ("article", "div"):
        page = f"<body><div id=search>Find</div><{tag}><h1>Title</h1><p>{'text ' * 40}</p>{''.join(parts)}</{tag}></body>"
        assert main_text(page).split("\n")[2:] == ["Related work", "Search", "Share of votes", "Notice period"]


def test_text_ratio_finds_the_text_without_an_article_tag():
    """Short paragraphs stay with the long ones around them, lists of links around the text go."""
    links = "".join(f"<li><a href=/{k}>Some other page {k}</a></li>" for k in range(30))
    text = [("long words in a row " * 8).strip(), "Yes.", ("and more of them " * 8).strip()]
    page = f"<body><div><ul>{links}</ul></div><div><div>{''.join(f'<p>{x}</p>' for x in text)}</div></div><div><ul>{links}</ul></div></body>"
    assert main_text(page).split("\n") == text


def test_unclosed_tags_take_time_in_proportion():
    start = time.perf_counter()
    assert main_text("<div>a " * 150_000).count("a") == 150_000
    assert time.perf_counter() - start < 60


LISTED = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_url_verdicts(spark):
    urls = {
        "http://a.EXAMPLE.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://planet/fr/": ("planet", "/fr/", None, "allow"),
        "http://b.org/fr/#t": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://www.casino-win.com/1": ("www.casino-win.com", "/1", None, "block"),
        "http://win.com": ("win.com", "", None, "block"),
        "http://good.com?q=://x/": ("good.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    known = [f"http://casino-win.com/{k}" for k in range(9)] + [f"http://good{k}.com/a" for k in range(90)] + [None]
    labelled = label_urls(spark.createDataFrame([(u,) for u in known], "url string"))
    rules = mine_rules(labelled)
    assert {tuple(r["tokens"]) for r in rules.collect()} == {("host:casino",), ("host:win",)}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)] + [(0, next(iter(urls)), "x")], "page_id long, url string, host string")
    found = judge_urls(pages, rules, LISTED).collect()
    assert len(found) == len(urls) + 1
    want = list(urls.values())
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == want[r["page_id"]]
    assert judge_urls(pages.limit(0), rules, LISTED).count() == 0
    assert judge_urls(pages, mine_rules(labelled.limit(0)), {}).where("verdict = 'block'").count() == 0


def test_few_blocked_pages_among_many(spark):
    """The pages needed for a rule don't grow with the table."""
    few = [(f"http://casino-win.com/{k}", True) for k in range(4)] + [(f"http://blue.org/lamp/{k}", True) for k in range(4)]
    many = [(f"http://{host}/{k}", False) for k in range(3000) for host in ("blue.org/stone", "green.org/lamp", "good.com")]
    rules = mine_rules(spark.createDataFrame(few + many, "url string, blocked boolean"))
    assert {frozenset(r["tokens"]) for r in rules.collect()} == {
        frozenset(x) for x in (["host:casino"], ["host:win"], ["host:blue", "path:lamp"])
    }
    pages = spark.createDataFrame([(0, few[0][0]), (1, few[4][0]), (2, many[0][0]), (3, "http://my.poker.com/")], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules, {}, ["poker"]).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "block"}


def test_listed_rules_label_the_urls_to_learn_from(spark):
    """Decisions for part of a site teach a combination, which then holds for its mirrors."""
    urls = [f"http://{host}/{lang}/{k}" for host in ("shop.com", "shop.org", "blue.com") for lang in ("de", "en") for k in range(20)]
    urls += ["http://shop.info/de/1", "http://shop.info/en/1"]
    listed = {"shop.com/de/": "block", "shop.org/de/": "block", "shop.org/en/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = label_urls(pages, listed=listed)
    assert {r["url"] for r in labelled.where("blocked").collect()} == {u for u in urls if "shop.com/de/" in u or "shop.org/de/" in u}
    rules = mine_rules(labelled)
    assert {frozenset(r["tokens"]) for r in rules.collect()} >= {frozenset(["host:shop", "path:de"])}
    found = judge_urls(pages, rules, listed).where("verdict = 'block'").collect()
    assert {urls[r["page_id"]] for r in found} == {u for u in urls if "shop." in u and "/de/" in u}


def test_long_urls_under_a_common_rule(spark):
    """Thirty common words in copies of a URL have a billion combinations; the common rule spares listing them."""
    long = "-".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(30))
    blocked = [(f"http://shop.com/de/{k}", True) for k in range(60)] + [(f"http://shop.com/de/{long}/{k}", True) for k in range(4)]
    free = [(f"http://{host}/{k}", False) for host in ("shop.com/en", "blue.com/de", f"blue.com/{long}") for k in range(60)]
    rules = mine_rules(spark.createDataFrame(blocked + free, "url string, blocked boolean"))
    assert {frozenset(r["tokens"]) for r in rules.collect()} == {frozenset(["host:shop", "path:de"])}
