"""Main text of pages: hand-made pages with known articles, and a brute-force stretch search."""

import time

from hypothesis import given
from hypothesis import strategies as st

from printstock.llm.main_text import best_stretch, extract, extract_main_text

# Made-up pages: an article among menus, adverts, forms, comments and unclosed tags.
TOP = ('<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
       '<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><!-- ad --><div class="ad">Buy this now, really.</div>')
PAGE = TOP + ('<article><h1>A &amp; B</h1><p><b>First  line\n here.<br><p>Second &lt;p&gt; one.</p><aside>See also this.</aside>'
              '<form>Name <input></form><p>Third.</article><div class="user-comments"><p>A very long comment by some reader of '
              'this page that goes on and on.</p></div><footer>&copy; Somebody &middot; again</footer>')
ROWS = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", TOP + "<article><h1>Hi</h1></article>"), (5, "u", "plain words only"),
        (6, "u", "<nav>Only a menu</nav>"), (7, "u", TOP + "<article><p>" + "word " * 50_000 + "</p></article>"), (7, "u", "<")]


def brute(scores):
    sums = [(sum(scores[a:b]), -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    return max([0, *(s for s, _, _ in sums)])


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_stretch(scores):
    a, b = best_stretch([float(s) for s in scores])
    assert sum(scores[a:b]) == brute(scores)


def test_pages(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").selectExpr("*", "1 as text")
    found = [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert found[:6] == ["A & B\nFirst line here.\nSecond <p> one.\nThird.", "", "", "Hi", "plain words only", ""]
    assert sorted(map(len, found[6:]))[1] == 249_999
    assert extract_main_text(pages.limit(0)).count() == 0


def test_without_marked_pages():
    assert extract("<body><div class='menu'>a b c</div><div><p>Some text.</p><p>More.</p></div></body>", {}) == "Some text.\nMore."


def test_names_alone_do_not_take_a_story_away():
    # Made-up pages without an article element, whose names hold words such as sidebar or share.
    story = "<p>" + "Once upon a time. " * 9 + "</p>"
    text = ("Once upon a time. " * 9).strip()
    assert extract(f"<body><div class='layout with-sidebar'>{story}<div class='sidebar'>Read this too.</div></div></body>", {}) == text
    assert extract(f"<body>{story}<p class='share-price-alert'>Up by two.</p><section class='related-work'>Others say so.</section></body>", {}) == (
        text + "\nUp by two.\nOthers say so.")
    assert extract(f"<body>{story}<div class='user-comments'><p>{'I agree. ' * 50}</p></div></body>", {}) == text
    notice = f"<body><div class='notice'>{story}</div></body>"
    assert extract(notice, {}) == "" and extract(notice, {"<div.notice": 2.0}) == text


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert extract("<div>" * 100_000 + "Deep down." + "</p>" * 100_000, {}) == "Deep down."
    assert time.process_time() - start < 20


def test_tables_agree_with_the_marked_article(spark, small_dir):
    """On well-formed pages the text is what stands in the article element."""
    import html
    import re
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        lines = re.sub(r"</?(?:p|h1)>", "\n", re.sub(r"</?b>", "", article.replace("<br>", " "))).split("\n")
        assert texts[row.page_id] == "\n".join(x for x in (" ".join(html.unescape(y).split()) for y in lines) if x)


def test_a_page_gives_the_same_text_in_a_large_table(spark):
    """A small site's own sidebar keeps its weight beside pages with millions of words."""
    site = "<body><article>" + "story " * 40 + "</article><div class='extras'>" + "more " * 60 + "</div></body>"
    large = "<body><article><p>" + "word " * 2_000_000 + "</article></body>"
    for others in ([], [(2, "v", large)]):
        pages = spark.createDataFrame([(1, "u", site), *others], "page_id long, url string, html string")
        assert extract_main_text(pages).where("page_id = 1").first().text == " ".join(["story"] * 40)
