import time

import pytest
from tablelens.llm.page_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><a href=/>Home</a></nav><div class="cookie-notice">Cookies!</div>{banner}
<article><h1>A &amp; B</h1><p>One<br>two&nbsp;<b>three<p>Four <!-- no --> five<ul><li>x<li>y</ul><section id="comments">Nice!</section></article><footer>F</footer>"""


def test_main_text():
    assert main_text(PAGE.format(banner="")) == "A & B\nOne two three\nFour five\nx\ny"
    assert main_text(None) == main_text("") == main_text("<script>x") == ""
    assert main_text("a < b <p>c &lt; d</p>e") == "a < b\nc < d\ne"
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_what_a_site_repeats_is_removed(spark):
    page = "<body><div><span>Our shop</span> since 1990</div><div>Text {} of its own</div></body>"
    rows = [(i, f"https://shop.example.com/{i}", page.format(i), "x") for i in range(20)]
    rows += [(50, "https://other.example.com/", page.format(50), None), (51, None, None, None), (52, "", "", ""), (52, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extract_text(pages).collect()}
    assert found[3].text == "Text 3 of its own" and found[3].n_chars == 17
    assert found[50].text == "Our shop since 1990\nText 50 of its own"
    assert found[51].text == found[52].text == ""
    assert extract_text(pages.where("false")).count() == 0


def test_repeated_articles_stay(spark):
    rows = [(i, "https://a.example.com/", PAGE.format(banner="<p>Sale</p>")) for i in range(12)]
    texts = {r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {"A & B\nOne two three\nFour five\nx\ny"}


def texts_of(spark, bodies):
    rows = [(i, "https://news.example.com/", f"<body>{body}</body>") for i, body in enumerate(bodies)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_what_a_site_repeats_inside_its_articles_is_removed(spark):
    story = "<article><p>Story {0} is <b>not</b> about {0}.</p><div class=x7><p>Read us daily!</p></div><p>It ends with {0}.</p></article>"
    assert texts_of(spark, [story.format(i // 2) for i in range(40)]) == [f"Story {i // 2} is not about {i // 2}.\nIt ends with {i // 2}." for i in range(40)]


def test_copies_of_a_page_keep_their_text(spark):
    others = [f"<div><p>Page {i} has a text.</p></div><div>Our shop</div>" for i in range(100)]
    for tag in ("div", "article"):
        copy = f"<{tag}><p>This text is on several pages.</p><p>All of them have it in full.</p><p>{{}}</p></{tag}><div>Our shop</div>"
        whole = "This text is on several pages.\nAll of them have it in full."
        assert texts_of(spark, others + [copy.format("")] * 8)[100:] == [whole] * 8
        assert texts_of(spark, others + [copy.format(i) for i in range(8)])[100:] == [f"{whole}\n{i}" for i in range(8)]  # with a counter


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><p>Text.</p></body>',
    '<article class="post no-comments"><p>Text.</p></article>',
    '<main id="main-content" class="with-ads"><p class="notice-period">Text.</p></main>',
    '<p>Text.</p><script>if (a < b) x = "<!--"; </script>',
    "<script>if (a<b) say('it')</script><p>Text.</p><script>a<b && it's</script>",
    '<div class="comments-list"><p>Mine!</p></div><p>Text.</p><div id="site-footer">2020</div>',
])
def test_names_and_scripts_neither_empty_a_page_nor_leave_markup(page):
    assert main_text(page) == "Text."


@pytest.mark.parametrize("part", ["</i>", "<b>", "<b></i>", "<div>", "<a '>", '<a ">', "<li><b>", "<!--", "<p"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    main_text("<p>Text.</p>" + part * 100_000)
    assert time.process_time() - start < 20
