from __future__ import annotations

import time

import pytest

from carepath.llm.html_text import extract_main_text, main_text

#: Made-up pages.
WORDS = "This sentence is long enough to look like the prose of an article, doesn't it? "
FURNITURE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><h1>No site</h1></header><nav><ul><li><a href="/a">No</a><li><a>menu</a></ul></nav><!-- no --><div class="ad">No advert</div>
<div id="cookie-notice"><p>%s</p></div>""" % (WORDS * 3)


def test_article_without_furniture():
    page = FURNITURE + f"""<article class="post"><h1>A &amp; B&nbsp;&copy;</h1><p><b>Bold {WORDS}<br>next<p>Short.</p>
    <p>a\n <i>b</i>c</p><form><p>No form</p></form><aside>No aside</aside><div class="share-box">No</div>{WORDS}<ul><li>one<li>two</ul>
    <section class="comments"><p>{WORDS * 9}</p></section></article><footer>No footer</footer></body></html>"""
    bold = ("Bold " + WORDS).strip()
    assert main_text(page).split("\n") == ["A & B ©", f"{bold} next", "Short.", "a bc", WORDS.strip(), "one", "two"]


def test_region_without_an_article_element():
    page = FURNITURE + f"<div class=wrap><div><p>Tiny line</p></div><div class=text><h2>Title</h2><p>{WORDS * 4}</p><p>{WORDS * 5}</p><p>End.</p></div></div>"
    assert main_text(page).split("\n") == ["Title", (WORDS * 4).strip(), (WORDS * 5).strip(), "End."]


def test_names_alone_hide_no_article():
    part = f"<p>{WORDS}</p><p>{WORDS * 2}</p>"
    text = [WORDS.strip(), (WORDS * 2).strip()]
    for name in ("layout has-sidebar", "page comments-open", "search"):
        for tag in ("div", "form"):
            for article in ("article", "div"):
                page = FURNITURE + f"<{tag} class='{name}'><{article}><h1>Title</h1>{part}</{article}><div class=sidebar><a>No</a></div></{tag}>"
                assert main_text(page).split("\n")[-3:] == ["Title", *text], (name, tag, article)
    page = f"<article>{part}<h2 id='search-and-rescue'>Search</h2>{part}<section id='related-work'><h2>Related</h2>{part}</section></article>"
    assert main_text(FURNITURE + page).split("\n") == [*text, "Search", *text, "Related", *text]
    page = f"<article>{part}<div class='related-work'><h2>Related</h2>{part}</div><div class=related><a>No</a><a>link</a></div></article>"
    assert main_text(FURNITURE + page).split("\n") == [*text, "Related", *text]


def test_head_without_an_end_tag():
    head = "<html><head><meta charset=utf-8><title>No</title><noscript><img src=x>No</noscript><script>no()</script>\n"
    for start in ("<body>", "<body><div>", "<div>", "<p>", "<b>", "", "</head><body>"):
        assert main_text(f"{head}{start}{WORDS}") == WORDS.strip()


def test_odd_pages(spark):
    odd = [None, "", "plain text", "<p>", "</div></p>x<", "<article></article>", "<b>" * 3000 + "deep", "<p>x" * 20_000, "a<br/>b &#x1F600;"]
    want = ["", "", "plain text", "", "x<", "", "deep", "\n".join("x" * 20_000), "a b 😀"]
    assert [main_text(h) for h in odd] == want
    rows = [(i, "old", h, 1) for i, h in enumerate(odd)]
    pages = spark.createDataFrame([*rows, rows[2]], "page_id long, text string, html string, n_chars int")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, out.collect())) == sorted([(i, t, len(t)) for i, t in enumerate(want)] + [(2, want[2], 10)])
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div class=nav>", '<a x="', "<!-- >", "</p", "&#", "<![x >", "<![cdata[ >", "<![>", "<p", "<a x='>"])
def test_malformed_pages_take_time_in_proportion(part):
    """Made-up pages of half a megabyte that open something again and again."""
    page = "<article><p>" + "Plain words of the article. " * 9 + "</p></article>" + part * (500_000 // len(part))
    start = time.monotonic()
    text = main_text(page)
    assert text.startswith("Plain words") and time.monotonic() - start < 20
