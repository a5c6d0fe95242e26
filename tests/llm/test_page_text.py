"""Main texts of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import random

from rivulet.llm.page_text import Page, extract_text, main_text

PAGES = "page_id long, url string, html string"
RNG = random.Random(11)


def sentence(n: int = 25) -> str:
    return " ".join("".join(RNG.choice("abcdefgh") for _ in range(RNG.randrange(2, 9))) for _ in range(n))


def read(spark, rows) -> dict[int, str]:
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def test_marked_article(spark):
    html = """<!DOCTYPE html><title>T</title><script>var a = "</p><article>no</article>";</script><style>p{}</style>
      <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><form>Search <input></form>
      <div class="cookie-notice">We use cookies</div>
      <main><article class="post with-comments"><header><h1>Caf&eacute; &amp; <i>bar</i></h1></header>
      <p>One&nbsp; two
      three<br>four <span class="ad">Buy!</span><p><b>Five<br><p>Six</b> seven
      <ul><li>a<li>b</ul><aside>Related</aside><table><tr><td>1<td>2</table>
      <section id="comments"><article class="comment">First!</article></section></article></main>
      <div class="sidebar">Side</div><footer>&copy; me</footer>"""
    got = read(spark, [(1, "http://one.example.org/a", html), (2, None, None), (3, "not a url %%", ""), (4, "", "plain text"),
                       (1, "http://one.example.org/a", html), (5, "http://x.example.org", "<div")])
    assert got[1] == "Café & bar\nOne two three four\nFive\nSix seven\na\nb\n1\n2"
    assert got[2] == got[3] == got[5] == "" and got[4] == "plain text"


def site(i: int, article: list[str], remarks: int) -> str:
    """A page of a site whose class names tell nothing."""
    links = "".join(f"<li><a href='/{k}'>{w}</a></li>" for k, w in enumerate(["Start", "Shop", "Jobs"]))
    said = "".join(f"<div class='q{k}'>{sentence(6)}</div>" for k in range(remarks))
    return (f"<html><body><div class='k1'><ul class='k2'>{links}</ul></div><div class='k3'><div class='k4'><h1>{article[0]}</h1>"
            f"<p>Read this site every day.</p>{''.join(f'<p>{p}</p>' for p in article[1:])}</div><div class='k5'>{said}</div></div>"
            f"<div class='k6'>Imprint, terms</div></body></html>")


def test_template_of_unmarked_pages(spark):
    articles = {i: [sentence(5)] + [sentence(40) for _ in range(3 + i % 4)] for i in range(40)}
    rows = [(i, f"https://Site.example.org/{i}", site(i, a, i % 3)) for i, a in articles.items()]
    # A page with less text in its article than in its remarks follows the site's template all the same.
    articles[99] = ["Short", "Just this."]
    rows.append((99, "https://site.example.org/99", site(99, articles[99], 12)))
    got = read(spark, rows)
    for i, article in articles.items():
        assert got[i] == "\n".join(article)


def test_copies_and_common_passages_stay(spark):
    shared = sentence(60)
    copy = site(0, ["Title", shared, sentence(50)], 0).replace("<p>Read this site every day.</p>", "").replace("<body>", "<body><article>")
    rows = [(i, "http://copies.example.org/", copy) for i in range(30)]
    other = {i: f"<nav>Menu</nav><article><p>{sentence(30)}</p>{f'<p>{shared}</p>' if i % 2 else ''}<p>{sentence(9)}</p></article>"
             for i in range(100, 140)}
    got = read(spark, rows + [(i, "http://other.example.org/", h) for i, h in other.items()])
    assert all(shared in got[i] and "Title" in got[i] for i in range(30))
    assert all((shared in got[i]) == bool(i % 2) and got[i].count("\n") == 1 + i % 2 for i in other)


def test_form_around_the_page():
    assert main_text(Page("<form><div>All <b>text</b></div><div class=menu>x</div></form>"), None, None) == "All text"
    assert main_text(Page("<form><input>Name</form><p>Text</p>"), None, None) == "Text"


def test_deep_and_broken_markup():
    assert main_text(Page("<div>" * 3000 + "deep" + "</span></i>" * 100), None, None) == "deep"
    assert main_text(Page("a < b <!-- c --> d </p> e <![CDATA[x]]> &bogus; &#65;"), None, None).startswith("a < b d\ne")


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0
