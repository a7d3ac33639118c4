from __future__ import annotations

import html
import re

from promokit.llm import main_text

# A page made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header>Site name</header><div class="cookie-notice">We use cookies <button>OK</button></div>
<nav><ul><li><a href="/">Home</a></li></ul></nav>
<article><h1>A &amp; B</h1><p>First <b>bold</b>er   paragraph<br>goes on.<p>Second &lt;one&gt;.
<div class="ad">Buy now</div><form><input>Your name</form><p>Last.</p></article>
<section class="comments"><p>Nice article, I read it all and liked it very much!</p></section>
<aside>More</aside><footer>&copy; 2026</footer></body></html>"""
WEIGHTS = {"": 2.0, "p": -0.01, "/p": -0.01, "h1": -0.01, "/h1": -0.01}


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE, WEIGHTS) == "A & B First bolder paragraph goes on. Second <one>. Last."


def test_layout_elements_do_not_hide_the_article():
    """Pages made up for the test, whose wrappers are named after the sidebar and comments beside the article."""
    text = "The whole article is here and is read to its end."
    beside = '<div class="sidebar">Other news</div>'
    comments = f'<div id="comments"><article class="comment">{"I liked it. " * 20}</article></div>'
    for page in [
        f'<div class="layout with-sidebar"><article><p>{text}</p></article>{beside}</div>{comments}',
        f'<div id="page" class="has-comments"><main><p>{text}</p></main>{beside}{comments}</div>',
        f'<form id="page"><article class="has-comments"><p>{text}</p></article>{comments}</form>',
        f'<article><div class="text share"><p>{text}</p><p class="ad">Buy now</p></div></article>{comments}',
        f'<div class="layout with-sidebar"><div><p>{text}</p></div>{beside}</div>',
    ]:
        assert main_text.main_text(f"<html><body>{page}</body></html>", WEIGHTS) == text


def long_article():
    """An article made up for the test, with few words between long tables and lists, and its text."""
    rows = "".join(f"<tr><td>{i}</td><td><img src=x>cell</td></tr>" for i in range(30))
    items = "".join(f"<li><a href=/{i}>item</a></li>" for i in range(30))
    article = (f"<h1>Title</h1><p>{'before ' * 100}</p><table><tbody>{rows}</tbody></table><figure><img src=y></figure>"
               f"<p>between</p><ul>{items}</ul><section class='related-work'><h2>Related</h2><p>Others found this.</p></section>"
               f"<p>{'after ' * 80}</p>")
    text = re.sub("<[^>]+>", " ", article)
    return article, " ".join(text.split())


def test_articles_stay_whole(spark, data_dir):
    weights = main_text.fit_weights(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))
    article, text = long_article()
    menu = "<div><ul>" + "".join(f"<li><a href=/{i}>Menu entry</a></li>" for i in range(12)) + "</ul></div>"
    for name in ("article", "main"):
        page = f"<html><body>{menu}<{name}>{article}</{name}>{menu}</body></html>"
        assert main_text.main_text(page, weights) == text
    # Without an element that marks it, paragraphs around a table still belong together.
    page = f"<body>{menu}<div><p>{'before ' * 100}</p><table><tr><td>1</td><td>two</td></tr></table><p>{'after ' * 80}</p></div>{menu}</body>"
    assert main_text.main_text(page, weights) == " ".join(["before"] * 100 + ["1", "two"] + ["after"] * 80)


def test_odd_pages():
    for page in [None, "", "<p>", "<!-- only a comment", "<script>never closed", "<nav><a>x</a></nav>"]:
        assert main_text.main_text(page, WEIGHTS) == ""
    assert main_text.main_text("<<<>>>", WEIGHTS) == "<<<>>>"
    assert main_text.main_text("no markup", WEIGHTS) == "no markup"
    assert main_text.main_text("<nav><p>a menu that is never closed", WEIGHTS) == "a menu that is never closed"
    assert main_text.main_text("<p>" + "word " * 200_000, WEIGHTS) == " ".join(["word"] * 200_000)


def test_stored_pages_give_their_marked_article(spark, data_dir):
    found = {r.page_id: r for r in main_text.page_texts(spark, f"{data_dir}/sf0.01").collect()}
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.sub("</?(p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")
        assert found[page.page_id].text == " ".join(html.unescape(blocks).split())
        assert found[page.page_id].n_chars == len(found[page.page_id].text)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages, main_text.fit_weights(pages)).count() == 0
