"""Main text of pages: hand-made pages, odd markup, and pages of the corpus."""

from __future__ import annotations

import html
import re
import time

import pytest
from pyspark.sql import functions as F

from precinct.llm.extraction import fit, label_by_elements, learn, main_text, page_blocks, page_texts
from precinct.sources.tables import read_table


@pytest.fixture(scope="module")
def model():
    return fit([])


def test_blocks_follow_the_markup():
    page = ("<p>One <b>bold</b>\n  word&amp;more &eacute;<p>Two<br>lines<ul><li>a<li><a href=x>b c</a></ul><script>var t='<p>no</p>';</script>"
            "<td>cell</td></div><style>p{}</style>tail &am")
    assert [b.text for b in page_blocks(page)] == ["One bold word&more é", "Two lines", "a", "b c", "cell", "tail &am"]
    assert page_blocks(page)[3].linked == 3 and page_blocks("") == []


def test_unseen_layout(model):
    story = ["A storm reached the coast", "Rain fell for nine hours, and rivers rose in three valleys before noon.",
             "The road to the harbour stays closed until the water falls, the council said in the evening."]
    page = (f"<body><div class='navbar menu'><a href='/'>Home</a><a href='/news'>News</a></div><div class=content><h1>{story[0]}</h1><p>{story[1]}</p>"
            f"<div class='ad'>Buy boots today.</div><p>{story[2]}</p></div><div class='comments'><div class=comment><p>First! What a storm, I saw it, and so on.</p>"
            "</div></div><div id=footer>&copy; The Gazette</div>")
    assert model.main_text(page) == "\n\n".join(story)


def test_comments_and_adverts_in_the_article_element_are_not_learnt():
    # An invented page.
    story = ["Harbour road reopens", "The water fell overnight, and crews cleared the last of the mud before dawn.", "Buses run again from Monday, the council said."]
    comments = "<section id='comments'><div class='comment'><p>About time, I have walked to work for a week, and in the rain.</p></div></section>"
    page = "<nav><a href='/'>Home</a></nav><main><article><h1>{}</h1><p>{}</p>{}<p>{}</p></article>" + comments + "</main><footer>&copy; The Gazette</footer>"
    clean, advert = (page.format(*story[:2], box, story[2]) for box in ("", "<div class='ad'>Buy boots today.</div>"))
    assert label_by_elements(page_blocks(clean)) == [0, 1, 1, 1, 0, 0]
    assert label_by_elements(page_blocks(advert)) == [0, 1, 1, 0, 1, 0, 0]
    assert label_by_elements(page_blocks("<main><p>Text.</p>" + comments + "</main>")) == [1, 0]
    assert label_by_elements(page_blocks("<article><p>Text.</p><article><p>A reply.</p></article></article>")) is None
    assert label_by_elements(page_blocks("<article><p>Text.</p><div class='sponsored'>Boots.</div></article>")) is None
    assert fit([clean, advert] * 100).main_text(advert) == "\n\n".join(story)


def test_pages_of_the_corpus(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = {}
    for r in read_table(spark, base, "pages").collect():
        inner = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        parts = (re.sub(r"\s+", " ", html.unescape(re.sub(r"<[^>]+>", " ", p))).strip() for p in re.split(r"</?(?:h1|p)>", inner))
        want[r.page_id] = "\n\n".join(p for p in parts if p)
    rows = page_texts(spark, base).collect()
    assert {r.page_id: r.text for r in rows} == want and all(r.n_chars == len(r.text) for r in rows)


def test_odd_pages(spark, model):
    pages = [None, "", "plain words", "<", "<article>" + "<div>" * 3000 + "x", "<article><p>" + "long text, " * 50_000 + "end.</p></article>"]
    table = spark.createDataFrame([(k, p, None) for k, p in enumerate(pages)], "page_id long, html string, text string")
    rows = table.select("page_id", main_text(spark, F.col("html"), model).alias("found")).orderBy("page_id").collect()
    assert rows[0].found == rows[1].found == "" and len(rows[5].found) == 550_004
    assert learn(table.limit(0)).main_text("") == ""


def test_deep_pages_take_time_in_proportion_to_their_length():
    model = fit([])
    article = "<article><h1>Title</h1><p>A first sentence, and a second one. It ends here.</p></article>"
    for piece in ("<div>", '<div class="a{}">', "<p><table>", "<li><b>"):
        started = time.monotonic()
        text = model.main_text("<html><body>" + article + "".join(piece.format(k) + "x" for k in range(100_000)))
        assert "A first sentence, and a second one. It ends here." in text
        assert time.monotonic() - started < 60
