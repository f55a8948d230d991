"""Labelled page layouts that the article extractor learns from.

Each layout is an invented page of a common kind. ``{short}``, ``{line}`` and ``{long}`` stand for a
few words, a sentence and a paragraph, ``{body}`` and ``{side}`` for common class names of an
article's box and of any other box; text after ``MAIN_MARK`` belongs to the article.
"""

from __future__ import annotations

import random

MAIN_MARK = "\ue000"

BODY_NAMES = "content entry post story text body page main article".split() + [""]
SIDE_NAMES = "sidebar widget menu navbar related promo banner links tags share social login search popular teaser".split() + [""]

MENU = "<ul>" + '<li><a href="/">{short}</a></li>' * 5 + "</ul>"

LAYOUTS = [
    # A news site: banner, notice, article, related links and comments.
    '<div class="cookie-notice"><p>{line}</p><button>{short}</button></div><header class="site-header"><p>{short}</p><nav>' + MENU
    + '</nav></header><main><article><h1>*{short}</h1><p>*{long}</p><p>*{line}</p><h2>*{short}</h2><p>*{long}</p><ul><li>*{line}</li><li>*{short}</li></ul>'
    '<p>*{long}</p></article><section class="related"><h3>{short}</h3>' + MENU + '</section><section id="comments"><h3>{short}</h3><div class="comment">'
    '<p>{long}</p></div><div class="comment"><p>{line}</p></div></section></main><footer><p>&copy; {short}</p></footer>',
    # A blog without semantic elements.
    '<div id="header"><h2>{short}</h2></div><div id="menu">' + MENU + '</div><div id="content"><div class="post"><h1>*{short}</h1><p>*{long}</p>'
    '<p>*{long}</p><blockquote>*{line}</blockquote><p>*{line}</p></div><div class="comments"><h4>{short}</h4><p>{long}</p><p>{long}</p></div></div>'
    '<div id="sidebar" class="widget"><h3>{short}</h3><p>{line}</p>' + MENU + '</div><div id="footer">&copy; {line}</div>',
    # An article with adverts, a form and a newsletter box between its paragraphs.
    '<nav class="breadcrumb"><a href="/">{short}</a> / <a href="/a">{short}</a></nav><article><header><h1>*{short}</h1></header><p>*{long}</p>'
    '<div class="ad advert">{line}</div><p>*{long}</p><aside class="promo"><p>{line}</p></aside><p>*{line}</p><form class="newsletter"><p>{line}</p>'
    '<label>{short}</label></form><p>*{long}</p><div class="share social">' + MENU + '</div></article><footer><p>{line}</p><p>&copy; {short}</p></footer>',
    # A table of values inside the text.
    '<div class="top banner">{line}</div><div class="nav">' + MENU + '</div><div class="main article body"><h1>*{short}</h1><p>*{line}</p><table><tr><td>*{short}</td>'
    '<td>*{short}</td></tr><tr><td>*{short}</td><td>*{short}</td></tr></table><p>*{long}</p></div><div class="footer copyright">{line}</div>',
    # Plain boxes in a row, told apart by their names and their text.
    '<div class="{side}"><a href="/">{short}</a><a href="/b">{short}</a><a href="/c">{short}</a></div><div class="{body}"><h1>*{short}</h1><p>*{long}</p>'
    '<div class="ad">{line}</div><p>*{line}</p><p>*{long}</p></div><div class="{side}"><p>{short}</p></div><div class="comments"><div class="comment"><p>{long}</p>'
    '</div><div class="comment"><p>{line}</p></div></div><div id="footer">&copy; {short}</div>',
    '<div class="{side}">' + MENU + '</div><div class="{body}"><div class="{body}"><h2>*{short}</h2><p>*{line}</p><p>*{line}</p><p>*{long}</p></div></div>'
    '<div class="{side}"><h3>{short}</h3><a href="/">{line}</a><a href="/d">{line}</a></div><div class="footer">{short}</div>',
    # A page of menus only.
    '<header><nav>' + MENU + '</nav></header><div class="login form"><p>{line}</p></div><div class="sidebar">' + MENU + '</div><footer>&copy; {short}</footer>',
    # An article after an advert block, before a footer with a sentence.
    '<nav>' + MENU + '</nav><div class="ad">{line}</div><article><h1>*{short}</h1><p>*{long}</p><p>*{short}</p><p>*{line}</p></article>'
    '<div class="disclaimer notice">{line}</div><footer>&copy; {line}</footer>',
]


def labelled_layouts(copies: int = 20) -> list[str]:
    """Every layout several times, filled with words of no language."""
    rng = random.Random(1)

    def words(low: int, high: int, end: str) -> str:
        made = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(low, high))]
        return (" ".join(w + "," * (rng.random() < 0.08) for w in made)).rstrip(",").capitalize() + end

    out = []
    for layout in LAYOUTS * copies:
        page = layout.replace("*{", MAIN_MARK + "{")
        for slot, (low, high, end) in {"{short}": (1, 5, ""), "{line}": (4, 18, "."), "{long}": (25, 120, ".")}.items():
            while slot in page:
                page = page.replace(slot, words(low, high, end), 1)
        for slot, names in {"{body}": BODY_NAMES, "{side}": SIDE_NAMES}.items():
            while slot in page:
                page = page.replace(slot, rng.choice(names), 1)
        out.append(f"<html><head><title>{words(2, 6, '')}</title></head><body>{page}</body></html>")
    return out
