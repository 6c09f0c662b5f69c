"""Generated web pages whose main text is marked, for training and testing the text extraction.

All pages, names and words here are made up. An element's ``data-sample``
attribute says whether its text is ``main`` or ``other``; the extraction does
not look at it.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "an be cor da el fi gon hu is jo ka lum mer no ost pra qui ras sen ti ul ver wen yo zan".split()


def _words(r: Random, low: int, high: int) -> str:
    words = ["".join(r.choices(SYLLABLES, k=r.randint(1, 3))) + ("," if r.random() < 0.08 else "") for _ in range(r.randint(low, high))]
    return " ".join(words).capitalize() + "."


def _links(r: Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{_words(r, 1, 3)[:-1]}</a></li>' for i in range(r.randint(2, 9))) + "</ul>"


def _paragraphs(r: Random, n: int, longest: int) -> str:
    out = []
    for _ in range(n):
        text = _words(r, 1, r.choice((4, 20, longest)))
        if r.random() < 0.15:
            text = f"<b>{text}" + ("<br>" if r.random() < 0.5 else "</b>")
        elif r.random() < 0.2:
            text += f' <a href="#">{_words(r, 1, 4)}</a> {_words(r, 2, 12)}'
        kind = r.random()
        out.append(f"<h2>{_words(r, 1, 6)[:-1]}</h2>" if kind < 0.08 else f"<ul><li>{text}</li><li>{_words(r, 2, 12)}</li></ul>" if kind < 0.14
                   else f"<blockquote>{text}</blockquote>" if kind < 0.18 else f"<p>{text}" + "</p>" * (r.random() < 0.9))
    return "".join(out)


def _other(r: Random) -> str:
    """Something that is not main text, as it stands beside or inside an article."""
    text, mark = _words(r, 2, r.choice((8, 40))), 'data-sample="other"'
    return r.choice((
        f'<div class="{r.choice(("ad", "ads banner", "sponsored", "promo-box"))}" {mark}>{text}</div>',
        f'<aside class="{r.choice(("sidebar", "related", "widget"))}" {mark}><h3>{_words(r, 1, 3)}</h3>{_links(r)}<p>{text}</p></aside>',
        f'<div id="{r.choice(("cookie-notice", "consent", "notice"))}" {mark}><p>{text}</p><button>OK</button></div>',
        f'<form class="{r.choice(("newsletter", "signup", "search-form"))}" {mark}><label>{text}</label><input name="q"></form>',
        f'<div class="{r.choice(("share", "social"))}" {mark}>{_links(r)}</div>'))


def sample_page(seed: int) -> str:
    """A page with an article, of one to many paragraphs, among the usual surroundings."""
    r = Random(seed)
    body = f"<h1>{_words(r, 1, 9)}</h1>" * (r.random() < 0.9) + _paragraphs(r, r.choice((0, 1, 2, 5, 12, 30)), r.choice((30, 90, 300)))
    if not body:
        body = f"<p>{_words(r, 1, 5)}</p>"
    if r.random() < 0.25:
        cut = body.rfind("<p>")
        body = (body[:cut] + _other(r) + body[cut:]) if cut > 0 else body
    tag, name = r.choice((("article", ""), ("article", ""), ("article", ' class="post"'), ("main", ""), ("div", ' class="content"'),
                          ("div", ' class="entry-content"'), ("div", ' id="article-body"'), ("section", ' class="story text"')))
    article = f'<{tag}{name} data-sample="main">{body}</{tag}>'
    for _ in range(r.choice((0, 0, 1, 2))):
        article = f'<div class="{r.choice(("wrap", "row", "container", "page"))}">{article}{_other(r) if r.random() < 0.3 else ""}</div>'
    comments = "".join(f'<div class="comment"><b>{_words(r, 1, 2)[:-1]}</b><p>{_words(r, 3, 60)}</p></div>' for _ in range(r.randint(1, 6)))
    parts = [
        f'<header data-sample="other"><a href="/">{_words(r, 1, 3)}</a></header>' * (r.random() < 0.5),
        f'<nav data-sample="other">{_links(r)}</nav>' if r.random() < 0.7 else f'<div class="{r.choice(("menu", "nav"))}" data-sample="other">{_links(r)}</div>',
        _other(r) * (r.random() < 0.6), article, _other(r) * (r.random() < 0.4),
        f'<section class="comments" data-sample="other"><h3>{_words(r, 1, 2)}</h3>{comments}</section>' * (r.random() < 0.35),
        f'<footer data-sample="other">&copy; {_words(r, 2, 15)}</footer>' * (r.random() < 0.85)]
    end = "</body></html>" * (r.random() < 0.9)
    return f"<!DOCTYPE html><html><head><title>{_words(r, 1, 8)}</title><style>p{{margin:0}}</style></head><body>{''.join(parts)}{end}"
