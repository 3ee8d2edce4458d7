"""Labelled sample pages from which the content model is trained.

Each page combines a container of the main text with kinds of surroundings.
All texts are made up.  ``data-label`` marks an element and what it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

_LONG = "A paragraph of running text that says something at length, with commas, clauses and a full stop at its end. " * 2
_SHORT = "A short remark."
_LINKS = "".join(f"<li><a href='/{word}'>{word}</a></li>" for word in ("home", "news", "about", "contact"))

#: Opening and closing tags around the main text.
CONTAINERS = (
    ("<article data-label=content>", "</article>"),
    ("<main><article class='post' data-label=content>", "</article></main>"),
    ("<main data-label=content>", "</main>"),
    ("<div id='page'><div class='content' data-label=content>", "</div></div>"),
    ("<div class='wrapper'><div class='entry-content' data-label=content>", "</div></div>"),
    ("<section class='article-body' data-label=content>", "</section>"),
    ("<div data-label=content>", "</div>"),
)
MAIN_TEXTS = (
    f"<h1>{_SHORT}</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p>",
    f"<h1>{_SHORT}</h1><p>That.</p><h2>{_SHORT}</h2><ul><li>{_SHORT}</li><li>{_LONG}</li></ul><p>{_LONG}</p>",
    f"<p>{_LONG}</p><blockquote><p>{_LONG}</p></blockquote><table><tr><td>{_SHORT}</td><td>12</td></tr></table><pre>{_SHORT}</pre>",
    f"<h2>{_SHORT}</h2><div><p>{_SHORT}</p><div>{_LONG}</div></div><section><h3>{_SHORT}</h3><p>{_LONG}</p></section>{_SHORT}",
    f"<p>{_LONG}<a href='/x'>a link</a></p><p><a href='/y'>{_SHORT}</a></p><figure><figcaption>{_SHORT}</figcaption></figure>",
)
#: Surroundings; each stands beside the main text and within it.
SURROUNDINGS = (
    f"<nav><ul>{_LINKS}</ul></nav>", f"<div class='menu'><ul>{_LINKS}</ul></div>", f"<header><h1>{_SHORT}</h1><p>{_SHORT}</p></header>",
    f"<footer><p>{_SHORT}</p>{_LONG}</footer>", f"<aside><h3>{_SHORT}</h3><p>{_LONG}</p></aside>",
    f"<div class='sidebar'><h3>{_SHORT}</h3><p>{_LONG}</p></div>", f"<div class='ad'>{_SHORT}</div>", f"<div class='advert'><p>{_LONG}</p></div>",
    f"<div class='cookie-notice'><p>{_LONG}</p><button>OK</button></div>", f"<form><label>{_SHORT}</label><p>{_SHORT}</p><button>Send</button></form>",
    f"<section id='comments'><h3>{_SHORT}</h3><div class='comment'><p>{_LONG}</p></div><div class='comment'><p>{_SHORT}</p></div></section>",
    f"<div class='related'><h3>{_SHORT}</h3><ul>{_LINKS}</ul></div>", f"<div class='share'>{_SHORT}</div>", f"<div hidden><p>{_LONG}</p></div>",
    f"<dialog><p>{_LONG}</p></dialog>", f"<div role='navigation'>{_LINKS}</div>",
)


def labelled_pages() -> Iterator[str]:
    for number, surrounding in enumerate(SURROUNDINGS):
        marked = surrounding.replace(">", " data-label=surrounding>", 1)
        for place, (start, end) in enumerate(CONTAINERS):
            text = MAIN_TEXTS[(number + place) % len(MAIN_TEXTS)]
            other = SURROUNDINGS[(number + place + 1) % len(SURROUNDINGS)].replace(">", " data-label=surrounding>", 1)
            yield f"<html><body>{marked}{start}{text}{end}{other}</body></html>"
            yield f"<html><body>{other}{start}{text}{marked if place % 2 else ''}{text}{end}</body></html>"
