"""Made-up web pages with known main text, to fit the page model on.

``pages`` puts blocks in random order into common layouts.  Elements of the
main text carry the attribute ``data-main="1"``, other elements ``"0"``; an
element without the attribute has the label of its parent.
"""

from __future__ import annotations

import random

ARTICLES = [
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"',
    'div class="article-body"', 'section class="story"', 'div class="text"', 'div itemprop="articleBody"',
    'div id="main"', 'div class="main-content"', 'div role="main"', 'div class="blog-post"', 'div id="article"', 'div class="story-body"',
    "div", "div", "section",
]
MENUS = ["nav", 'div class="menu"', 'div class="navigation"', 'ul class="nav"', 'div class="breadcrumbs"', 'div id="navbar"',
         'div class="pagination"', 'div class="related"', 'div class="tags"', 'div class="toc"', 'div role="navigation"']
HEADERS = ["header", 'div class="header"', 'div id="masthead"', 'div class="site-header"', 'div class="topbar"', 'div role="banner"']
FOOTERS = ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div class="legal"', 'div role="contentinfo"']
ASIDES = ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'section class="author-bio"', 'div role="complementary"']
ADVERTS = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner"',
           'div class="sponsored"', 'div class="promo"', 'div id="ad-top"', 'p class="ad"', 'section class="sponsor"']
NOTICES = ['div class="notice"', 'div class="cookie"', 'div id="cookie-consent"', 'div class="popup"', 'div class="alert"',
           'div class="newsletter"', 'div class="modal"', 'div class="subscribe"', 'div class="share social"', 'p class="notice"',
           'div class="consent"', 'div class="paywall"', 'div class="gdpr"', 'div role="alert"', "dialog"]
COMMENTS = ['div class="comments"', 'section id="comments"', 'div id="disqus"', 'ol class="comment-list"', 'div class="replies"',
            'section class="comments"', 'div class="discussion"']


def pages(n: int = 600, seed: int = 11) -> list[str]:
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def wrap(kind: str, inside: str, main: int) -> str:
        return f'<{kind} data-main="{main}">{inside}</{kind.split()[0]}>'

    def links(low: int, high: int) -> str:
        item = rng.choice(["<li><a href=x>{}</a></li>", "<a href=x>{}</a> ", "<p><a href=x>{}</a></p>"])
        inside = "".join(item.format(words(1, 3)) for _ in range(rng.randint(low, high)))
        return f"<ul>{inside}</ul>" if "<li>" in item else inside

    def prose(low: int, high: int) -> str:
        out = ""
        for _ in range(rng.randint(low, high)):
            text = words(*rng.choice([(1, 3), (5, 20), (20, 90), (40, 120)]))
            out += rng.choice(["<p>{}</p>"] * 9 + ["<blockquote><p>{}</p></blockquote>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                                  "<pre>{}</pre>", "<div>{}</div>", "<p>{} <a href=x>xxxx xxx</a></p>",
                                                  "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>"]).format(text)
        return out

    def other() -> str:
        kind = rng.choice([MENUS, MENUS, ASIDES, ADVERTS, ADVERTS, NOTICES, NOTICES, ["form"]])
        inside = {id(MENUS): links(2, 8), id(ASIDES): rng.choice([links(1, 5), prose(1, 3), "<h3>xxxx</h3>" + links(2, 4)])}.get(
            id(kind), rng.choice([words(1, 30), prose(1, 2), f"<p>{words(2, 25)}</p>"])
        )
        if kind == ["form"]:
            inside = f"<label>{words(1, 2)}</label><input><p>{words(2, 12)}</p><button>{words(1, 2)}</button>"
        return wrap(rng.choice(kind), inside, 0)

    def article() -> str:
        title = f"<h1>{words(2, 12)}</h1>"
        inside = rng.choice([title, title, f"<header>{title}</header>", ""]) + prose(1, 8)
        if rng.random() < 0.35:
            inside += other() + rng.choice(["", prose(1, 3)])
        if rng.random() < 0.15:
            inside += comments()
        return wrap(rng.choice(ARTICLES + ARTICLES[:2] * 4), inside, 1)

    def comments() -> str:
        each = rng.choice(["<div class=comment>{}</div>", "<li class=comment><p>{}</p></li>", "<article class=comment><p>{}</p></article>", "<p>{}</p>"])
        return wrap(rng.choice(COMMENTS), "".join(each.format(words(2, 60)) for _ in range(rng.randint(1, 5))), 0)

    out = []
    for _ in range(n):
        before = "".join(other() for _ in range(rng.randint(0, 3)))
        after = "".join(other() for _ in range(rng.randint(0, 2))) + (comments() if rng.random() < 0.4 else "")
        top = wrap(rng.choice(HEADERS), rng.choice([links(1, 6), f"<h1>{words(1, 4)}</h1>", f"<p>{words(1, 9)}</p>" + links(2, 5)]), 0)
        end = wrap(rng.choice(FOOTERS), rng.choice([words(2, 25), links(2, 6), f"<p>{words(3, 20)}</p>"]), 0)
        body = before + article() + after
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{body}</div>'
        out.append(f"<html><body data-main=0>{top if rng.random() < 0.6 else ''}{body}{end if rng.random() < 0.8 else ''}</body></html>")
    return out
