"""Made-up web pages with known main text, to train the block labeller.

Pages differ in layout and in how their parts are marked up; their words come
from real pages, so that the labeller sees the language it will meet.  Parts
beside the main text also use words that are typical of them."""

from __future__ import annotations

import random

MAIN = ['article', 'main', 'div class="content"', 'div class="post entry"', 'div id="article-body"', 'section class="story"', 'div role="main"']
NAV = ['nav', 'div class="menu"', 'div class="nav links"', 'header', 'div id="navigation"', 'div class="breadcrumb"']
NOTICE = ['div class="cookie notice"', 'div class="banner"', 'div class="alert subscribe"', 'div class="ad"', 'div class="advert"',
          'div class="ads sponsored"', 'div class="promo"']
SIDE = ['aside', 'div class="sidebar"', 'div class="related"', 'div class="widget"', 'section class="recommended"', 'div class="share social"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="comment list"', 'ol class="commentlist"', 'div class="replies"']
FOOTER = ['footer', 'div class="footer"', 'div id="footer"', 'div class="copyright legal"']
FORM = ['form', 'form class="search"', 'form class="login"', 'div class="newsletter signup"']

MAIN_MARK = "data-main"  # attribute of marked elements: 1 main text, 0 anything else

# Words that such parts often hold, in English, German, French and Spanish.
TYPICAL = {
    id(NAV): "home menu about contact products services news blog login search startseite kontakt accueil inicio",
    id(NOTICE): "cookies accept consent subscribe newsletter sponsored advertisement offer sale free now werbung angebot akzeptieren "
                "publicité accepter offre publicidad aceptar oferta",
    id(SIDE): "related popular recent more share follow tags archive recommended ähnliche beliebt mehr articles similaires relacionados",
    id(COMMENTS): "reply comment posted says thanks agree ago likes report antworten kommentar répondre commentaire responder comentario",
    id(FOOTER): "© copyright rights reserved privacy policy terms imprint sitemap impressum datenschutz mentions légales aviso legal",
    id(FORM): "name email password submit send sign up required message username passwort senden envoyer enviar contraseña",
}


def made_up_page(words: list[str], rng: random.Random) -> str:
    """One page; some elements carry ``MAIN_MARK``."""
    typical: list[str] = []  # words of the part that is being written

    def text(low: int, high: int) -> str:
        n = min(high, int(low * (high / low) ** rng.random()))
        at = rng.randrange(max(1, len(words) - n))
        return " ".join(rng.choice(typical) if typical and rng.random() < 0.3 else w for w in words[at:at + n]) or "text"

    def wrap(tag: str, inner: str, main: int | None = None) -> str:
        mark = "" if main is None else f' {MAIN_MARK}="{main}"'
        return f"<{tag}{mark}>{inner}</{tag.split()[0]}>"

    def prose(n: int) -> str:
        kinds = ["p"] * 8 + ["h2", "h3", "li", "blockquote", "td", "div"]
        return "".join(listed() if rng.random() < 0.2 else wrap(rng.choice(kinds), text(1, 120)) for _ in range(n))

    def listed() -> str:
        outer, inner = rng.choice([("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("dl", "dd"), ("figure", "figcaption"), ("table", "td")])
        return wrap(outer, "".join(wrap(inner, text(1, 30)) for _ in range(rng.randrange(1, 6))))

    def links(n: int) -> str:
        item = rng.choice(["li", "div", "span"])
        return "".join(wrap(item, f'<a href="/">{text(1, 5)}</a>') for _ in range(n))

    def other(kinds: list[str]) -> str:
        kind = rng.choice(kinds)
        typical[:] = TYPICAL[id(kinds)].split() if rng.random() < 0.7 else []
        if kinds is NAV:
            inner = links(rng.randrange(1, 8))
        elif kinds is COMMENTS:
            inner = prose(rng.randrange(1, 10))
        elif kinds is FORM:
            inner = wrap("label", text(1, 4)) + "<input>" + wrap("button", text(1, 3))
        else:
            inner = rng.choice([text(1, 40), prose(rng.randrange(1, 4)), links(rng.randrange(1, 5))])
        typical.clear()
        return wrap(kind, inner, 0)

    body = wrap("h1", text(1, 14)) if rng.random() < 0.85 else ""
    n = int(60 ** rng.random())
    if rng.random() < 0.25:  # something foreign inside the article
        body += prose(n // 2) + other(rng.choice([NOTICE, SIDE, FORM])) + prose(n - n // 2)
    else:
        body += prose(n if rng.random() < 0.95 else 0) or wrap("p", text(1, 60))
    main = wrap(rng.choice(MAIN), body, 1)
    before = [other(k) for k in (NAV, NOTICE, FORM, SIDE) if rng.random() < 0.5]
    after = [other(k) for k in (SIDE, NOTICE, COMMENTS) if rng.random() < 0.4]
    page = "".join(before) + main + "".join(after)
    if rng.random() < 0.5:
        page = wrap(rng.choice(['div class="wrapper"', 'div class="container"', 'div id="page"']), page)
    return wrap("html", wrap("body", page + (other(FOOTER) if rng.random() < 0.85 else "")))
