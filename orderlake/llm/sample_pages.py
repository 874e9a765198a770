"""Invented web pages whose main text is known, to train the block labeller on.

The words are random syllables, so the labeller learns from the layout and from the words
that only menus, notices, adverts and the like use.
"""

from __future__ import annotations

import random

#: Stands behind each main block of a page, and is taken out again once the page is cut.
MARK = "\ue000"

# Wording of page furniture in the languages of the corpus.
PHRASES = {
    "menu": "Home|Menu|Contact|About us|Login|Sign in|Search|Startseite|Kontakt|Anmelden|Accueil|Connexion|Inicio|Acerca de",
    "notice": "This site uses cookies|Accept all cookies|Privacy settings|Wir verwenden Cookies|Nous utilisons des cookies|Usamos cookies"
              "|Please enable JavaScript|Your session has expired",
    "advert": "Advertisement|Sponsored|Buy now|Special offer|Anzeige|Jetzt kaufen|Publicité|Publicidad|Limited offer",
    "related": "Related articles|Read more|Most popular|Share this|Mehr zum Thema|Lire aussi|Lea también|Next page|Previous page",
    "form": "Subscribe to our newsletter|Your e-mail address|Send|Newsletter abonnieren|Abonnez-vous|Suscribirse",
    "footer": "© 2024|All rights reserved|Imprint|Terms of use|Privacy policy|Impressum|Mentions légales|Aviso legal|Copyright",
    "comment": "Reply|Posted by|Leave a comment|Antworten|Répondre|Responder|says:|Report",
}
# Elements that hold each kind of page furniture.
HOLDERS = {
    "menu": "nav|div class=menu|ul class=navigation|div id=navbar|header|div class=breadcrumbs|div role=navigation|div class=topbar",
    "notice": "div class=cookie-notice|div id=consent|div class=notice|div class=banner|div role=alert|div class=popup|div class=cookie-banner",
    "advert": "div class=ad|div class=ads|div class=advert|aside class=sponsored|div class=promo|div id=advertisement|section class=ad",
    "related": "aside|div class=sidebar|div class=related|section class=recommended|div class=share|div id=sidebar|aside class=widget",
    "form": "form|form class=newsletter|div class=subscribe|form id=search|div class=signup",
    "footer": "footer|div class=footer|div id=footer|div class=site-footer|div class=copyright|div class=legal",
    "comment": "section class=comments|div id=comments|ol class=comment-list|div class=replies|div class=discussion|section id=reader-comments",
}
ARTICLES = "article|main|div class=content|div class=post|div id=article|div class=entry-content|section class=story|div class=text|div|article class=post"
_SYLLABLES = "an ba che de en fi go ha in jo ka le mi no ou pe qui re so ti un va wa xi ya zu é ü ñ".split()


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        word = lambda: "".join(self.rng.choices(_SYLLABLES, k=self.rng.randint(1, 4)))
        return " ".join(word() for _ in range(self.rng.randint(low, high))).capitalize() + self.rng.choice((".", ".", "", "!"))

    def held(self, holder: str, inside: str) -> str:
        tag, _, name = holder.partition(" ")
        attribute = f' {name.replace("=", chr(61) + chr(34))}"' if name else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def furniture(self, kind: str) -> str:
        """A menu, notice, advert, list of links, form, footer or discussion."""
        rng, items = self.rng, []
        for _ in range(rng.randint(1, 7)):
            text = rng.choice(PHRASES[kind].split("|")) if rng.random() < 0.4 else self.words(1, 60 if kind == "comment" else 14)
            linked = f'<a href="/x">{text}</a>' if rng.random() < (0.8 if kind in ("menu", "related") else 0.2) else text
            items.append(linked)
        shape = rng.choice(("li", "li", "p", "div", "span"))
        inside = "".join(f"<{shape}>{item}</{shape}>" for item in items)
        return self.held(rng.choice(HOLDERS[kind].split("|")), f"<ul>{inside}</ul>" if shape == "li" else inside)

    def article(self) -> str:
        rng = self.rng
        parts = [f"<h1>{self.words(1, 12)}{MARK}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 12)):
            shape = rng.choices(("p", "h2", "li", "blockquote", "td", "pre", "figcaption", "div"), (60, 8, 8, 4, 4, 2, 2, 6))[0]
            text = self.words(*rng.choice(((1, 3), (5, 40), (30, 120))))
            if rng.random() < 0.05:  # poor texts are main text too
                text = rng.choice((" ".join([self.words(1, 1)] * rng.randint(5, 80)), text.upper().replace(" ", "!! "), text.replace(" ", "*** ")))
            text = f'{text} <a href="/y">{self.words(1, 4)}</a>' if rng.random() < 0.1 else text
            block = f"<{shape}>{text}{MARK}</{shape}>"
            if rng.random() < 0.02:  # so are lines that repeat many times
                block *= rng.randint(5, 30)
            parts.append({"li": f"<ul>{block}</ul>", "td": f"<table><tr>{block}</tr></table>"}.get(shape, block))
            if rng.random() < 0.06:
                parts.append(self.furniture(rng.choice(("advert", "related", "form", "notice"))))
        return "".join(parts)

    def page(self) -> str:
        rng = self.rng
        pick = lambda kinds, share: "".join(self.furniture(k) for k in kinds if rng.random() < share)
        if rng.random() < 0.1:
            return f"<body>{self.article()}</body>"
        article = self.held(rng.choice(ARTICLES.split("|")), self.article())
        before = pick(rng.sample(("menu", "menu", "notice", "advert", "related", "form"), 6), 0.5)
        return f"<html><body>{before}{article}{pick(('comment', 'related', 'advert', 'form', 'footer', 'notice'), 0.5)}</body></html>"


def sample_pages(count: int, seed: int = 1) -> list[str]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
