"""Main text of web pages, by a vote of each host's pages on where it stands.

Pages of a host mostly share a template. Each page first picks the container that seems
to hold its article, by the amount of text outside links, menus and the like. The picks,
as paths of tags and classes without their numbers, are counted per host, and every page is
then read again from the container at its host's winning path, if that is narrower than its
own pick. No choice leaves out more than a short line of text: what is neither links nor
marked as a menu, an advertisement and the like is part of the article.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrev.llm.storage import stored
from parcelrev.operators.dimensions import bounded_broadcast

ARTICLES = {"article", "main"}
CONTAINERS = ARTICLES | {"body", "div", "section", "table", "td", "center", "details", "figure"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "select", "button", "textarea",
          "svg", "iframe", "object", "canvas", "audio", "video"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Names in class, id and role attributes that mark what is not the article.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
               "replies", "respond", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Words that a marking name may also have, as in "site-footer" or "ad-box". Others, as in "has-sidebar", make it another name.
PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "container", "content", "inner", "item", "items", "left", "links", "list",
               "main", "page", "posts", "primary", "right", "secondary", "section", "site", "thread", "top", "wrap", "wrapper"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
# Elements that end where the next one of these begins, if they aren't closed.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "th": {"td", "th", "tr"}}
WORD = re.compile(r"[a-z]+")
# Less text than this outside links, such as a greeting or a date, may stand beside the article.
SHORT_LINE = 40
ROOT = 0


def aside_names(values: dict) -> set[str]:
    """The words that mark an element with these attributes as standing beside the article."""
    found = set()
    for name in " ".join(str(values.get(k) or "") for k in ("class", "id", "role")).lower().split():
        words = set(WORD.findall(name))
        if words <= ASIDE_WORDS | PLACE_WORDS:
            found |= words & ASIDE_WORDS
    return found


def read_page(html: str | None) -> Page:
    """The page, where a name alone never leaves out most of the text if nothing else looks like the article.

    Reader comments stay out, however long they are.
    """
    trusted: set[int] = set()
    while True:
        page = Page(html, trusted)
        most = max(page.left_out, key=page.left_out.get, default=None)
        if most is None or any(article or heading for *_, article, heading in page.containers) or 2 * page.left_out[most] <= page.weight[-1] + sum(page.left_out.values()):
            return page
        trusted.add(most)


class Page(HTMLParser):
    """Pieces of visible text, and the containers that hold them.

    ``trusted`` numbers the start tags whose names are not held against them.
    """

    def __init__(self, html: str | None, trusted: set[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.trusted, self.tags = trusted, 0
        self.left_out: dict[int, int] = {}  # characters by the start tag whose names leave them out
        self.pieces: list[str] = []
        self.weight = [0]              # characters outside links up to each piece
        self.link = False
        # A container: parent, path, first piece, end piece, whether it is an article, whether it has a main heading.
        self.containers = [[-1, b"", 0, 0, False, False]]
        self.open = [("", ROOT, False)]  # tag, container, whether its text is left out
        self.named = [-1]  # for each of them, the start tag whose names leave it out
        self.count: dict[str, int] = {}
        # What follows the last ">" holds no tag, only text, and is slow to search for one.
        body, end, rest = (html or "").rpartition(">")
        self.feed(body + end + rest.replace("<", "&lt;"))
        self.close()
        while len(self.open) > 1:
            self._leave()
        self.containers[ROOT][3] = len(self.pieces)

    def _leave(self) -> None:
        tag, at, _ = self.open.pop()
        self.named.pop()
        self.count[tag] -= 1
        if self.open[-1][1] != at:
            self.containers[at][3] = len(self.pieces)

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.weight.append(self.weight[-1] + (0 if self.link else len(" ".join(text.split()))))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.link = self.link or tag == "a"
            return
        self.tags += 1
        last = self.open[-1][0]
        if last == "p" or tag in ENDED_BY.get(last, ()):
            self._leave()
        _, at, hidden = self.open[-1]
        if not hidden:
            self._add(" ")
        if tag == "body" or tag in ARTICLES:  # an unclosed menu or head ends here at the latest
            while self.open[-1][2] and (tag == "body" or self.open[-1][0] in ASIDE | UNSEEN):
                self._leave()
            _, at, hidden = self.open[-1]
        if tag == "h1" and not hidden:
            while at >= 0 and not self.containers[at][5]:
                self.containers[at][5] = True
                at = self.containers[at][0]
        values = dict(attrs)
        names = aside_names(values) if tag not in ARTICLES and tag != "body" and self.tags not in self.trusted else set()
        if tag in VOID or (tag not in CONTAINERS and tag not in ASIDE and tag not in UNSEEN and not names):
            return
        in_article = self.count.get("article", 0) + self.count.get("main", 0) > 0
        aside = tag in UNSEEN or (tag in ASIDE and not (tag == "header" and in_article)) or "hidden" in values
        by_name = names and not names & COMMENT_WORDS and not aside and not hidden
        aside = aside or bool(names)
        if tag in CONTAINERS and not hidden and not aside:
            classes = ".".join(WORD.findall(str(values.get("class") or "").lower()))
            path = blake2b(self.containers[at][1] + f">{tag}.{classes}".encode(), digest_size=8).digest()
            self.containers.append([at, path, len(self.pieces), 0, tag in ARTICLES, False])
            at = len(self.containers) - 1
        self.open.append((tag, at, hidden or aside))
        # What stands in a menu or a script within such an element doesn't speak for it.
        self.named.append(self.tags if by_name else -1 if aside else self.named[-1])
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = self.link and tag != "a"
            return
        if not self.open[-1][2]:
            self._add(" ")
        if self.count.get(tag):
            while self.open[-1][0] != tag:
                self._leave()
            self._leave()

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE and not self.open[-1][2]:
            self._add(" ")

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self._add(data)
        elif self.named[-1] >= 0 and not self.link:
            self.left_out[self.named[-1]] = self.left_out.get(self.named[-1], 0) + len(" ".join(data.split()))

    def score(self, at: int) -> int:
        _, _, first, end, _, _ = self.containers[at]
        return self.weight[end] - self.weight[first]

    def whole(self, chosen: list[int]) -> bool:
        """Whether at most a short line of the page's text lies outside the chosen containers."""
        return self.score(ROOT) - sum(map(self.score, chosen)) < SHORT_LINE

    def article(self) -> int:
        """The innermost container with the whole text and the main heading, or an article element."""
        best = ROOT
        for at in range(1, len(self.containers)):
            parent, _, _, _, article, heading = self.containers[at]
            if parent == best and not self.containers[best][4]:
                share = 0.5 if article else 0.8
                if (self.whole([at]) and 0 < self.score(at) >= share * self.score(best)
                        and (heading or article or not self.containers[best][5])):
                    best = at
        return best

    def text(self, winner: bytes | None = None) -> str:
        """Text of the containers at the path ``winner``, or of the page's own pick unless they are narrower and whole."""
        own = self.article()
        chosen = [at for at in range(len(self.containers)) if winner is not None and self.containers[at][1] == winner]
        if not chosen or not self.whole(chosen) or not 0 < sum(map(self.score, chosen)) < self.score(own):
            chosen = [own]
        return " ".join(" ".join("".join(self.pieces[a:b]) for _, _, a, b, _, _ in map(self.containers.__getitem__, chosen)).split())


def main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in column ``into``.

    A null or empty page has the empty text. Pages without a host vote together. Every page
    is read whole; repeated pages each vote.
    """
    @F.pandas_udf("binary")
    def pick(html: pd.Series) -> pd.Series:
        return html.map(lambda h: (page := read_page(h)).containers[page.article()][1])

    @F.pandas_udf("string")
    def read(html: pd.Series, winner: pd.Series) -> pd.Series:
        return pd.Series([read_page(h).text(w) for h, w in zip(html, winner, strict=True)], dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\s]*)", 1))
    votes = pages.select(host.alias("_host"), pick(F.col(html)).alias("_path")).groupBy("_host", "_path").count()
    winners = stored(votes.groupBy("_host").agg(F.max_by("_path", F.struct("count", "_path")).alias("_winner")), "host-paths")
    return (pages.withColumn("_host", host).join(bounded_broadcast(winners), "_host", "left")
            .withColumn(into, read(F.col(html), F.col("_winner")))
            .select(*pages.columns, into))
