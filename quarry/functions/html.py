"""Extraction of catalog data from one HTML page with the standard-library
parser: the sidebar category links, the product cards and the next-page link.

The selectors are fixed and simple, so a stack of open elements (tag and
class list) is enough to test them; no general CSS engine is needed.  The
parser resolves character references in text and attribute values.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}


def _strip(text: str) -> str:
    return text.strip()


class _Element:
    __slots__ = ("tag", "classes", "attrs")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = dict(attrs)
        self.classes = (self.attrs.get("class") or "").split()


def _has_path(stack, path):
    """True when the open elements contain ``path`` (list of (tag, classes))
    as an ordered subsequence: the descendant combinator."""
    i = 0
    for el in stack:
        tag, classes = path[i]
        if el.tag == tag and all(c in el.classes for c in classes):
            i += 1
            if i == len(path):
                return True
    return False


SIDEBAR_PATH = [("div", ["side_categories"]), ("ul", []), ("li", []), ("ul", []), ("li", [])]
PAGER_PATH = [("ul", ["pager"]), ("li", ["next"])]


class CatalogPageParser(HTMLParser):
    """Collects links, cards and the first next link of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.links: list[dict] = []
        self.cards: list[dict] = []
        self.next_href = None
        self._link = None          # open sidebar anchor: [href, text parts]
        self._card = None          # open card dict
        self._card_depth = None
        self._capture = None       # (field, depth) of an open p.price_color / p.instock.availability
        self._buf: list[str] = []

    # -- element stack -------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        el = _Element(tag, attrs)
        if tag == "a":
            if self._link is None and _has_path(self.stack, SIDEBAR_PATH):
                self._link = [el.attrs.get("href"), []]
            if self.next_href is None and _has_path(self.stack, PAGER_PATH):
                self.next_href = el.attrs.get("href") or ""
            if self._card is not None and self._card["title"] is None and self._card["_in_h3"]:
                self._card["title"] = el.attrs.get("title")
                self._card["_title_seen"] = True
        if tag == "article" and "product_pod" in el.classes and self._card is None:
            self._card = {"title": None, "price": None, "star_rating": None, "availability": None,
                          "_in_h3": False, "_title_seen": False}
            self._card_depth = len(self.stack)
        if self._card is not None:
            if tag == "h3" and not self._card["_title_seen"]:
                self._card["_in_h3"] = True
            if tag == "p" and self._capture is None:
                if "price_color" in el.classes and self._card["price"] is None:
                    self._capture, self._buf = ("price", len(self.stack)), []
                elif "instock" in el.classes and "availability" in el.classes and self._card["availability"] is None:
                    self._capture, self._buf = ("availability", len(self.stack)), []
                if "star-rating" in el.classes and "_rating_seen" not in self._card:
                    self._card["_rating_seen"] = True
                    self._card["star_rating"] = el.classes[1] if len(el.classes) > 1 else None
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth):
        while len(self.stack) > depth:
            self.stack.pop()
            n = len(self.stack)
            if self._capture is not None and n == self._capture[1]:
                self._card[self._capture[0]] = _strip("".join(self._buf))
                self._capture = None
            if self._card is not None:
                if self._card["_in_h3"] and not any(e.tag == "h3" for e in self.stack[self._card_depth:]):
                    self._card["_in_h3"] = False
                if n == self._card_depth:
                    self._finish_card()

    def _finish_link(self):
        href, parts = self._link
        self.links.append({"name": _strip("".join(parts)), "href": href})
        self._link = None

    def _finish_card(self):
        card = self._card
        if self._capture is not None:
            card[self._capture[0]] = _strip("".join(self._buf))
            self._capture = None
        self.cards.append({k: card[k] for k in ("title", "price", "star_rating", "availability")})
        self._card = None
        self._card_depth = None

    def handle_data(self, data):
        if self._link is not None:
            self._link[1].append(data)
        if self._capture is not None:
            self._buf.append(data)

    def close(self):
        super().close()
        if self._link is not None:
            self._finish_link()
        if self._card is not None:
            self._finish_card()


class _LinkAwareParser(CatalogPageParser):
    """Closes a sidebar anchor when its own end tag (or an ancestor's) arrives."""

    def handle_endtag(self, tag):
        if self._link is not None and tag in ("a", "li", "ul", "div"):
            self._finish_link()
        super().handle_endtag(tag)


def parse_catalog_page(url: str, html: str) -> dict:
    """Links, cards and the resolved next URL of one page."""
    parser = _LinkAwareParser()
    parser.feed(html or "")
    parser.close()
    cards = []
    for pos, c in enumerate(parser.cards, start=1):
        complete = c["title"] is not None and c["price"] is not None and c["availability"] is not None
        cards.append({"card_pos": pos, **c, "complete": complete})
    links = [{"pos": i, "name": l["name"], "href": l["href"]} for i, l in enumerate(parser.links, start=1)]
    next_url = urljoin(url, parser.next_href) if parser.next_href is not None else None
    return {"links": links, "cards": cards, "next_url": next_url}
