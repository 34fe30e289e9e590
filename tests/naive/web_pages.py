"""Extract text and links from HTML documents using the standard library parser."""

from __future__ import annotations

from html.parser import HTMLParser

from tests.naive.text import escape_plain_text, has_scheme
from tests.support import Tables

TARGET_ATTRIBUTES = {
    "a": "href",
    "img": "src",
    "video": "src",
    "audio": "src",
    "iframe": "src",
}


class DocumentParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.links = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.text.append(" ")
        self.links += [
            (tag, value or "")
            for name, value in attrs
            if name == TARGET_ATTRIBUTES.get(tag)
        ][:1]

    def handle_data(self, data):
        if not self.cdata_elem:
            self.text.append(data)

    def handle_endtag(self, _):
        self.text.append(" ")

    handle_comment = handle_decl = handle_pi = handle_endtag


def html_plain_text(tables: Tables):
    return [
        (page["page_id"], escape_plain_text("".join(DocumentParser(page["html"]).text)))
        for page in tables.pages
    ]


def html_links(tables: Tables):
    for page in tables.pages:
        for position, (element, target) in enumerate(
            DocumentParser(page["html"]).links, 1
        ):
            kind = (
                "external"
                if has_scheme(target)
                else "in_page" if target.startswith("#") else "internal"
            )
            yield page["page_id"], position, element, target, kind
