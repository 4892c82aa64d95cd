"""A tree-walking reading of store pages with the standard library's HTML parser.

Used by the tests as an independent statement of what the extraction
expressions must return: the parser hides markup inside comments, scripts and
styles, decodes entities in text and attribute values, and reports elements in
document order.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
META_NAMES = {"store_id": "appstore:store_id", "bundle_id_tag": "appstore:bundle_id",
              "developer_url": "appstore:developer_url"}
LINK_LABELS = {"developer_website": "Developer Website", "app_support": "App Support",
               "privacy_policy": "Privacy Policy"}


def _first(attrs, key):
    for k, v in attrs:
        if k == key:
            return v if v is not None else ""
    return None


class _PageReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.metas: list[tuple[str | None, str | None]] = []
        self.anchors: list[dict] = []
        self.stack: list[tuple[str, dict | None]] = []

    def _start(self, tag, attrs, closes):
        if tag == "meta":
            self.metas.append((_first(attrs, "name"), _first(attrs, "content")))
        anchor = None
        if tag == "a":
            anchor = {"href": _first(attrs, "href"), "text": None}
            self.anchors.append(anchor)
        if not closes and tag not in VOID:
            self.stack.append((tag, anchor))

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1][0] == "a":
            anchor = self.stack[-1][1]
            if anchor["text"] is None and data:
                anchor["text"] = data


def read_page(body: str) -> dict[str, str]:
    """Meta values and labelled links of one page ('' when absent)."""
    reader = _PageReader()
    reader.feed(body)
    reader.close()
    out = {}
    for key, name in META_NAMES.items():
        hit = next((content for n, content in reader.metas if n == name and content is not None), None)
        out[key] = hit or ""
    for key, label in LINK_LABELS.items():
        hit = next((a for a in reader.anchors if a["text"] and label in a["text"]), None)
        out[key] = (hit["href"] or "") if hit else ""
    return out
