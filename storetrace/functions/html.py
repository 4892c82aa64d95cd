"""HTML extraction as native Column expressions.

Store pages are large; parsing them in Python would dominate the job. These
expressions scan each page inside the JVM:

1. :func:`inert_removed` deletes comments and ``<script>``/``<style>`` blocks,
   scanning left to right (a ``<!--`` inside a script is script text, a
   ``<script>`` inside a comment is comment text), which is how an HTML parser
   hides the markup inside them.
2. Tags are matched with an attribute-aware pattern, so quote style and
   attribute order do not matter and a ``>`` inside a quoted value does not end
   the tag. Attributes are walked from the start of the tag, so text such as
   ``name=`` inside another attribute's value is never mistaken for one.
3. An anchor's label is its first direct text: its tags and texts are walked in
   order with a count of the elements that are open.
4. Attribute values and anchor text are entity-decoded. Names that only HTML 5
   knows become numeric references first; Apache Commons Text, which ships on
   Spark's classpath and is called through ``reflect``, decodes the rest.

Quantifiers are possessive, so an unbalanced quote costs a linear scan, not
backtracking.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_VALUE = r"""(?:""" + _QUOTED + r"""|[^\s"'>]++)"""
# The inside of a start tag after its name: any characters, with quoted runs atomic.
_ATTRS = r"""(?:[^>"']++|""" + _QUOTED + r""")*+"""
_INERT = (r"(?is)<!--.*?(?:-->|\z)"
          r"|<script\b" + _ATTRS + r">.*?(?:</script\s*>|\z)"
          r"|<style\b" + _ATTRS + r">.*?(?:</style\s*>|\z)")
_META = r"(?i)<meta\b" + _ATTRS + r">"
# An anchor start tag (group 1: its attributes) and all up to its end tag or the next anchor (group 2).
_ANCHOR = r"(?is)<a\b(" + _ATTRS + r")>((?:[^<]++|<(?!/?a[\s/>]))*+)"
# The pieces of an anchor's content: tags, texts, and stray signs.
_PIECES = r"(?s)</?[a-zA-Z]" + _ATTRS + r">|[^<]++|<"
# Elements without an end tag, which hold no text.
_VOID = r"(?i)^<(?:area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr)\b|/>$"

# HTML 5 references that HTML 4 lacks, as numeric references.
_NEWER = json.dumps({name: "".join(f"&#{ord(c)};" for c in text) for name, text in html5.items()
                     if name.endswith(";") and name[:-1] not in name2codepoint})
_NAMED = r"&(?!(?:amp|lt|gt|quot);)[a-zA-Z][a-zA-Z0-9]*;"


def _skip_to(name: str) -> str:
    """Pattern from a tag's start over every attribute that is not ``name``."""
    end = r"(?=[\s=/>]|\z)"
    other = r"(?!" + name + end + r")[^\s=>/\"']++(?:\s*=\s*" + _VALUE + r")?+"
    return r"(?is)^(?:<[a-z][a-z0-9]*+)?+(?:[\s/]*+" + other + r")*+[\s/]*+" + name + end


def html_unescape(c: Column) -> Column:
    """Decode HTML character references (named, decimal and hex).

    Null decodes to ''. The column is referenced once, so the expression stays
    linear when used inside higher-order functions (which get no
    common-subexpression reuse).
    """
    newer = F.from_json(F.lit(_NEWER), "map<string,string>")

    def numeric(part: Column) -> Column:
        named = F.regexp_extract(part, "^&([a-zA-Z0-9]+;)", 1)
        known = F.when(F.length(named) > 0, F.try_element_at(newer, named))
        return F.coalesce(F.concat(known, F.regexp_replace(part, "^&[a-zA-Z0-9]+;", "")), part)

    parts = F.split(F.coalesce(c, F.lit("")), f"(?={_NAMED})")
    text = F.array_join(F.transform(parts, numeric), "")
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), text)


def _decoded(source: Column, part: Column) -> Column:
    """A part of ``source`` with its references decoded, if the source has any."""
    return F.when(F.instr(source, "&") == 0, part).otherwise(html_unescape(part))


def inert_removed(body: Column) -> Column:
    """The page with comments, scripts and styles removed."""
    return F.regexp_replace(body, _INERT, "")


def attr_value(tag: Column, name: str) -> Column:
    """Decoded value of attribute ``name`` of one start tag; '' when valueless or absent."""
    raw = F.regexp_extract(tag, _skip_to(name) + r"\s*=\s*(" + _VALUE + ")", 1)
    unquoted = F.regexp_replace(raw, r"""(?s)^"(.*)"$|^'(.*)'$""", "$1$2")
    return _decoded(tag, unquoted)


def named_metas(clean_body: Column) -> Column:
    """Array of the ``<meta ...>`` start tags that have a ``content``, each with its name, in document order."""
    tags = F.filter(F.regexp_extract_all(clean_body, F.lit(_META), 0), lambda t: t.rlike(_skip_to("content")))
    return F.transform(tags, lambda t: F.struct(attr_value(t, "name").alias("name"), t.alias("tag")))


def meta_content(metas: Column, name: str) -> Column:
    """``content`` of the first of the :func:`named_metas` whose name is ``name``; '' when absent."""
    tag = F.get(F.filter(metas, lambda m: m["name"] == F.lit(name)), 0)["tag"]
    return F.coalesce(attr_value(tag, "content"), F.lit(""))


def _first_text(content: Column) -> Column:
    """The first text of an anchor's content that lies in no nested element; '' when none."""
    def step(state: Column, piece: Column) -> Column:
        tag = piece.rlike("^</?[a-zA-Z]")
        depth = (F.when(~tag | piece.rlike(_VOID), state["depth"])
                 .when(piece.startswith("</"), F.greatest(state["depth"] - 1, F.lit(0)))
                 .otherwise(state["depth"] + 1))
        text = F.coalesce(state["text"], F.when(~tag & (state["depth"] == 0), piece))
        return F.struct(depth.alias("depth"), text.alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("text"))
    walked = F.aggregate(F.regexp_extract_all(content, F.lit(_PIECES), 0), start, step, lambda s: s["text"])
    return F.when(F.instr(content, "<") == 0, content).otherwise(walked)


def labeled_anchors(clean_body: Column) -> Column:
    """Array of the anchors of a page, each with its label: its own first text, not one nested in a ``<span>``."""
    anchors = F.regexp_extract_all(clean_body, F.lit(_ANCHOR), 0)
    return F.transform(anchors, lambda a: F.struct(
        _decoded(a, _first_text(F.regexp_extract(a, _ANCHOR, 2))).alias("label"), a.alias("anchor")))


def labeled_href(anchors: Column, label: str) -> Column:
    """``href`` of the first of the :func:`labeled_anchors` whose label contains ``label``, by case; '' when none."""
    hit = F.get(F.filter(anchors, lambda a: F.instr(a["label"], label) > 0), 0)["anchor"]
    return F.coalesce(attr_value(F.concat(F.lit(" "), F.regexp_extract(hit, _ANCHOR, 1)), "href"), F.lit(""))
