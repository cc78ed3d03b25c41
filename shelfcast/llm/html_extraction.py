"""Main text of web pages from templates deduced per host.

Pages of one host share a template. Each page is read as a row of tokens: elements, told
apart by their path, and blocks of text, told apart by their path and words. Tokens with the
same occurrence vector over the host's pages form an equivalence class; the vectors are
compared by a random weighting of pages, so a class is found by summing and never by listing
pages. Elements that occur once on a page are the frame, and cut it into slots. A class is
valid if its text always stands in the same slot; it then nests there as part of the
template. What remains in the slots of the element that holds most prose is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from .batches import SLICE_BYTES, append_columns, stored, text_slices

# A quote opens an attribute's value only after an equals sign and if it is closed somewhere.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|"""
                    r"""<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]++|<""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text and start no block.
INLINE = set("a abbr acronym area audio b bdi bdo big canvas cite code data del dfn em embed font i img input ins kbd label link map mark meta "
             "meter nobr output picture progress q rp rt ruby s samp small source span strike strong sub sup time track tt u var video wbr".split())
# Elements that never hold article text, and words in class, id or role that mark furniture.
FURNITURE = set("head nav header footer aside form button select menu dialog title object".split())
MARKED = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
             "disqus footer header menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related "
             "reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# What a name is about stands last, as in cookie-notice, unless one of these words for a place or shape follows.
SHAPES = set("area articles bar block body bottom box buttons container content icons inner item items left links list panel posts "
             "right section slot stories text thread top unit wrap wrapper".split())
# Names like has-sidebar or no-comments tell how the page around the article is laid out.
LAYOUT = re.compile(r"(has|have|is|no|not|with|without|hide|show)[-_]")
# An open element of the first kind ends when one of the second begins.
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS = {"p": ENDS_P, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
        "option": {"option"}}
SPACE = re.compile(r"\s+")

OTHER, TEXT, CONTAINER, ARTICLE, HEADLINE = range(5)
KINDS = dict.fromkeys("html body section div td center".split(), CONTAINER) | {"article": ARTICLE, "main": ARTICLE, "h1": HEADLINE}


def _is_furniture(name: str) -> bool:
    """Whether a class, id or role names something beside the article."""
    parts = [p for p in re.split(r"[-_:]+", name) if p]
    while parts and parts[-1] in SHAPES:
        parts.pop()
    return bool(parts) and parts[-1] in MARKED and not LAYOUT.match(name)


class _Page:
    """A page's tokens in order, without the text of furniture.

    For each token: ``roles`` (a hash of its path, and words if it is text), ``parents`` (the
    role around it), ``kinds``, ``depths``, ``ends`` (the number of the first token after it and
    all it holds) and ``prose`` (characters of text in it that is no link). ``texts`` holds the
    blocks. Reading takes time in proportion to the page, however its tags are nested or broken.
    """

    def __init__(self, page: str):
        self.roles, self.parents, self.kinds, self.depths, self.ends = [], [], [], [], []
        self._words: dict[int, tuple[str, int, bool]] = {}  # token: text, innermost element marked by name, all links
        # Open elements: name, role, is furniture, marked element, in a link, token, place of the innermost block
        self._stack: list[tuple] = [("", 0, False, 0, False, -1, 0)]
        self._places: dict[str, list[int]] = {}
        self._around = {0: 0}  # marked element: the marked one around it
        self._articles: Counter[int] = Counter()  # text in articles, by the marked element around the article
        self._article_at: list[tuple[int, int]] = []  # open articles: place, marked element around it
        self._read(page)
        self._close(1)
        hidden = self._hidden()
        self.texts = []
        lengths = [0] * len(self.roles)
        keep = [True] * len(self.roles)
        for token, (text, mark, linked) in self._words.items():
            if mark in hidden:
                keep[token] = False
            else:
                self.texts.append(text)
                lengths[token] = 0 if linked else len(text)
        before = [0, *accumulate(lengths)]
        self.prose = [before[end] - before[token] for token, end in enumerate(self.ends)]
        if not all(keep):
            place = [0, *accumulate(keep)]
            self.ends = [place[end] for end in self.ends]
            for field in ("roles", "parents", "kinds", "depths", "ends", "prose"):
                setattr(self, field, [x for x, k in zip(getattr(self, field), keep, strict=True) if k])

    def _hidden(self) -> set[int]:
        """Marked elements whose text is dropped: all, but for those around the page's only article."""
        hidden = set(self._around) - {0}
        longest = max(self._articles, key=self._articles.get, default=0)
        plain = sum(len(text) for text, mark, _ in self._words.values() if not mark)
        if 0 not in self._articles and self._articles[longest] > plain:
            while longest:
                hidden.discard(longest)
                longest = self._around[longest]
        return hidden

    def _add(self, role: int, parent: int, kind: int, depth: int) -> int:
        for field, value in ((self.roles, role), (self.parents, parent), (self.kinds, kind), (self.depths, depth)):
            field.append(value)
        self.ends.append(len(self.roles))
        return len(self.roles) - 1

    def _close(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        while len(self._stack) > place:
            name, *_, token, _ = self._stack.pop()
            self._places[name].pop()
            if token >= 0:
                self.ends[token] = len(self.roles)
        while self._article_at and self._article_at[-1][0] >= place:
            self._article_at.pop()

    def _open(self, name: str, attributes: str, number: int) -> None:
        stack = self._stack
        if name not in INLINE:
            while name in ENDS.get(stack[stack[-1][6]][0], ()):
                self._close(stack[-1][6])
        if name in VOID:
            return
        _, role, furniture, mark, linked, _, block = stack[-1]
        words = [w for v in NAMED.findall(attributes) for w in v.strip("\"'").lower().split()] if attributes else []
        if name in ("article", "main"):
            self._article_at.append((len(stack), mark))
        if name not in ("html", "body") and any(map(_is_furniture, words)):
            self._around[number] = mark
            mark = number
        token = -1
        if name not in INLINE:
            # Numbers in names tell pages apart, not places in the template.
            step = ".".join([name, *(re.sub(r"\d+", "", w) for w in words[:2])])
            parent, role = role, xxh3_64_intdigest(step, role & (1 << 64) - 1) - (1 << 63)
            token = self._add(role, parent, KINDS.get(name, OTHER), self.depths[stack[block][5]] + 1 if block else 1)
            block = len(stack)
        self._places.setdefault(name, []).append(len(stack))
        stack.append((name, role, furniture or name in FURNITURE, mark, linked or name == "a", token, block))

    def _read(self, page: str) -> None:
        pieces: list[str] = []
        first, article, linked = self._stack[0], None, True

        def flush():
            if pieces and not first[2] and (text := SPACE.sub(" ", html.unescape("".join(pieces))).strip()):
                role = xxh3_64_intdigest(text, first[1] & (1 << 64) - 1) - (1 << 63)
                self._words[self._add(role, first[1], TEXT, 0)] = text, first[3], linked
                if article is not None:
                    self._articles[article if first[3] else 0] += len(text)
            pieces.clear()

        for m in MARKUP.finditer(page):
            name = m[3]
            if name is None:
                piece = m[0]
                if piece[0] == "<" and len(piece) > 1:
                    continue
                if not pieces:
                    first, linked = self._stack[-1], True
                    article = self._article_at[-1][1] if self._article_at else None
                linked = linked and (self._stack[-1][4] or piece.isspace())
                pieces.append(piece)
                continue
            name = name.lower()
            if name == "br":
                pieces += [" "] * bool(pieces)
            elif name not in INLINE:
                flush()
            if not m[2]:
                self._open(name, m[4], m.end())
            elif places := self._places.get(name):
                # The end of an inline element does not end the blocks around it.
                if name not in INLINE or places[-1] > self._stack[-1][6]:
                    self._close(places[-1])
        flush()


TOKENS = {"roles": T.LongType(), "parents": T.LongType(), "kinds": T.IntegerType(), "depths": T.IntegerType(),
          "ends": T.IntegerType(), "prose": T.LongType()}
FIRST = "firsts"  # whether a token is the first of its role on the page
VECTORS = 1 << 31  # occurrence vectors are compared by sums of page weights below this
HOST_PARTS = 64  # parts a host's tokens are dealt out in


def read_tokens(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """Columns ``keep`` with each page's tokens (lists, one value a token), blocks of text and random weight."""
    lists = [T.StructField(name, T.ArrayType(kind)) for name, kind in TOKENS.items()]
    fields = [*lists, T.StructField(FIRST, T.ArrayType(T.BooleanType())), T.StructField("blocks", T.ArrayType(T.StringType())),
              T.StructField("weight", T.LongType())]

    def work(part):
        sources = part.column(page).to_pylist()
        read = [_Page(s or "") for s in sources]
        firsts = []
        for p in read:
            seen: set[int] = set()
            firsts.append([not (r in seen or seen.add(r)) for r in p.roles])
        return [*([getattr(p, name) for p in read] for name in TOKENS), firsts, [p.texts for p in read],
                [None if s is None else xxh3_64_intdigest(s) % VECTORS for s in sources]]
    return append_columns(pages, page, keep, fields, work, (), SLICE_BYTES)


def _frame(least: int):
    """One host's frame from the tokens on at least half of its pages; they are no more than two pages hold."""
    def frame(tokens: pd.DataFrame) -> pd.DataFrame:
        rows = {r.role: r for r in tokens.itertuples()}
        elements = [r for r in rows.values() if r.kind != TEXT]
        once = [r for r in elements if r.count == r.pages]
        holders = [r for r in once if r.kind in (CONTAINER, ARTICLE)]
        most = max((r.prose for r in holders), default=0)
        slot = max((r for r in holders if r.prose * 2 > most), key=lambda r: (r.depth, r.prose, r.role), default=None)

        def around(role):
            while role in rows:
                yield role
                role = rows[role].parent

        in_class = {r.vector for r in elements}
        texts = []
        for r in rows.values():
            # Pages without the text can account for so many of the different ones; their number is an estimate, hence the margin.
            missing = r.n - r.pages
            shared = r.different - missing >= least and missing * 5 <= r.different * 4
            if r.kind == TEXT and shared and (r.vector in in_class or r.pages * 10 >= (slot.pages if slot else r.n) * 9):
                texts.append(r.role)
        main = None
        if slot:
            main = next((a for a in around(slot.role) if rows[a].kind == ARTICLE), slot.role)
            # A headline that is the same on every page names the site.
            fixed = {rows[t].parent for t in texts}
            headed = {a for r in once if r.kind == HEADLINE and r.prose and r.role not in fixed for a in around(r.parent)}
            main = next((a for a in around(main) if a in headed), main)
        return pd.DataFrame({"host": [tokens["host"].iloc[0]], "main": pd.array([main], "Int64"),
                             "frame": [[r.role for r in once]], "texts": [texts]})
    return frame


def _text_slots(batches):
    """How often each text of a host's classes stands in each slot, named by the frame's element before it."""
    for part in text_slices(batches, "roles"):
        found: Counter[tuple[str, int, int]] = Counter()
        for host, roles, frame, texts in zip(*(part.column(c).to_pylist() for c in ("host", "roles", "frame", "texts")), strict=True):
            frame, texts, slot = set(frame), set(texts), 0
            for role in roles:
                if role in frame:
                    slot = role
                elif role in texts:
                    found[host, role, slot] += 1
        rows = [(*key, n) for key, n in found.items()]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "role", "slot", "times"])


def deduce_templates(read: DataFrame, least: int = 8) -> DataFrame:
    """(host, main, repeated) from the ``host`` and tokens of pages, one row per host.

    ``main`` is the role of the element that holds the article: the deepest container, once on
    a page, with half of the host's prose, or the article or main element around it; if that
    lacks the page's headline, it is the closest element that holds both. ``repeated`` lists the
    texts of the template. They are shared by at least ``least`` different pages (with fewer,
    repetition proves nothing), stand in the same slot on nine tenths of their pages or more,
    and form a class with an element that comes and goes with them, or are on nine tenths of
    the pages that have the main slot.
    """
    rows = read.where(F.col("weight").isNotNull())
    zipped = F.explode(F.arrays_zip("roles", "parents", "kinds", "depths", "prose", FIRST)).alias("t")
    tokens = rows.select("host", "weight", zipped).groupBy("host", F.col("t.roles").alias("role")).agg(
        F.any_value("t.parents").alias("parent"), F.any_value("t.kinds").alias("kind"), F.any_value("t.depths").alias("depth"),
        F.sum("weight").alias("vector"), F.count_if(f"t.{FIRST}").alias("pages"), F.count("*").alias("count"), F.sum("t.prose").alias("prose"))
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.approx_count_distinct("weight").alias("different"))
    # A token on under half of the pages is in no class of the frame. Before that is known, a host has as
    # many tokens as its pages have texts, so they are dealt out in parts.
    part = F.pmod(F.xxhash64("role"), F.lit(HOST_PARTS))
    dealt = hosts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    common = tokens.withColumn("part", part).join(dealt, ["host", "part"]).where(F.col("pages") * 2 >= F.col("n"))
    frames = stored(common.groupBy("host").applyInPandas(_frame(least), "host string, main long, frame array<long>, texts array<long>"), "frames")
    slots = rows.select("host", "roles").join(frames.where(F.size("texts") > 0).select("host", "frame", "texts"), "host").mapInArrow(
        _text_slots, "host string, role long, slot long, times long")
    fixed = (slots.groupBy("host", "role", "slot").agg(F.sum("times").alias("times"))
             .groupBy("host", "role").agg((F.max("times") * 10 >= F.sum("times") * 9).alias("fixed")).where("fixed"))
    return frames.select("host", "main").join(fixed.groupBy("host").agg(F.collect_list("role").alias("repeated")), "host", "left")


def _article(part: pa.RecordBatch) -> list[str]:
    """Each page's blocks of text inside its main element and outside the template."""
    columns = [part.column(c) for c in ("roles", "kinds", "ends")]
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(columns[0]).to_numpy(zero_copy_only=False))]).astype(np.int64)
    roles, kinds, ends = (c.flatten().to_numpy(zero_copy_only=False) for c in columns)
    out = []
    rest = (part.column(c).to_pylist() for c in ("blocks", "main", "repeated"))
    for start, stop, blocks, main, repeated in zip(bounds[:-1], bounds[1:], *rest, strict=True):
        role, is_text = roles[start:stop], kinds[start:stop] == TEXT
        inside = np.ones(stop - start, bool)
        if main is not None and len(found := np.flatnonzero(role == main)):
            change = np.zeros(stop - start + 1, np.int64)
            np.add.at(change, found, 1)
            np.add.at(change, ends[start:stop][found], -1)
            inside = np.cumsum(change[:-1]) > 0
        if repeated:
            inside &= ~np.isin(role, repeated)
        out.append(" ".join(t for t, k in zip(blocks, inside[is_text], strict=True) if k))
    return out


def extract_text(pages: DataFrame, keep: list[str] | None = None, url: str = "url", page: str = "html") -> DataFrame:
    """Columns ``keep`` (default: all) with ``main_text``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space. Null and empty pages and pages without prose give an
    empty text; a page without its host's main element gives all text outside furniture.
    Pages without a host count as one host. Each page is parsed once and its tokens are stored.
    Templates are small and are joined by host; a host with many pages is spread by Spark like
    any skewed key.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() != "main_text"]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    # The kept columns travel as one, so that their names clash with no other.
    whole = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), F.col(page).alias("source"))
    read = stored(read_tokens(whole, ["kept", "host"], "source"), "page-tokens")
    joined = read.join(stored(deduce_templates(read), "templates"), "host", "left")
    found = append_columns(joined, "blocks", ["kept"], [T.StructField("main_text", T.StringType())], lambda part: [_article(part)],
                           ("roles", "kinds", "ends", "main", "repeated"))
    return found.select("kept.*", "main_text")
