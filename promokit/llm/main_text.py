"""The main text of web pages, found as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score positive and tags
negative, and one linear scan finds the contiguous stretch with the largest
sum. The weights come from labelled pages, those whose markup names its
``article`` or ``main`` element: a tag costs more the more often it stands
outside that element, but never more than a word, so tables and lists of other
pages are no obstacle. Where a page marks its own article, tags inside it cost
next to nothing and the article stays whole. Elements that never belong to an
article, by their name or by what their class or id says, give their words no
score, and are left out where they lie inside the stretch. A layout element around the article can have
such a word too ("with-sidebar"); it hides nothing, only elements inside it do.

Defined results: null, empty and wordless pages give an empty text; unclosed
elements end with the page, but an unclosed menu, advert or other left-out
element hides nothing; of stretches with equal sums the first is taken.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import read_corpus

# Bound of the labelled sample that the weights are learned from.
LABELLED_PAGES = 512
# Score of tags that may stand anywhere in an article; not zero, so that the shorter of equal stretches is taken.
LEAST_COST = -1e-6

# Comments, elements whose content is no markup, declarations, tags, text.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
                    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|([^<]+|<)""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that hold no article text.
LEFT_OUT = frozenset("nav aside footer head noscript template svg select button iframe dialog menu".split())
# Words of a class, id or role that name such an element, unless it is wrapped around the article; so does a form.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs comment comments respond cookie cookies consent notice newsletter subscribe share sharing social "
    "related footer popup modal login search pagination".split())
# Words that may stand beside them in one name ("comment-list"); others give it another sense ("related-work").
NAME_PARTS = frozenset(
    "area articles bar block bottom box button buttons container content group header icons inner item items js left "
    "links list main outer page post posts right section site slot text title top unit widget wrap wrapper".split())
# Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = ("article", "main")


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Tags as (name, attributes, "") with a leading slash for end tags, and texts as ("", "", text)."""
    for match in _TOKEN.finditer(page):
        if match[3]:
            yield match[2] + match[3].lower(), match[4], ""
        elif match[5]:
            yield "", "", html.unescape(match[5])


def _ends(names: list[str]) -> dict[int, int]:
    """For each start tag that is closed, the place of its end tag."""
    open_tags: dict[str, list[int]] = {}
    ends = {}
    for i, name in enumerate(names):
        if name.startswith("/"):
            if open_tags.get(name[1:]):
                ends[open_tags[name[1:]].pop()] = i
        elif name and name not in VOID:
            open_tags.setdefault(name, []).append(i)
    return ends


def _left_out_name(name: str, attributes: str) -> bool:
    """Whether an element is a form or is named, by class, id or role, like those without article text."""
    if name == "form":
        return True
    for named in " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", named))
        if not LEFT_OUT_NAMES.isdisjoint(words) and words <= LEFT_OUT_NAMES | NAME_PARTS:
            return True
    return False


def _articles(parts: list[tuple[str, str, str]], ends: dict[int, int]) -> list[tuple[int, int]]:
    """Start and end of the innermost elements that mark an article, or of the whole page if there are none.

    Articles named like comments or teasers only count if they are the page's first.
    """
    starts, until = [], -1
    for i, (name, attributes, _) in enumerate(parts):
        if i > until and i in ends:
            if name in LEFT_OUT:
                until = ends[i]
            elif name in CONTENT and (not starts or name == "main" or not _left_out_name(name, attributes)):
                starts.append(i)
    inner = [(i, ends[i]) for i, after in zip(starts, [*starts[1:], len(parts)]) if after > ends[i]]
    return inner or [(-1, len(parts))]


def left_out(parts: list[tuple[str, str, str]], ends: dict[int, int], articles: list[tuple[int, int]]) -> list[bool]:
    """For each part of a page with these ``articles``, whether it lies in an element that holds no article text."""
    words = list(accumulate((len(text.split()) for _, _, text in parts), initial=0))

    def wrapper(i: int) -> bool:
        """Whether an element contains an article or most words of the one around it."""
        after = bisect_left(articles, (i,))
        if after < len(articles) and articles[after][0] < ends[i]:
            return True
        start, end = articles[after - 1] if after else (i, i)
        return ends[i] <= end and 2 * (words[ends[i]] - words[i]) > words[end] - words[max(start, 0)]

    hidden, until, content_until = [], -1, -1
    for i, (name, attributes, _) in enumerate(parts):
        if i > until and i in ends:
            outer_header = name == "header" and i > content_until
            if name in LEFT_OUT or outer_header or (name not in ("html", "body", *CONTENT)
                                                    and _left_out_name(name, attributes) and not wrapper(i)):
                until = ends[i]
            elif name in CONTENT:
                content_until = max(content_until, ends[i])
        hidden.append(i <= until)
    return hidden


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Scores of tags by name, and of a word under the empty name, from pages that mark their article."""
    inside, outside = Counter(), Counter()
    for page in pages:
        parts = list(tokens(page))
        ends = _ends([name for name, _, _ in parts])
        start = next((i for c in CONTENT for i, part in enumerate(parts) if part[0] == c and i in ends), None)
        if start is None:
            continue
        for i, (name, _, text) in enumerate(parts):
            (inside if start < i < ends[start] else outside)[name] += 1 if name else len(text.split())
    weights = {name: min(LEAST_COST, math.log((inside[name] + 1) / (outside[name] + 1))) for name in inside + outside}
    weights[""] = max(1.0, math.log((inside[""] + 1) / (outside[""] + 1)))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of a page's best-scoring stretch, blocks joined by single spaces."""
    parts = list(tokens(page or ""))
    ends = _ends([name for name, _, _ in parts])
    articles = _articles(parts, ends)
    free = left_out(parts, ends, articles)
    hidden = free.copy()
    for first, last in articles:
        if first >= 0:
            free[first:last + 1] = [True] * (last + 1 - first)
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    # A tag costs a word at most, and half a word if no labelled page has it.
    most, unknown = -weights[""], -weights[""] / 2
    for i, (name, _, text) in enumerate(parts):
        if name:
            total += LEAST_COST if free[i] else max(most, weights.get(name, unknown))
        elif not hidden[i]:
            total += weights[""] * len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, begin, end = total, start, i + 1
    pieces = (text if not name else "" if name.lstrip("/") in INLINE else " "
              for (name, _, text), skip in zip(parts[begin:end], hidden[begin:end]) if not skip or name)
    return " ".join("".join(pieces).split())


def fit_weights(pages: DataFrame, html_col: str = "html", sample: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights from at most ``sample`` pages that mark their article, the same ones in every run."""
    labelled = pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    hashed = labelled.withColumn("hash", F.xxhash64("html"))
    chosen = hashed.groupBy(F.pmod("hash", F.lit(sample)).alias("bucket")).agg(F.min("hash").alias("hash"))
    rows = hashed.join(chosen, "hash", "left_semi").dropDuplicates(["hash"]).select("html").collect()
    return learn_weights(row.html for row in rows)


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; a column of that name is replaced."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in column], pa.string())

    return pages.withColumn(text_col, extract(html_col))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page and its length in characters."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
