"""The main text of web pages.

The standard library's parser streams a page's tags and text. Text is gathered
into lines, one for each block element, along with the number of tags that each line
took. A line's text-to-tag ratio tells prose from menus and link lists: the ratios
are smoothed along the page with a Gaussian, and regions with at least half of their
text on lines that reach the threshold are content and are kept whole. Each container
is a region, an ``article`` is a single one.

The page's own hints narrow this down. Elements that are never article text
(navigation, footers, scripts and so on) are skipped. If an article is among the
content, the rest of the page is not; the same holds for ``main``. Forms and elements
with a telling class, such as ``comments``, are skipped too, unless they hold the
article or all of the page's prose. Inline elements are never skipped for their class.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.tables import read_shared

#: Lines over which the ratios are smoothed (the Gaussian's standard deviation).
SMOOTHING = 1.0

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
CONTAINERS = set("aside div section td table ul ol dl body".split())
DROPPED = set(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "audio video menu dialog".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search form alert dialog menu menubar".split())
#: Classes and ids of block elements that are not part of the article.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsored promo banner menu navbar navigation breadcrumb "
    "breadcrumbs sidebar footer masthead cookies cookie-banner cookie-notice consent gdpr notice popup modal overlay "
    "newsletter subscribe login comments comments-area comment-list disqus respond replies share sharing social related "
    "related-posts recommended pagination pager toolbar search".split()
)
COMMENT_NAMES = {"comment", "comments", "reply", "related"}
#: Characters of prose in skipped forms and named elements that make them the page's content if it has no other.
LEAST_WRAPPED = 200
KEPT, DOUBTFUL, NEVER = range(3)
PAGE, MAIN, ARTICLE = range(3)
#: An open element that the start of the same kind of element closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}


def _names(attributes: dict[str, str | None]) -> set[str]:
    return set(f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split())


class PageLines(HTMLParser):
    """Lines of text: (text, tags, whether to skip it, region, whether in the page, its main part or an article)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, int, int, int]] = [("", KEPT, 0, PAGE)]  # tag, skipped, region, part
        self.text: list[str] = []
        self.tags = self.regions = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, *self.open[-1][1:]))
            self.tags = 0
        self.text = []

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all in it; an inline tag closes nothing around its block."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += self.open[-1][1] != NEVER
        if tag in BLOCKS:
            self.end_line()
            if self.open[-1][0] != "p" and any(o[0] == "p" for o in self.open[-4:]):
                self.close_element("p")
            elif self.open[-1][0] == "p":
                self.open.pop()
            if self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
                self.open.pop()
            if tag == "body":
                del self.open[1:]
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, skipped, region, part = self.open[-1]
        given = dict(attrs)
        names, role = _names(given), given.get("role") or ""
        if tag == "article" and not names & COMMENT_NAMES:
            skipped, own = skipped if skipped == NEVER else KEPT, ARTICLE
        elif tag == "main" or role == "main":
            skipped, own = skipped if skipped == NEVER else KEPT, MAIN
        else:
            own = PAGE
            if tag in DROPPED or tag == "article" or role in DROPPED_ROLES or "hidden" in given or (tag == "header" and part != ARTICLE):
                skipped = max(skipped, DOUBTFUL if tag == "form" else NEVER)
            elif tag in BLOCKS and tag not in ("body", "html") and names & DROPPED_NAMES:
                skipped = max(skipped, DOUBTFUL)
        if part != ARTICLE and (own or tag in CONTAINERS):
            self.regions += 1
            region = self.regions
        self.open.append((tag, skipped, region, max(part, own)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash closes nothing

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] != NEVER:
            self.text.append(data)


def smooth(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian means along ``values``; at the ends only what is there counts."""
    reach = min(int(3 * deviation), len(values) - 1)
    weight = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    sums, weights = (np.convolve(x, weight)[reach : reach + len(values)] for x in (values, np.ones(len(values))))
    return sums / weights


def main_text(html: str | None) -> str:
    """The blocks of a page's content regions, one on each line; empty text if there are none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = [line for line in page.lines if line[2] == KEPT]
    if not lines and sum(len(line[0]) for line in page.lines) >= LEAST_WRAPPED:
        lines = page.lines
    if not lines:
        return ""
    ratio = smooth(np.array([len(text) / max(tags, 1) for text, tags, _, _, _ in lines]))
    threshold = ratio.mean() / 2
    size, dense, part = Counter(), Counter(), {}
    for (text, _, _, region, its_part), its_ratio in zip(lines, ratio):
        size[region] += len(text)
        dense[region] += len(text) * (its_ratio >= threshold)
        part[region] = its_part
    content = [r for r in size if 2 * dense[r] >= size[r]] or [max(dense, key=dense.get)]
    inner = max(part[r] for r in content)
    content = {r for r in content if part[r] == inner}
    return "\n".join(text for text, _, _, region, _ in lines if region in content)


def extract_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_col`` in place of ``html_col``.

    Every row stays, in any number of copies; a missing or empty page, and one
    without content, has an empty text. A column already named ``text_col`` is
    replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), text_col.lower())]
    source = pages.select(*kept, F.col(html_col).alias(text_col))

    def extracted(batches):
        for batch in batches:
            at = batch.num_columns - 1
            texts = pa.array([main_text(h.as_py()) for h in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return source.mapInArrow(extracted, source.schema)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_shared(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
