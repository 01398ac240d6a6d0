"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces one line per text block, with blank lines at container boundaries. Text lengths
are summed over a sliding window of lines. A text region starts where the sum rises and ends where it drops to
zero, and the article is selected from these regions. Link text has zero weight, as does boilerplate that the
page marks as menus, ads, comments and so on.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopsignal.llm.frames import map_text_batches

# Matches comments, raw-text elements, declarations and tags. An unterminated match extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*.?true|\shidden(?![^\s=])""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by their role in extraction. All other tags are treated as inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div fieldset main section td".split()
)
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _PARAGRAPH_TAGS | _CONTAINER_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar widget".split()
)
# Matches a complete class, id or role name that indicates article content.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:[-_]?(?:article|body|content|entry|main|post|story|text))+(?![\w-])"
)
# Captions that identify boilerplate sections with no descriptive class, id or role.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"[\W\d]*(?:advertisement|(?:reader )?comments?|leave a \w+|related(?: \w+)?|replies|share this|sponsored)[\W\d]*",
    re.IGNORECASE,
)
_LONGEST_CAPTION, _LONGEST_ADVERT = 40, 300
_COPYRIGHT_PREFIXES = ("©", "&copy;", "&#169;", "Copyright ©", "Copyright &copy;")

# Score multipliers for a region under the headline, inside an element marked as the article, or under a subheading.
_UNDER_HEADLINE = 8
_IN_ARTICLE = 4
_UNDER_SUBHEADING = 2


@dataclass(frozen=True)
class LineBlockConfig:
    """``window`` is the window size in lines; ``surge`` is the window sum, in characters, that qualifies a region."""

    window: int = 2
    surge: int = 80


def _has_boilerplate_prefix(leading_text: str) -> bool:
    is_caption = len(
        leading_text
    ) <= _LONGEST_CAPTION and _BOILERPLATE_CAPTION_PATTERN.fullmatch(leading_text)
    return bool(is_caption) or leading_text.startswith(_COPYRIGHT_PREFIXES)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    names: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None
    depth: int = 0
    is_leaf: bool = True
    is_furniture: bool = False
    is_header: bool = False
    has_headline: bool = False
    has_text: bool = False
    ends_in_link: bool = False
    weight: int = 0

    def kind(self) -> tuple:
        return self.parent, self.tag, self.names

    def resembles(self, other: _Element) -> bool:
        return self.kind() == other.kind()

    def is_named_article(self) -> bool:
        return self.tag not in _BOILERPLATE_TAGS and bool(
            _ARTICLE_NAME_PATTERN.search(self.names)
        )

    def looks_like_article(self) -> bool:
        return (
            self.is_named_article()
            or self.tag == "form"
            or (self.has_headline and self.tag != "header")
        )

    def heads_article(self) -> bool:
        """Return whether this is an article header rather than a site header."""
        if not self.is_header:
            return False
        parent = self.parent
        has_article_name = bool(
            _ARTICLE_NAME_PATTERN.search(self.names.replace("-header", ""))
        )
        return (
            has_article_name
            or self.article is not None
            or parent.tag in ("main", "section")
            or parent.is_named_article()
        )

    def with_wrappers(self) -> _Element:
        """For a paragraph, return its outermost wrapper below the top level that contains no other text."""
        element = self
        while (
            self.tag == "p"
            and element.parent.depth > 1
            and element.parent.weight == element.weight > 0
        ):
            element = element.parent
        return element


@dataclass(slots=True, eq=False)
class _Line:
    """A text block with its non-link length and the number of container boundaries since the previous line."""

    text: str
    weight: int
    block: _Element
    distance: int


class _TextRegion:
    """Consecutive lines of text with their total weight and peak window sum."""

    def __init__(self, peak: int, lines: list[_Line]) -> None:
        self.peak = peak
        self.lines = lines
        self.weight = sum(line.weight for line in lines)

    def heaviest_block(self) -> _Element:
        return max(self.lines, key=lambda line: line.weight).block

    def prominence(self) -> int:
        first_block = self.lines[0].block
        block = self.heaviest_block()
        if block.article is not None or block.container.is_named_article():
            return _IN_ARTICLE
        return (
            _UNDER_SUBHEADING
            if first_block.tag == "h2" and first_block.container is block.container
            else 1
        )


class _PageParser:
    """Lenient single-pass HTML parser that splits markup into text runs, each linked to its element."""

    def __init__(self, markup: str) -> None:
        root = _Element("", "")
        root.block = root.container = root
        self._elements = []
        self._open = [root]
        self._open_tags = {}
        self._runs: list[tuple[int, str, _Element, bool, int]] = []
        self._line, self._shallowest = 0, 0
        parts = _MARKUP_PATTERN.split(markup)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            self._add(text)
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add(parts[-1])

    def _add(self, text: str) -> None:
        if text:
            element = self._open[-1]
            is_link = self._open_tags.get("a", 0) > 0
            self._runs.append((self._line, text, element, is_link, self._shallowest))
            self._shallowest = element.depth
            length = len(text.strip())
            container = element.container
            element.weight += 0 if is_link else length
            if length:
                if (
                    not container.has_text
                    and container.parent
                    and _has_boilerplate_prefix(text.strip())
                ):
                    container.is_furniture |= (
                        not is_link
                        and container.tag != "article"
                        and element.block.tag != "h1"
                    )
                container.has_text, container.ends_in_link = True, is_link

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
            self._end(self._open[-1].block.tag)
        if tag == "a":
            self._end(tag)
        if tag == "br":
            self._add("<br>")
        self._line += is_block
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or not is_block
            and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if tag == "a" and "href" not in attributes.lower():
            return
        parent = self._open[-1]
        is_container = tag in _CONTAINER_TAGS
        names = " ".join(_NAME_ATTR_PATTERN.findall(attributes))
        element = _Element(
            tag,
            names,
            parent,
            depth=parent.depth + is_container,
            has_headline=tag in ("h1", "main"),
        )
        element.block = element if is_block else parent.block
        element.container = element if is_container else parent.container
        element.article = element if tag == "article" else parent.article
        parent.block.is_leaf &= not is_block
        tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
        element.is_header, has_boilerplate_name = (
            tag == "header" or "header" in tokens,
            bool(tokens & _BOILERPLATE_NAMES),
        )
        element.is_furniture = (
            has_boilerplate_name
            or tag in _BOILERPLATE_TAGS
            or tag in _CONTROL_TAGS
            or bool(_HIDDEN_PATTERN.search(attributes))
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        self._line += tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        remaining_open = self._open_tags.get(tag, 0) - 1
        while self._open_tags.get(tag, 0) > max(remaining_open, 0):
            self._open_tags[self._open.pop().tag] -= 1
        self._shallowest = min(self._shallowest, self._open[-1].depth)

    def _mark_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, except from article-like elements with most of the text."""
        for element in reversed(self._elements):
            element.parent.weight += element.weight
            element.parent.has_headline |= element.has_headline
        total_weight = self._open[0].weight
        for element in self._elements:
            parent = element.parent
            wraps_article = (
                2 * element.weight > total_weight and element.looks_like_article()
            )
            is_article_heading = element.tag in _HEADING_TAGS and parent.heads_article()
            inherits_boilerplate = (
                parent.parent if is_article_heading else parent
            ).is_furniture
            element.is_furniture = (
                inherits_boilerplate or element.is_furniture and not wraps_article
            )

    def lines(self) -> list[_Line]:
        """Return the page's non-boilerplate text blocks. Two consecutive ``<br>`` tags also end a block."""
        self._mark_furniture()
        lines, prev_depth, min_depth = [], 0, 0
        for _, group in groupby(self._runs, lambda run: run[0]):
            runs = list(group)
            min_depth = min(min_depth, *(run[4] for run in runs))
            runs = [run for run in runs if not run[2].is_furniture]
            plain_chars = sum(
                len(text.strip())
                for _, text, _, is_link, _ in runs
                if not is_link and text != "<br>"
            )
            link_chars = sum(
                len(text.strip()) for _, text, _, is_link, _ in runs if is_link
            )
            for paragraph in re.split(r"<br>\s*<br>", "".join(run[1] for run in runs)):
                decoded = html.unescape(
                    _OVERLONG_CHARREF_PATTERN.sub(
                        "\ufffd", paragraph.replace("<br>", " ")
                    )
                )
                if text := " ".join(decoded.split()):
                    block = runs[0][2].block
                    is_title = block.tag == "h1" and (
                        block.article is not None or block.container.weight > 0
                    )
                    is_link = link_chars > 4 * plain_chars and not is_title
                    weight = (
                        0
                        if is_link
                        else max(
                            1,
                            len(text) * plain_chars // max(1, plain_chars + link_chars),
                        )
                    )
                    lines.append(
                        _Line(
                            text,
                            weight,
                            block,
                            prev_depth + block.depth - 2 * min_depth,
                        )
                    )
                    prev_depth = min_depth = block.depth
        return lines


def _count_blank_lines(previous: _Line, line: _Line) -> int:
    """Count container boundaries between two lines, unless they only separate paragraphs or table cells."""
    blocks = previous.block, line.block
    if all(block.is_leaf for block in blocks) and line.block.with_wrappers().resembles(
        previous.block.with_wrappers()
    ):
        return 0
    prev_container, container = (
        (block.parent if block.is_leaf and block.tag == "td" else block).container
        for block in blocks
    )
    return 0 if prev_container is container else line.distance


def _find_text_regions(
    lines: list[_Line], config: LineBlockConfig
) -> list[_TextRegion]:
    """Group lines into regions over which the sliding window sum stays above zero."""
    spaced_lines: list[_Line | None] = []
    for previous, line in zip([None, *lines], lines):
        spaced_lines += [None] * (
            _count_blank_lines(previous, line) if previous else 0
        ) + [line]
    padding = [0] * config.window
    prefix_sums = list(
        accumulate(
            [*padding, *(line.weight if line else 0 for line in spaced_lines), *padding]
        )
    )
    window_sums = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[config.window :])
    ]
    regions = []
    for is_text, group in groupby(
        zip(window_sums, spaced_lines), lambda entry: entry[0] > 0
    ):
        if is_text:
            region_sums, region_lines = zip(*group)
            regions.append(
                _TextRegion(
                    max(region_sums),
                    [line for line in region_lines if line and line.weight],
                )
            )
    return regions


def _find_headline(
    regions: list[_TextRegion],
) -> tuple[_Line | None, _TextRegion | None]:
    """Return the ``h1`` with the most text under it and that text's region, preferring one inside an ``article``."""
    candidates = [
        (line, next_region if line is region.lines[-1] else region)
        for region, next_region in zip(regions, [*regions[1:], regions[-1]])
        for line in region.lines
        if line.block.tag == "h1"
    ]
    return max(
        candidates,
        key=lambda pair: (pair[0].block.article is not None, pair[1].weight),
        default=(None, None),
    )


def _select_main_region(
    regions: list[_TextRegion], headline_region: _TextRegion | None, threshold: int
) -> _TextRegion:
    """Return the highest-scoring region whose boosted peak reaches ``threshold``.

    An unboosted region's score is halved if its container has similar siblings, as in a comment thread.
    """
    boosts = {
        region: _UNDER_HEADLINE if region is headline_region else region.prominence()
        for region in regions
    }
    kind_counts = Counter(
        container.kind()
        for container in {region.heaviest_block().container for region in regions}
    )

    def score_region(region: _TextRegion) -> float:
        is_repeated = (
            boosts[region] == 1
            and kind_counts[region.heaviest_block().container.kind()] > 1
        )
        return region.weight * (0.5 if is_repeated else boosts[region])

    return max(
        (region for region in regions if boosts[region] * region.peak >= threshold),
        key=score_region,
    )


def _article(regions: list[_TextRegion], threshold: int) -> tuple[set[_Line], _Element]:
    """Return the article's lines and the container of the main region's highest-weight line."""
    headline, headline_region = _find_headline(regions)
    if headline and (article := headline.block.article):
        clipped_regions = (
            _TextRegion(
                region.peak,
                [line for line in region.lines if line.block.article is article],
            )
            for region in regions
        )
        regions = [region for region in clipped_regions if region.lines]
        headline, headline_region = _find_headline(regions)
    threshold = min(threshold, max(region.peak for region in regions))
    main_region = _select_main_region(regions, headline_region, threshold)
    main_block = main_region.heaviest_block()
    main_container = main_block.container
    is_section = (
        main_container.tag == "section"
        or main_container.depth > 1
        and headline
        and headline.block.container is main_container.parent
    )

    def is_article_region(region: _TextRegion) -> bool:
        allow_siblings = region.peak >= threshold and (
            is_section or main_container.names
        )
        return any(
            line.block.container is main_container
            or (line is headline and main_region is headline_region)
            or (
                main_block.article is not None
                and line.block.article is main_block.article
            )
            or (
                allow_siblings
                and line.block.container.resembles(main_container)
                and line.block.tag not in _HEADING_TAGS
            )
            for line in region.lines
        )

    return {
        line for region in regions if is_article_region(region) for line in region.lines
    }, main_container


def extract_article_text(
    markup: str, config: LineBlockConfig = LineBlockConfig()
) -> str:
    """Return a page's article blocks in order, joined by blank lines and with character references decoded.

    The main region is the highest-scoring one that reaches the ``surge`` threshold, with a boost for regions
    marked up as article content. Other regions are included if they share its container (e.g. after an ad) or
    are sibling sections. If no region reaches ``surge``, the highest window sum is used as the threshold.

    Between the article's first and last lines, link-only paragraphs are kept, and small containers that end
    in a link are dropped as ads.
    """
    lines = _PageParser(markup).lines()
    if not (regions := _find_text_regions(lines, config)):
        return ""
    article_lines, main_container = _article(regions, config.surge)
    indices = [index for index, line in enumerate(lines) if line in article_lines]

    def should_keep(line: _Line) -> bool:
        container = line.block.container
        if line not in article_lines:
            return (
                container is main_container
                and line.block.parent is not None
                and line.block.parent.weight > 0
            )
        is_small = container.weight < min(
            _LONGEST_ADVERT, main_container.weight - container.weight
        )
        return not (
            container.tag == "div"
            and container.parent is main_container
            and container.ends_in_link
            and is_small
        )

    return "\n\n".join(
        line.text for line in lines[indices[0] : indices[-1] + 1] if should_keep(line)
    )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Apply ``extract_article_text`` to each row's full ``html``, adding ``text`` and ``n_chars`` (in code points).

    Runs in a single pass with no shuffle, in time linear in the page length. Null or empty pages, and pages
    without an article, produce an empty string. Ties between regions go to the first. Duplicate rows are
    preserved, existing columns with the output names are replaced, and empty input produces empty output.
    """

    def extract_batch(html_column: pa.Array) -> list:
        raw_pages = html_column.cast(pa.large_binary()).to_pylist()
        texts = [
            extract_article_text(
                (page or b"").decode("utf-8-sig", errors="replace"), config
            )
            for page in raw_pages
        ]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return map_text_batches(
        pages, extract_batch, "text string, n_chars long", col("html").cast("string")
    )
