"""Parse HTML pages into trees of block elements and text blocks, and extract per-node features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Tags and class, id or role attribute keywords that indicate an element's purpose.
CUES = {
    "content": (
        "article main",
        "article main content post entry story body text prose",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    "header": ("header", "header masthead banner topbar logo branding hdr"),
    "footer": (
        "footer address",
        "footer contentinfo copyright colophon legal foot ftr",
    ),
    "sidebar": ("aside", "sidebar side aside widget widgets complementary rail"),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall disclaimer",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo adslot adsbygoogle",
    ),
    "comment": (
        "",
        "comment comments reply replies discussion disqus responses respond",
    ),
    "related": (
        "",
        "related share sharing social recommended recommendations trending popular tags teaser",
    ),
    "form": ("form fieldset", "form search newsletter subscribe signup login"),
    "hidden": ("", "hidden"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "list": ("ul ol li dl dt dd", ""),
    "table": ("table tr td th caption", ""),
    "quote": ("blockquote pre figure figcaption", ""),
    "mention": ("", ""),
}

# Names like ``has-comments`` or ``side-effects`` are false positives: they mention a page section without being
# one. They contain either a state word or an ambiguous cue word followed by a word unrelated to layout.
STATE_WORDS = "has with without no is tag category closed enabled disabled".split()
AMBIGUOUS_WORDS = """side rail foot legal social search popular related share sharing trending recommended form notice
    alert discussion responses reply skip logo branding dialog advertising consent copyright""".split()
LAYOUT_WORDS = """area bar block bottom box buttons col column container icons inner item items left links list panel
    posts articles right row section slot top wrap wrapper""".split()

_CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUES)}
_BOILERPLATE_MASK = _CUE_BITS["title"] - _CUE_BITS["menu"]
_TAG_CUES = {
    tag: _CUE_BITS[cue] for cue, (tags, _) in CUES.items() for tag in tags.split()
}
_WORD_CUES = {
    word: _CUE_BITS[cue] for cue, (_, words) in CUES.items() for word in words.split()
}

_BLOCK_TAGS = {*_TAG_CUES, "div", "section", "center", "details", "summary", "hgroup"}
# These inline elements become separate nodes if they are ads or hidden.
_INLINE_TAGS = {
    "a",
    "b",
    "em",
    "font",
    "i",
    "ins",
    "label",
    "small",
    "span",
    "strong",
    "sup",
}
_INSET_MASK = _CUE_BITS["advert"] | _CUE_BITS["hidden"]
_NON_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "select",
    "textarea",
    "button",
}
# Each start tag implicitly closes the innermost open element if that element has one of the listed tags.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[A-Za-z/!][^>]*)?\Z")
_PUNCTUATION = ".,!?。，"


class _Inset(NamedTuple):
    """An open ad or hidden inline element, with its ``depth`` and the count of same-tag elements open inside it."""

    tag: str
    cues: int
    depth: int
    nested: int


_NO_INSET = _Inset("", 0, 0, 0)


class Forest(HTMLParser):
    """Parse a batch of pages into a flat node list, with parents before children. Each root is its own parent.

    Each row of ``nodes`` holds: parent, depth, cues, character count, link character count, punctuation count.
    ``blocks`` maps leaves to their text. ``lines`` holds the ``(leaf, text)`` runs of each block, which has one
    leaf unless it contains an ad or hidden inline element. Missing end tags are inferred; unmatched ones are ignored.
    """

    def __init__(self, pages: list[str]):
        super().__init__()
        self.nodes: list[tuple[int, ...]] = []
        self.blocks: dict[int, str] = {}
        self.lines: list[list[tuple[int, str]]] = []
        self.roots: list[int] = []
        for html in pages:
            self._read(html)

    def _read(self, html: str) -> None:
        root = len(self.nodes)
        self.roots.append(root)
        self.nodes.append((root, 0, 0, 0, 0, 0))
        self._open, self._open_tags = [("", root)], Counter()
        self._parts, self._linked, self._link_depth, self._muted = [], 0, 0, 0
        self._inset = _NO_INSET
        truncated_tag = _TRUNCATED_TAG_PATTERN.match(html, max(html.rfind("<"), 0))
        self.reset()
        self.feed(
            (html[: truncated_tag.start()] if truncated_tag else html)
            .removeprefix("\ufeff")
            .replace("<![", "<!")
        )
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _NON_TEXT_TAGS:
            self._muted += 1
            self._push(tag, self._open[-1][1])
        elif self._muted:
            return
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(
                tag,
                self._add(
                    _TAG_CUES.get(tag, 0)
                    | _extract_attribute_cues(attributes)
                    | self._inset.cues
                ),
            )
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _INLINE_TAGS:
            if tag == self._inset.tag:
                self._inset = self._inset._replace(nested=self._inset.nested + 1)
            elif not self._inset.cues and (
                cues := _extract_attribute_cues(attributes) & _INSET_MASK
            ):
                self._inset = _Inset(tag, cues, len(self._open), 0)
            if tag == "a" and any(name == "href" for name, _ in attributes):
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._inset.tag and not self._muted:
            self._inset = (
                self._inset._replace(nested=self._inset.nested - 1)
                if self._inset.nested
                else _NO_INSET
            )
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            if tag in _BLOCK_TAGS:
                self._end_block()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._parts.append((self._inset.cues, data))
            self._linked += (
                len(data.strip()) if self._link_depth and not self._inset.cues else 0
            )

    def _add(self, cues: int, *counts: int) -> int:
        self.nodes.append(
            (self._open[-1][1], len(self._open), cues, *(counts or (0, 0, 0)))
        )
        return len(self.nodes) - 1

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._muted -= tag in _NON_TEXT_TAGS
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._inset.depth:
            self._inset = _NO_INSET
        return tag

    def _end_block(self) -> None:
        if self._parts:
            leaves = {}
            for cues in sorted({cues for cues, _ in self._parts}):
                if text := " ".join(
                    "".join(
                        [data for part_cues, data in self._parts if part_cues == cues]
                    ).split()
                ):
                    link_chars = 0 if cues else min(self._linked, len(text))
                    leaves[cues] = self._add(
                        cues, len(text), link_chars, sum(map(text.count, _PUNCTUATION))
                    )
                    self.blocks[leaves[cues]] = text
            if leaves:
                self.lines.append(
                    [
                        (leaves.get(cues, len(self.nodes) - 1), data)
                        for cues, data in self._parts
                    ]
                )
            self._parts, self._linked = [], 0


def _extract_attribute_cues(attributes: list) -> int:
    cues = 0
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            for token in value.split():
                cues |= _extract_name_cues(token)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in (value or "").replace(" ", "")
        ):
            cues |= _CUE_BITS["hidden"]
    return cues


def _extract_name_cues(name: str) -> int:
    words = [word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(name)]
    cues = 0
    for word in _WORD_CUES.keys() & words:
        is_topic = (
            word in AMBIGUOUS_WORDS
            and words[-1] not in _WORD_CUES
            and words[-1] not in LAYOUT_WORDS
        )
        is_mention = _WORD_CUES[word] & _BOILERPLATE_MASK and (
            is_topic or any(other in STATE_WORDS for other in words)
        )
        cues |= (
            _CUE_BITS["mention"]
            if is_mention and word != "hidden"
            else _WORD_CUES[word]
        )
    return cues


class Tree:
    """Array representation of a ``Forest``, with bottom-up and top-down aggregation."""

    def __init__(self, forest: Forest):
        self.parent, self.depth, self.cues, self.chars, self.linked, self.marks = (
            np.array(forest.nodes, np.int64).T
        )
        self.root = np.repeat(forest.roots, np.diff([*forest.roots, len(self.parent)]))
        order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[
            1:
        ]

    def up(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of its descendants."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def down(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate each node's value with those of its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def features(self) -> np.ndarray:
        """Build one feature row per node: text densities, own and inherited cues, position and sibling statistics."""
        parent = self.parent
        root = self.root
        cues = self.cues
        num_nodes = len(self.parent)
        is_leaf = (self.chars > 0).astype(np.int64)
        has_parent = self.depth > 0
        chars, link_chars, punct_counts, block_counts, subtree_sizes = map(
            self.up, (self.chars, self.linked, self.marks, is_leaf, np.ones(num_nodes))
        )
        link_density = _safe_ratio(link_chars, chars)
        page_share = _safe_ratio(chars - link_chars, (chars - link_chars)[root])
        subtree_cues = self.up(cues, np.bitwise_or)

        # A wrapper such as class="has-sidebar" contains the title or article, so its boilerplate cues do not propagate.
        outside_boilerplate = (
            self.down(np.where(page_share > 0.5, 0, cues), np.bitwise_or)
            & _BOILERPLATE_MASK
            == 0
        )
        landmarks = self.up(np.where(outside_boilerplate, cues, 0), np.bitwise_or) & (
            _CUE_BITS["title"] | _CUE_BITS["content"]
        )
        is_wrapper = (
            (page_share > 0.5)
            & (landmarks > 0)
            & (cues & (_CUE_BITS["comment"] | _CUE_BITS["hidden"]) == 0)
        )
        is_wrapper &= (landmarks & _CUE_BITS["title"] > 0) | (
            subtree_cues[root] & _CUE_BITS["title"] == 0
        )
        inherited_cues = self.down(
            np.where(is_wrapper, cues & ~_BOILERPLATE_MASK, cues), np.bitwise_or
        )
        is_clean = inherited_cues & _BOILERPLATE_MASK == 0

        # Score each container by the prose in its paragraphs; the top-scoring container is likely the article.
        own_prose_chars = np.where(is_clean, self.chars - self.linked, 0)
        prose_chars = self.up(own_prose_chars)
        container = np.where(subtree_sizes[parent] > 2, parent, parent[parent])
        content_score = np.bincount(container, own_prose_chars, num_nodes)
        content_score = _safe_ratio(
            content_score, self.up(content_score, np.maximum)[root]
        )
        clean_subtree_cues = self.up(np.where(is_clean, cues, 0), np.bitwise_or)
        has_title = clean_subtree_cues & _CUE_BITS["title"] > 0
        title_subtree_share = self.down(
            np.where(has_title, _safe_ratio(subtree_sizes, subtree_sizes[root]), 1.0),
            np.minimum,
        )

        def sum_preceding(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[root]

        order = np.lexsort(
            (has_parent, np.where(has_parent, parent, -1 - np.arange(num_nodes)))
        )
        has_prev = np.append(
            False, (parent[order][1:] == parent[order][:-1]) & has_parent[order][:-1]
        )
        prev_sibling = np.full(num_nodes, -1)
        next_sibling = np.full(num_nodes, -1)
        prev_sibling[order[has_prev]], next_sibling[order[np.roll(has_prev, -1)]] = (
            order[np.roll(has_prev, -1)],
            order[has_prev],
        )
        sibling_counts = np.bincount(parent, has_parent, num_nodes)[parent]
        # Siblings with the same subtree size and cues are treated as list entries, such as comments or teasers.
        structure_key = (
            parent * 64 + np.minimum(subtree_sizes, 63).astype(np.int64)
        ) << len(CUES) | cues
        _, group_ids, group_sizes = np.unique(
            structure_key, return_inverse=True, return_counts=True
        )
        repeat_counts = np.where(block_counts > 1, group_sizes[group_ids], 0)

        columns = [
            *(
                is_leaf,
                self.depth,
                chars,
                block_counts,
                link_density,
                page_share,
                is_wrapper,
                is_clean,
            ),
            *(
                _safe_ratio(chars, subtree_sizes),
                _safe_ratio(chars, block_counts),
                _safe_ratio(punct_counts, chars),
                _safe_ratio(prose_chars, chars),
            ),
            *(
                _safe_ratio(prose_chars, prose_chars[root]),
                _safe_ratio(prose_chars, prose_chars[parent]),
                link_density[parent],
                link_density[container],
            ),
            *(
                content_score,
                content_score[container],
                self.up(content_score, np.maximum),
                self.down(content_score, np.maximum),
            ),
            *(
                has_title,
                has_title[parent],
                has_title[container],
                has_title[root],
                title_subtree_share,
            ),
            *(
                sum_preceding(cues & _CUE_BITS["title"] > 0),
                _safe_ratio(sum_preceding(own_prose_chars), prose_chars[root]),
                _safe_ratio(sum_preceding(is_leaf), block_counts[root]),
            ),
            *(
                sibling_counts,
                repeat_counts,
                self.down(repeat_counts, np.maximum),
                _safe_ratio(chars, chars[parent]),
                _safe_ratio(chars, block_counts)[container],
            ),
            *(
                np.append(values, -1)[sibling]
                for values in (chars, link_density, content_score)
                for sibling in (prev_sibling, next_sibling)
            ),
            *(
                cues & _BOILERPLATE_MASK > 0,
                cues & _CUE_BITS["content"] > 0,
                subtree_cues & _CUE_BITS["title"] > 0,
            ),
            *(
                clean_subtree_cues & _CUE_BITS["content"] > 0,
                clean_subtree_cues[root] & _CUE_BITS["content"] > 0,
            ),
            self.down(np.where(is_clean, cues, 0), np.bitwise_or) & _CUE_BITS["content"]
            > 0,
            *(inherited_cues & bit > 0 for bit in _CUE_BITS.values()),
        ]
        return np.stack(columns, axis=1, dtype=np.float32, casting="unsafe")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
