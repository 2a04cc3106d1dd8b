"""Synthetic labelled training pages for the main-text extractor, based on common site layouts.

Crawled pages are unlabelled, so this module generates pages with known main text. The words are random
because the extractor uses only length, link, punctuation and markup features. Page sections appear in
many arrangements and are marked by semantic tags, class names, both or neither. Some names are
deliberately misleading, such as an article class that mentions comments or a section id that suggests a sidebar.
"""

import random

from annals.llm.dom import CUES, AMBIGUOUS_WORDS, STATE_WORDS

_SYLLABLES = "ka to mi ren sul o an ber li que dor es un pa".split()
_WRAPPER_NAMES = "page wrapper container row layout site has-sidebar with-ads content-sidebar-wrap nav-closed".split()


class SyntheticPage:
    """A page's ``html`` and ground-truth main ``text`` blocks, generated deterministically from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._main: list[str] = []
        self._tagged, self._named = self._random.choice(
            [(1, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0.5, 0.6), (0, 0)]
        )
        self._paragraph_tag = self._random.choice(["p"] * 7 + ["div", "br"])
        self.html = self._page()
        self.text = "\n".join(self._main)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, *optional_parts: tuple) -> str:
        builders = [
            build for probability, build in optional_parts if self._chance(probability)
        ]
        return "".join(
            build() for build in self._random.sample(builders, len(builders))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(
            "".join(self._random.choices(_SYLLABLES, k=self._random.randint(1, 4)))
            for _ in range(count)
        )

    def _prose(self, max_sentences: int) -> str:
        return self._some(
            lambda: self._words(1, 14) + self._random.choice(".....,!?") + " ",
            1,
            max_sentences,
        ).strip()

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        template = self._random.choice(
            ["<li>{}</li>", "<li>{}", "{} | ", "{} ", "<div>{}</div>"]
        )
        items = self._some(lambda: template.format(self._link(max_words)), 2, 7)
        return f"<ul>{items}</ul>" if template.startswith("<li") else items

    def _box(self, cue: str, inner_html: str, named: float = 0) -> str:
        tags, class_names = (names.split() for names in CUES[cue])
        use_semantic_tag = tags and self._chance(self._tagged)
        tag = (
            tags[0]
            if use_semantic_tag
            else self._random.choice(["div", "div", "section"])
        )
        use_semantic_class = self._chance(
            max(self._named, named, 0.9 * self._tagged * (tag in ("div", "section")))
        )
        inner_html = f"<div>{inner_html}</div>" if self._chance(0.15) else inner_html
        class_name = self._random.choice(class_names) if use_semantic_class else "box"
        class_name = (
            f"{class_name} {self._misleading_name()}"
            if cue == "content" and self._chance(0.2)
            else class_name
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _misleading_name(self) -> str:
        if self._chance(0.5):
            return f"{self._random.choice(AMBIGUOUS_WORDS)}-{self._words(1, 1)}"
        return f"{self._random.choice(STATE_WORDS)}-{self._random.choice(['comments', 'sidebar', 'ads'])}"

    def _inline_inset(self) -> str:
        tag = self._random.choice(["span", "ins"])
        attribute = self._random.choice(['class="ad"'] * 2 + ["hidden"])
        return (
            f"<{tag} {attribute}>{self._prose(self._random.choice([1, 1, 4]))}</{tag}>"
        )

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2, 4])):
            inner_html = f'<div class="{self._random.choice(_WRAPPER_NAMES) if self._named else "box"}">{inner_html}</div>'
        return inner_html

    def _blurb(self, max_sentences: int) -> str:
        return self._random.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(
            self._prose(max_sentences)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        template = self._random.choice(
            ["<div>{}</div>", "<div>{}</div>", "{}", "<h1>{}</h1>"]
        )
        site_name = template.format(
            self._random.choice([self._link(), self._words(1, 3)])
        )
        return self._box(
            "header",
            site_name
            + self._maybe(
                (0.3, lambda: self._blurb(1)), (0.6, self._menu), (0.2, self._form)
            ),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._blurb(self._random.choice([1, 2, 8]))
            + self._maybe((0.5, self._links)),
        )

    def _notice(self) -> str:
        return self._box(
            "notice",
            self._blurb(3)
            + self._maybe((0.5, self._link), (0.5, lambda: "<button>ok</button>")),
        )

    def _advert(self, named: float = 0) -> str:
        return self._box(
            "advert",
            self._blurb(self._random.choice([1, 2, 6]))
            + self._maybe((0.3, self._link)),
            named,
        )

    def _inset(self) -> str:
        return self._box(
            self._random.choice(["hidden", "notice", "sidebar", "advert", "advert"]),
            self._blurb(3),
            named=1,
        )

    def _form(self) -> str:
        return self._box(
            "form",
            self._maybe((0.5, lambda: self._blurb(2)))
            + f"<label>{self._words(1, 3)}</label><input>",
            0.7,
        )

    def _related(self) -> str:
        teasers = self._some(
            lambda: f"<div>{self._link(7)}{self._blurb(2)}</div>", 2, 4
        )
        return self._box(
            "related",
            self._maybe((0.6, self._heading))
            + (teasers if self._chance(0.25) else self._links(7)),
        )

    def _sidebar(self) -> str:
        about_section = (0.5, lambda: f"<div>{self._heading()}{self._blurb(5)}</div>")
        return self._box(
            "sidebar",
            self._maybe(
                about_section,
                (0.8, lambda: self._links(6)),
                (0.3, self._advert),
                (0.3, self._related),
            ),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        build_author = self._random.choice([self._link, lambda: self._words(1, 4)])
        class_name = "comment" if self._named and self._chance(0.7) else "box"
        max_sentences = self._random.choice([2, 4, 10])
        template = self._random.choice(
            ["<div>{}</div><p>{}</p>", "<b>{}</b><p>{}</p>", "<p>{} {}</p>"]
        )
        entries = self._some(
            lambda: f'<{tag} class="{class_name}">{template.format(build_author(), self._prose(max_sentences))}</{tag}>',
            1,
            7,
        )
        return self._box(
            "comment",
            self._maybe((0.6, self._heading))
            + entries
            + self._maybe((0.3, self._form)),
        )

    def _kept(self, tag: str, text: str, link_probability: float = 0) -> str:
        self._main.append(text)
        words = text.split()
        start = self._random.randrange(len(words))
        if self._chance(link_probability):
            end = start + self._random.randint(1, max(1, len(words) // 3))
            text = " ".join(
                [
                    *words[:start],
                    '<a href="/">',
                    *words[start:end],
                    "</a>",
                    *words[end:],
                ]
            )
        text += (
            f" {self._inline_inset()}"
            if link_probability and self._chance(0.04)
            else ""
        )
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _paragraph(self) -> str:
        return self._kept(
            self._paragraph_tag,
            self._prose(self._random.choice([1, 1, 3, 6, 6, 20])),
            0.2,
        )

    def _table_row(self) -> str:
        return (
            f"<tr>{self._some(lambda: self._kept('td', self._words(1, 3)), 2, 3)}</tr>"
        )

    def _section(self) -> str:
        section_id = self._misleading_name() if self._chance(0.3) else "part"
        return f'<section id="{section_id}">{self._paragraph()}{self._some(self._passage, 0, 4)}</section>'

    def _passage(self) -> str:
        random_value = self._random.random()
        if random_value < 0.07:
            return self._kept("h2", self._words(1, 8))
        if random_value < 0.11:
            return f"<ul>{self._some(lambda: self._kept('li', self._words(1, 14), 0.1), 2, 5)}</ul>"
        if random_value < 0.13:
            return f"<table>{self._some(self._table_row, 1, 3)}</table>"
        if random_value < 0.17:
            tag = self._random.choice(["blockquote", "pre", "figure"])
            return f"<{tag}>{self._paragraph()}</{tag}>"
        if random_value < 0.24:
            return self._random.choice(
                [self._inset, self._inset, self._related, self._inline_inset]
            )()
        return self._paragraph()

    def _article(self) -> str:
        title = (
            self._kept(self._random.choice(["h1"] * 8 + ["h2"]), self._words(1, 10))
            if self._chance(0.85)
            else ""
        )
        title = (
            f"<header>{title}</header>" if self._tagged and self._chance(0.2) else title
        )
        max_passages = self._random.choice([0, 2, 6, 12, 24])
        body = self._paragraph() + self._some(self._passage, 0, max_passages)
        if self._chance(0.2):
            body = f"<section>{body}</section>" + self._some(self._section, 1, 3)
        body = self._box("content", body) if self._chance(0.25) else body
        trailing_boilerplate = self._maybe(
            (0.2, self._related),
            (0.12, self._comments),
            (0.1 * self._tagged, self._footer),
            (0.1, self._form),
        )
        return self._box("content", title + body + trailing_boilerplate)

    def _page(self) -> str:
        top = self._maybe(
            (0.7, self._header),
            (0.6, self._menu),
            (0.35, self._notice),
            (0.35, self._advert),
        )
        article = self._article() if self._chance(0.97) else ""
        main_column = self._maybe((0.15, self._menu), (0.1, self._advert)) + article
        main_column += self._maybe((0.4, self._comments), (0.25, self._related))
        main_column = (
            self._box("content", main_column)
            if self._chance(0.3)
            else self._wrapped(main_column)
        )
        columns = [
            self._maybe((0.2, self._sidebar)),
            main_column,
            self._maybe((0.45, self._sidebar)),
        ]
        use_table_layout = self._chance(0.07)
        middle = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if use_table_layout
            else self._wrapped("".join(columns))
        )
        bottom = self._maybe(
            (0.85, self._footer),
            (0.15, self._notice),
            (0.15, self._form),
            (0.15, self._advert),
        )
        return f"<html><body>{self._wrapped(top + middle + bottom)}</body></html>"
