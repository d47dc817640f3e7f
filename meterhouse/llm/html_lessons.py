"""Generate training data for the block labeller without manual annotation.

Pages whose markup clearly identifies the article are labelled from that markup. Their texts are also
reused in many synthetic layouts with sparse or misleading markup hints, so that the labeller also
learns to use a block's words, links and neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from meterhouse.llm.html_blocks import Page
from meterhouse.llm.html_features import (
    MAIN_REGIONS,
    REGION_KEYWORDS,
    TAG_TO_REGION,
    infer_regions,
)

LabelledPage = tuple[Page, list[bool]]

# Synthetic boilerplate text for each page region.
_BOILERPLATE_PHRASES = {
    "menu": ["Home", "News", "About us", "Contact", "Next page", "Skip to content"],
    "header": ["The Daily Example", "Sign in", "Your source for news"],
    "footer": [
        "© 2020 Example. All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Powered by Example",
    ],
    "sidebar": ["Related articles", "Most read", "Archives", "You may also like"],
    "notice": [
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ],
    "advert": [
        "Advertisement",
        "Sponsored",
        "Buy now and save 50%!",
        "Click here for a free trial",
    ],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Search this site",
        "Log in or register",
    ],
    "sharing": ["Share this article", "Follow us", "Tags:", "Print"],
    "comments": [
        "Comments",
        "Leave a reply",
        "3 responses",
        "A reader says:",
        "Posted 2 days ago",
    ],
}
_REGION_TO_TAG = {region: tag for tag, region in reversed(TAG_TO_REGION.items())}
_GENERIC_CLASS_NAMES = ["", "", "box", "row", "wrapper", "container"]
# Article texts are prefixed with this private-use character during page generation.
_MARKER = "\ue000"


def self_labelled(page: Page) -> LabelledPage | None:
    """Return the page and its block labels if it has exactly one ``<article>`` outside boilerplate regions, else None."""
    states, num_articles = [(False, frozenset())], 0
    for element in page.elements[1:]:
        in_article, boilerplate_regions = states[element.parent]
        boilerplate_regions |= infer_regions(element) - MAIN_REGIONS
        is_article = element.tag == "article" and not boilerplate_regions
        if in_article and element.tag == "h1":
            boilerplate_regions -= {"header"}
        num_articles += is_article
        states.append((in_article or is_article, boilerplate_regions))
    labels = [states[block.element] == (True, frozenset()) for block in page.blocks]
    return (page, labels) if num_articles == 1 and any(labels) else None


class SyntheticPageGenerator:
    """Generates labelled pages from the given texts, using seeded random layouts."""

    def __init__(self, texts: Sequence[str], seed: int = 0) -> None:
        self._random = Random(seed)
        self._texts = [escape(text.replace(_MARKER, "?")) for text in texts]
        self._texts += [self._gibberish() for _ in range(len(texts) // 6 + 50)]
        self._tag_chance = self._name_chance = 1.0

    def lesson(self) -> LabelledPage:
        self._tag_chance, self._name_chance = self._pick(
            [(1, 0.3), (1, 1), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        )
        page = Page(self._page())
        labels = [_MARKER in block.text for block in page.blocks]
        page.blocks = [
            block._replace(text=block.text.replace(_MARKER, ""))
            for block in page.blocks
        ]
        return page, labels

    @property
    def _is_hinted(self) -> bool:
        """Whether every boilerplate region of the current page has an identifying tag or class name."""
        return self._name_chance > 0

    def _page(self) -> str:
        article = self._article() if self._chance(0.96) else ""
        if self._chance(0.05):
            return article
        body = self._some(0.15, "menu", "advert", "notice") + article
        body += self._some(0.3, "sharing", "advert", "sidebar", "comments", "form")
        if self._chance(0.5):
            body = self._wrap("content", body)
        body = (
            self._some(0.2, "sidebar") + body + self._some(0.3, "sidebar", "comments")
        )
        if self._chance(0.1):
            body = f'<div class="content with-sidebar">{body}</div>'
        page = (
            self._some(0.6, "header", "menu")
            + self._some(0.3, "notice", "advert")
            + body
        )
        page += (
            self._some(0.2, "advert", "form")
            + self._some(0.8, "footer")
            + self._some(0.15, "notice")
        )
        return self._pick(
            ["{}"] * 18 + ["<div>{}</div>"] * 6 + ["<form>{}</form>"]
        ).format(page)

    def _article(self) -> str:
        headline = self._pick(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]).format(
            _MARKER + self._words(12)
        )
        has_hints = self._is_hinted
        if has_hints and self._chance(0.2):
            headline = self._wrap("header", headline)
        body = "".join(
            self._passage()
            + self._some(
                0.025 * has_hints,
                "advert",
                "advert",
                "sidebar",
                "form",
                "notice",
                "sharing",
            )
            for _ in range(self._pick([1, 1, 2, 3, 4, 6, 8, 12, 25]))
        )
        if self._chance(0.3):
            wrapper_template = self._pick(
                [
                    '<div class="entry-content">{}</div>',
                    "<section>{}</section>",
                    "<div>{}</div>",
                ]
            )
            body = wrapper_template.format(body)
        trailing_boilerplate = self._some(
            0.15 * has_hints, "sharing", "footer", "comments", "menu"
        )
        article = headline + body + trailing_boilerplate
        return (
            self._wrap(self._pick(["article", "article", "content"]), article)
            if self._chance(0.88)
            else article
        )

    def _passage(self) -> str:
        def sample_text() -> str:
            return _MARKER + (
                self._pick(self._pick(list(_BOILERPLATE_PHRASES.values())))
                if self._chance(0.03)
                else self._text()
            )

        if self._chance(0.75):
            paragraph_template = self._pick(
                ["<p>{}</p>"] * 8 + ["<p>{} <a>{}</a></p>", "<div>{}</div>"]
            )
            return paragraph_template.format(sample_text(), self._words(3))
        wrapper_template, item_template = self._pick(
            [
                ("{}", "<h2>{}</h2>"),
                ("{}", "<h3>{}</h3>"),
                ("{}", "<h4>{}</h4>"),
                ("{}", "<pre>{}</pre>"),
                ("{}<hr>", "<hr>{}"),
                ("<ul>{}</ul>", "<li>{}</li>"),
                ("<ol>{}</ol>", "<li>{}</li>"),
                ("<dl>{}</dl>", "<dt>{0}</dt><dd>{0}</dd>"),
                ("<blockquote>{}</blockquote>", self._pick(["<p>{}</p>", "{}"])),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>"),
                ("<table><tbody>{}</table>", "<tr><th>{0}</th><td>{0}</td></tr>"),
            ]
        )
        items = (
            _MARKER + self._words(6) if self._chance(0.6) else sample_text()
            for _ in range(self._pick([1, 1, 2, 4]))
        )
        return wrapper_template.format("".join(map(item_template.format, items)))

    def _some(self, probability: float, *regions: str) -> str:
        """Render each boilerplate region with the given probability, in random order."""
        selected = [region for region in regions if self._chance(probability)]
        self._random.shuffle(selected)
        return "".join(
            self._wrap(region, self._surrounding(region)) for region in selected
        )

    def _surrounding(self, region: str) -> str:
        tag = self._pick(
            ["p", "div", "span", "h2", "h3", "h4"] + ["h1"] * 4 * (region == "header")
        )
        phrase = f"<{tag}>{self._pick(_BOILERPLATE_PHRASES[region])}</{tag}>"
        if self._is_hinted and self._chance(0.4 if region == "comments" else 0.2):
            return phrase * self._chance(0.4) + self._lookalike(region)
        if region == "comments":
            return (
                phrase * self._chance(0.6 if self._is_hinted else 1) + self._comments()
            )
        if region in ("menu", "sharing"):
            return phrase * self._chance(0.2) + self._links()
        templates = [
            "{}",
            "{}",
            "<p>{}</p>",
            "<p>{}</p>",
            '<div class="text">{}</div>',
            "<article><p>{}</article>",
        ]
        prose = "".join(
            self._pick(templates).format(self._text())
            for _ in range(self._pick([1, 1, 1, 2, 4]))
        )
        base_variants = [
            phrase,
            phrase + self._links(),
            self._links(),
            f"<a>{self._text()}</a>",
        ]
        return self._pick(
            base_variants
            + [prose, prose, prose, phrase + prose, prose + self._links()]
            * self._is_hinted
        )

    def _lookalike(self, region: str) -> str:
        """Generate hard negatives: passages that differ from article content only in their enclosing markup hints."""
        passages = "".join(
            self._passage() for _ in range(self._pick([1, 1, 2, 3]))
        ).replace(_MARKER, "")
        region_template = (
            f'<article class="{self._pick(REGION_KEYWORDS[region])}">{{}}</article>'
        )
        return self._pick(
            ["{}"] * 4
            + [region_template, "<article>{}</article>", '<div class="body">{}</div>']
        ).format(passages)

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        class_name = self._pick(["comment" * self._is_hinted, ""])
        author_template = self._pick(
            ["<div><a>{}</a> says:</div>", "<h4><a>{}</a></h4>"]
            + ["", "<b>{}</b>"] * self._is_hinted
        )
        body_template = self._pick(
            [
                "<p>{}</p>",
                "{}",
                '<div class="content"><p>{}</p></div>' if self._is_hinted else "{}",
            ]
        )
        return "".join(
            f'<{tag} class="{class_name}">{author_template.format(self._words(2))}{body_template.format(self._text())}</{tag}>'
            for _ in range(self._pick([1, 2, 3, 5, 10]))
        )

    def _links(self) -> str:
        wrapper_template, item_template = self._pick(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2
            + [("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        max_words = self._pick([1, 2, 8])
        links = (
            f"<a>{self._words(max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        )
        return wrapper_template.format("".join(map(item_template.format, links)))

    def _wrap(self, region: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element for the region, using the current page's tag and class hint probabilities."""
        has_tag = region in _REGION_TO_TAG and self._chance(self._tag_chance)
        has_name = self._chance(self._name_chance) if has_tag else self._is_hinted
        if region in MAIN_REGIONS and self._chance(0.2):
            has_name = False
        tag = (
            _REGION_TO_TAG[region]
            if has_tag
            else self._pick(["div"] * 6 + ["section", "section", "td"])
        )
        element = f'<{tag} class="{self._pick(REGION_KEYWORDS[region] if has_name else _GENERIC_CLASS_NAMES)}'
        if has_name and region not in MAIN_REGIONS and self._chance(0.15):
            element += "-" + self._pick(["post", "article", "main", "banner", "widget"])
        element += f'">{inner_html}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _text(self) -> str:
        return self._pick(self._texts)

    def _gibberish(self) -> str:
        """Generate random tokens to simulate languages missing from the sample."""
        return (
            " ".join(
                f"{self._random.getrandbits(16):x}"
                for _ in range(self._random.randint(8, 60))
            )
            + "."
        )

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._text().split(" ", max_words)[: self._random.randint(1, max_words)]
        )

    def _pick(self, options: Sequence):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
