"""Generate labelled synthetic web pages by embedding a known article in a random layout.

The main text is recorded during generation, so the labels are independent of the model's features. Layouts may
or may not use semantic HTML, have descriptive, opaque or no class names and ids, and embed adverts and comments
in the article. Article sections can have ids that resemble boilerplate names, and some sites wrap every article
block in a container, as page builders do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.tasks import rows_to_batches

# Common class names and ids by boilerplate role, in English, German, French, Spanish and Portuguese.
BOILERPLATE_NAMES = {
    "advert": """ad ads adv advert advertisement banner promo sponsor sponsored anzeige werbung pub publicite
        anuncio publicidad""",
    "comments": """comment comments discussion replies reply respond kommentar kommentare commentaires
        comentarios""",
    "footer": "contentinfo copyright disclaimer foot footer legal fusszeile impressum pied pie rodape",
    "form": "login newsletter search signup subscribe suche recherche buscar busca",
    "header": "header masthead topbar kopfzeile entete cabecera cabecalho",
    "links": "pager pagination recommended related share sharing social tags teilen partage compartir",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation toolbar navegacion",
    "notice": "alert consent cookie cookies gdpr modal notice popup hinweis aviso",
    "sidebar": "complementary side sidebar widget seitenleiste lateral",
}
ARTICLE_NAMES = "article body content entry main post story text artikel beitrag inhalt contenu contenido"
# Generic container names, modifier class prefixes, and names of article components, respectively.
_NEUTRAL_NAMES = "area bar block box col container inner item list page row section site wrap wrapper"
_MODIFIERS = "category format has is no tag theme topic type with"
_INSET_NAMES = "abstract author byline caption chapter code date example intro lead note quote summary"
# Names that page builders give to block wrappers, regardless of their content.
_BOX_NAMES = "block component element module widget"
_SEMANTIC_TAGS = {
    "advert": "aside div div",
    "comments": "div section",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "links": "aside div nav",
    "menu": "nav",
    "notice": "dialog div div",
    "sidebar": "aside",
}
_SYNTHETIC_WORDS = list(
    map("".join, product(["k", "v", "zr", "gl"], "aeiou", ["x", "mp", "ndo", "lith"]))
)
_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})


def generate_synthetic_pages(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Return ``count`` deterministic pages of synthetic words, with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = (seed for batch in batches for seed in batch["id"].to_pylist())
        return rows_to_batches(map(composed_page, seeds), _SCHEMA)

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from ``seed``."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.main_text)


class _SyntheticSite:
    """Page generator that follows a randomly sampled set of markup conventions."""

    def __init__(self, seed: int):
        self.draw, self.main_text = Random(seed), []
        self.is_semantic = self.chance(0.6)
        self.naming = self.one_of("telling telling telling opaque none")
        self.paragraph = self.draw.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        self.boxes = (
            self.box_names() if self.naming != "none" and self.chance(0.2) else {}
        )

    def page(self) -> str:
        """Generate a page, adding boilerplate before and after the article at each nesting level."""
        html = "" if self.chance(0.03) else self.article()
        density = self.draw.choice([0, 0.15, 0.3, 0.3])
        for level in range(self.draw.randint(1, 3)):
            before = self.some_clutter(
                "header menu notice advert sidebar", density if html else 0
            )
            after = self.some_clutter(
                "links comments advert sidebar form footer", density if html else 0
            )
            if html and self.chance(0.05):
                html = f"<table><tr><td>{before}</td><td>{html}</td></tr><tr><td>{after}</td></tr></table>"
            else:
                html = before + (html or self.clutter("menu")) + after
            if self.chance(0.5):
                tag = (
                    "main"
                    if self.is_semantic and not level and self.main_text
                    else "div"
                )
                html = self.element(
                    "form" if self.chance(0.03) else tag,
                    _NEUTRAL_NAMES,
                    html,
                    modified=True,
                )
        if (
            "<h1>" not in html
            and (self.is_semantic or self.naming == "telling")
            and self.chance(0.5)
        ):
            # Sites that use lower-level headings for articles reserve <h1> for the site name.
            tag = "header" if self.is_semantic else "div"
            html = (
                self.element(
                    tag, BOILERPLATE_NAMES["header"], f"<h1>{self.phrase(1, 3)}</h1>"
                )
                + html
            )
        return html

    def article(self) -> str:
        """Generate an article: an optional headline and lead, then blocks that may be in sections or a wrapper."""
        heading_tag = self.one_of("h1 h1 h1 h1 h1 h1 h2 h2 h3 none")
        head = (
            ""
            if heading_tag == "none"
            else self.boxed(
                f"<{heading_tag}>{self.kept(self.phrase(1, 10))}</{heading_tag}>"
            )
        )
        if self.chance(0.2):
            head += self.element(
                self.one_of("p div"), _INSET_NAMES, self.kept(self.sentences(30))
            )
        if head and self.chance(0.3):
            head = self.element(
                "header" if self.is_semantic else "div", "entry-header post-title", head
            )
        body = self.blocks(self.draw.choice([0, 1, 1, 2, 2, 3, 3, 5, 12]) or not head)
        body += self.several(self.section, 1, 3) if self.chance(0.35) else ""
        if self.chance(0.3):
            body = self.element("div", ARTICLE_NAMES, body)
        body += self.some_clutter(
            "links advert footer comments comments form", 0.2, is_inset=True
        )
        tag = "article" if self.is_semantic else "div"
        if heading_tag == "h1" and body.startswith("<p>") and self.chance(0.12):
            return head + self.element(tag, ARTICLE_NAMES, body, modified=True)
        return self.element(tag, ARTICLE_NAMES, head + body, modified=True)

    def section(self) -> str:
        """Generate an article section, optionally with a heading-style slug as its id or class."""
        tag = self.one_of("section section div" if self.is_semantic else "div")
        heading_tag = self.one_of("h2 h2 h3")
        heading = (
            f"<{heading_tag}>{self.kept(self.phrase(1, 6))}</{heading_tag}>"
            if self.chance(0.75)
            else ""
        )
        return f"<{tag}{self.slug()}>{heading}{self.blocks(self.draw.choice([1, 1, 1, 2, 5]))}</{tag}>"

    def blocks(self, count: int) -> str:
        """Generate ``count`` article blocks, occasionally interleaved with boilerplate."""
        roles = "advert advert links notice sidebar form"
        return "".join(
            self.boxed(self.block()) + self.some_clutter(roles, 0.03, is_inset=True)
            for _ in range(count)
        )

    def box_names(self) -> dict[bool, str]:
        """Return the wrapper class names for headings (``True``) and all other blocks (``False``)."""
        prefix = (
            f"{self.word()}-{self.one_of(_BOX_NAMES)}"
            if self.naming == "telling"
            else self.word()
        )
        return {is_heading: f"{prefix}-{self.word()}" for is_heading in (True, False)}

    def boxed(self, block: str) -> str:
        """Wrap the block in a ``<div>`` if the site uses block wrappers."""
        return (
            f"<div class={self.boxes[block.startswith('<h')]}>{block}</div>"
            if self.boxes
            else block
        )

    def block(self) -> str:
        """Generate a random article block, most often a paragraph."""

        def make_short_element(tag: str, attributes: str = "") -> str:
            return f"<{tag}{attributes}>{self.kept(self.phrase(1, 8))}</{tag}>"

        match self.draw.randrange(20):
            case 0 | 1:
                return make_short_element(self.one_of("h2 h2 h3 h4"), self.slug())
            case 2:
                tag = self.one_of("ul ol")
                items = self.several(
                    lambda: f"<li>{self.linked(self.phrase(1, 15))}", 1, 5
                )
                return f"<{tag}>{items}</{tag}>"
            case 3:
                rows = self.several(
                    lambda: f"<tr>{make_short_element(self.one_of('th td'))}{make_short_element('td')}</tr>",
                    1,
                    3,
                )
                return f"<table>{self.draw.choice([rows, f'<tbody>{rows}</tbody>'])}</table>"
            case 4:
                return f"<figure><img>{make_short_element('figcaption')}</figure>"
            case 5:
                return f"<dl>{make_short_element('dt')}{make_short_element('dd')}</dl>"
            case 6 | 7:
                text = self.draw.choice(["{}", "<p>{}</p>"]).format(
                    self.kept(self.sentences(40))
                )
                return self.element(
                    self.one_of("blockquote pre div details"), _INSET_NAMES, text
                )
        return self.paragraph.format(
            self.linked(self.sentences(self.draw.choice([4, 30, 80, 80, 300])))
        )

    def some_clutter(
        self, roles: str, probability: float, is_inset: bool = False
    ) -> str:
        """Generate boilerplate for each role with the given probability.

        Inside the article (``is_inset``), only roles that are identifiable from their markup are included.
        """

        def is_identifiable(role: str) -> bool:
            has_semantic_tag = self.is_semantic and role not in (
                "advert",
                "comments",
                "notice",
            )
            return (
                self.naming == "telling"
                or has_semantic_tag
                or role in ("links", "form")
            )

        sampled = [
            role
            for role in roles.split()
            if self.chance(probability) and (not is_inset or is_identifiable(role))
        ]
        return "".join(map(self.clutter, sampled))

    def clutter(self, role: str) -> str:
        """Generate a boilerplate element for the given role."""
        heading_tag = self.one_of("h2 h2 h3 h3 h4")
        heading = f"<{heading_tag}>{self.phrase(1, 3)}</{heading_tag}>" * self.chance(
            0.4
        )
        text = self.draw.choice(["{}", "<p>{}</p>"]).format(
            self.sentences(self.draw.choice([8, 20, 60]))
        )
        choices = {
            "advert": [text, text, text, self.link(12), text + self.link(3)],
            "comments": [heading + self.comments()],
            "footer": [text, self.phrase(1, 4), text + self.links()],
            "form": [
                f"{heading}{text}<input>",
                f"<label>{self.phrase(1, 4)}</label><input>",
            ],
            "header": [
                f"<h1>{self.phrase(1, 3)}</h1>{self.links() * self.chance(0.6)}",
                self.link(3) + text,
            ],
            "links": [heading + self.links(), self.link(12)],
            "menu": [self.links()],
            "notice": [text, f"{text}<button>OK</button>"],
            "sidebar": [
                text,
                heading + text,
                heading + self.links(),
                heading + text + self.links(),
            ],
        }
        tag = self.one_of(
            _SEMANTIC_TAGS[role] if self.is_semantic or role == "form" else "div"
        )
        return self.element(
            tag, BOILERPLATE_NAMES[role], self.draw.choice(choices[role])
        )

    def comments(self) -> str:
        """Generate a comment thread whose entries share one template."""
        template = self.draw.choice(
            ["<p>{1}</p>", "<div>{0}</div><p>{1}</p>", "<div><p>{1}</p></div>"]
        )
        if self.chance(0.7):
            tag = self.one_of("article div li" if self.is_semantic else "div li")
            template = self.element(
                tag,
                self.draw.choice([BOILERPLATE_NAMES["comments"], _NEUTRAL_NAMES]),
                template,
            )
        max_comments = self.draw.choice([1, 3, 10])
        return self.several(
            lambda: template.format(self.link(2), self.sentences(80)), 1, max_comments
        )

    def element(
        self, tag: str, names: str, inner_html: str, modified: bool = False
    ) -> str:
        """Build an element whose class or id, if any, is drawn from ``names`` or opaque, per the site's style."""
        if self.naming == "none" or (
            names not in BOILERPLATE_NAMES.values() and self.chance(0.4)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        parts = [self.one_of(names) if self.naming == "telling" else self.word()]
        if self.chance(0.3):
            parts.insert(
                self.draw.randrange(2),
                self.one_of(f"{_NEUTRAL_NAMES} {self.word()} main post"),
            )
        name = "-".join(parts)
        if modified and self.chance(0.4):
            name += self.several(
                lambda: f" {self.one_of(_MODIFIERS)}-{self.clutter_word()}", 1, 2
            )
        return f'<{tag} {"id" if " " not in name and self.chance(0.35) else "class"}="{name}">{inner_html}</{tag}>'

    def slug(self) -> str:
        """Return an id or class attribute with a heading-style slug, or an empty string.

        Headings can contain any word, so the slug may include boilerplate names.
        """
        words = [
            self.clutter_word() if self.chance(0.6) else self.word(),
            *self.phrase(1, 2).lower().split(),
        ]
        slug = "-".join(
            self.draw.sample(words, self.draw.choice([1, *[len(words)] * 9]))
        )
        is_misleading = (
            slug
            in f"{BOILERPLATE_NAMES['comments']} {BOILERPLATE_NAMES['advert']}".split()
        )
        attribute = "class" if "-" in slug and self.chance(0.15) else "id"
        return (
            f' {attribute}="{slug}"' if self.chance(0.7) and not is_misleading else ""
        )

    def clutter_word(self) -> str:
        return self.one_of(self.draw.choice(list(BOILERPLATE_NAMES.values())))

    def kept(self, text: str) -> str:
        """Swap the case of ``text``, record it as main text and return it.

        Swapping case keeps it distinct from all boilerplate without leaking the label, as features ignore case.
        """
        self.main_text.append(text.swapcase())
        return self.main_text[-1]

    def linked(self, text: str) -> str:
        """Record ``text`` as main text and return it, sometimes with its last few words wrapped in a link."""
        words = self.kept(text).split()
        num_link_words = self.draw.randint(1, 6)
        suffix_template = "<a href=/>{}</a>" if self.chance(0.2) else "{}"
        return " ".join(
            [
                *words[:-num_link_words],
                suffix_template.format(" ".join(words[-num_link_words:])),
            ]
        )

    def links(self) -> str:
        if self.chance(0.7):
            return f"<ul>{self.several(lambda: f'<li>{self.link(4)}</li>', 1, 5)}</ul>"
        return self.several(lambda: f"{self.link(2)} | ", 1, 6)

    def link(self, max_words: int) -> str:
        return f"<a href=/>{self.phrase(1, max_words)}</a>"

    def sentences(self, max_words: int) -> str:
        return self.phrase(1, max_words) + "." * self.chance(0.85)

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choices(
                _SYNTHETIC_WORDS, k=self.draw.randint(min_words, max_words)
            )
        ).capitalize()

    def word(self) -> str:
        return self.draw.choice(_SYNTHETIC_WORDS)

    def several(
        self, factory: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def one_of(self, options: str) -> str:
        return self.draw.choice(options.split())

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
