"""Site configuration: URL patterns and the HTML selectors for each part of an ad."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from homesift.wording import GREEK_LABELS, GREEK_VOCABULARY, Labels, Vocabulary


@dataclass(frozen=True)
class Selector:
    """Matches elements that have one of the space-separated ``tags`` and pass all class filters.

    ``any_class`` requires at least one of the listed classes, ``exact_classes`` requires exactly
    those classes in order, and ``class_contains`` requires a substring of the class attribute.
    """

    tags: str
    any_class: str = ""
    exact_classes: str = ""
    class_contains: str = ""


@dataclass(frozen=True)
class SiteProfile:
    """The layout of one site. The defaults describe the Greek real estate classifieds site."""

    base_url: str = "https://ads.example"
    index_path: str = "/category/katoikies"
    # A printf format string that takes the region and the page number.
    index_query: str = "pref=%d&page=%d&ads-per-page=100"
    page_parameter: str = "page"

    card: Selector = Selector("article", class_contains="classi-list-item")
    # The element within a card that contains its link; None to search the whole card.
    card_body: Selector | None = Selector("div", any_class="classi-list-item-body")
    card_link: Selector = Selector("a", any_class="image-content")

    table_cell: Selector = Selector("td", any_class="title value")
    attribute_list: Selector = Selector("dl", any_class="attribute")
    list_cell: Selector = Selector("dt dd")

    heading: Selector = Selector("h1")
    text_block: Selector = Selector("div", exact_classes="classi-text mrg-top-md")
    paragraph: Selector = Selector("p")
    # Zero-based index; the first paragraph of the block is its caption.
    description_paragraph: int = 1
    map_button: Selector = Selector("a", exact_classes="btn btn-secondary")
    map_path: str = "/maps/place/"

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "SiteProfile":
        """Build a profile from a mapping, such as parsed JSON. Nested mappings become selectors."""
        return cls(
            **{
                name: Selector(**value) if isinstance(value, Mapping) else value
                for name, value in config.items()
            }
        )


@dataclass(frozen=True)
class SiteRules:
    """The layout, field labels and vocabulary needed to extract listings from a site."""

    site: SiteProfile = field(default_factory=SiteProfile)
    labels: Labels = field(default_factory=lambda: GREEK_LABELS)
    vocabulary: Vocabulary = field(default_factory=lambda: GREEK_VOCABULARY)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "SiteRules":
        """Build the rules from a mapping, using defaults for missing keys."""
        return cls(**{**config, "site": SiteProfile.from_dict(config.get("site", {}))})


DEFAULT_RULES = SiteRules()
DEFAULT_SITE = DEFAULT_RULES.site
