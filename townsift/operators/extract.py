"""Extract offer counts, list items and job cards from DataFrames of web pages.

Each function parses a page once and preserves the other columns. The optional ``key`` names the column
to deduplicate pages on. Deduplication runs after parsing, when a row is a small fraction of the
size of its HTML, so the HTML itself is never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import digits_to_int, strip_text, urn_id
from townsift.sources.markup import Field, Selection, select_markup

# CSS selectors for the job site's offer count, results list and card fields.
OFFER_COUNT_SELECTOR = "span.results-context-header__job-count"
RESULTS_LIST_SELECTOR = "ul.jobs-search__results-list"
CARD_FIELDS = {
    "id": Field("div.base-card", "data-entity-urn"),
    "title": Field("h3.base-search-card__title"),
    "company": Field("h4.base-search-card__subtitle"),
    "location": Field("span.job-search-card__location"),
    "url": Field("a.base-card__full-link", "href"),
}


@dataclass(frozen=True)
class CardLayout:
    """Selectors for a site's cards and their fields. Every ``li`` in the first ``container`` is a card.

    Text fields are stripped and attributes are not. The ``id`` field is parsed from a URN.
    """

    container: str = RESULTS_LIST_SELECTOR
    fields: Mapping[str, Field] = field(default_factory=lambda: dict(CARD_FIELDS))

    def only(self, *names: str) -> Self:
        """Return a copy of the layout that extracts only the given fields."""
        return replace(self, fields={name: self.fields[name] for name in names})

    @property
    def selection(self) -> Selection:
        """The ``Selection`` that extracts this layout's cards from a page."""
        return Selection("li", self.fields, self.container)

    def value(self, card: Column, name: str) -> Column:
        """Return the cleaned value of an extracted card's field."""
        raw = card[name] if self.fields[name].attribute else strip_text(card[name])
        return urn_id(raw) if name == "id" else raw

    def explode(self, pages: DataFrame, items_col: str) -> DataFrame:
        """Explode an array of extracted cards into one row per card, with ``pos`` and the card's fields."""
        passthrough_cols = pages.drop(items_col).columns
        cards = pages.select(
            *passthrough_cols, F.posexplode(items_col).alias("pos", "card")
        )
        return cards.select(
            *passthrough_cols,
            "pos",
            *(self.value(F.col("card"), name).alias(name) for name in self.fields)
        )


JOB_CARDS = CardLayout()


def offer_counts(
    pages: DataFrame,
    html_col: str = "html",
    selector: str = OFFER_COUNT_SELECTOR,
    key: str | None = None,
) -> DataFrame:
    """Add ``offers``, the offer count shown on each page.

    It is 0 if the element is missing, and null if its text cannot be parsed as a number, so that a
    parse failure is not mistaken for an empty search.
    """
    parsed = select_markup(pages, html_col, offers=_count_selection(selector))
    return _deduplicate_by_key(
        parsed.withColumn("offers", _parse_offer_count(F.col("offers"))), key
    )


def extract_list_items(
    pages: DataFrame,
    html_col: str = "html",
    container: str | None = None,
    key: str | None = None,
    first: int | None = None,
) -> DataFrame:
    """Return one ``(pos, text)`` row per ``li`` in the page or its first ``container``, including nested items.

    ``first`` limits the items per page, and text extraction is skipped for the rest.
    """
    parsed = _deduplicate_by_key(
        select_markup(
            pages, html_col, items=Selection("li", {"text": Field()}, container, first)
        ),
        key,
    )
    items = parsed.select(
        *pages.drop(html_col).columns, F.posexplode("items.text").alias("pos", "text")
    )
    return items.withColumn("text", strip_text(F.col("text")))


def limit_items_per_page(items: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` items or cards of each page."""
    return items.where(F.col("pos") < n)


def job_cards(
    pages: DataFrame,
    html_col: str = "html",
    layout: CardLayout = JOB_CARDS,
    key: str | None = None,
) -> DataFrame:
    """Return one row per card, with a zero-based ``pos`` and nulls for missing fields. Duplicate cards are kept."""
    return layout.explode(
        _deduplicate_by_key(
            select_markup(pages, html_col, items=layout.selection), key
        ),
        "items",
    )


def extract_page_cards(
    pages: DataFrame,
    html_col: str = "html",
    layout: CardLayout = JOB_CARDS,
    with_offers: bool = False,
) -> DataFrame:
    """Return one row per page, with its ``cards`` as an array and optionally its ``offers``."""
    selections = {"cards": layout.selection} | (
        {"offers": _count_selection(OFFER_COUNT_SELECTOR)} if with_offers else {}
    )
    cards = F.transform(
        "cards",
        lambda card: F.struct(*(layout.value(card, n).alias(n) for n in layout.fields)),
    )
    parsed = select_markup(pages, html_col, **selections).withColumn("cards", cards)
    return (
        parsed.withColumn("offers", _parse_offer_count(F.col("offers")))
        if with_offers
        else parsed
    )


def distinct_ids(cards: Column) -> Column:
    """Return the distinct non-null job IDs in an array of cards."""
    return F.array_distinct(F.array_compact(cards["id"]))


def cards_per_page(
    pages: DataFrame,
    html_col: str = "html",
    layout: CardLayout = JOB_CARDS,
    key: str | None = None,
) -> DataFrame:
    """Count each page's ``cards`` and distinct ``jobs``. Pages with no cards are kept."""
    counts = {
        "cards": F.size("cards").cast("bigint"),
        "jobs": F.size(distinct_ids(F.col("cards"))).cast("bigint"),
    }
    return _deduplicate_by_key(
        extract_page_cards(pages, html_col, layout.only("id")).withColumns(counts), key
    )


def _count_selection(selector: str) -> Selection:
    return Selection(selector, {"text": Field()}, first=1)


def _parse_offer_count(elements: Column) -> Column:
    return F.when(F.size(elements) == 0, 0).otherwise(
        digits_to_int(F.get(elements, 0)["text"])
    )


def _deduplicate_by_key(df: DataFrame, key: str | None) -> DataFrame:
    return df.dropDuplicates([key]) if key else df
