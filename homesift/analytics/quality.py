"""Data quality reports that detect drift in the site's labels, terms and formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from homesift.functions.categories import has_greek, translate_terms
from homesift.functions.dates import month_start
from homesift.functions.sql import exprs, with_columns
from homesift.operators.cleaning import (
    count_conversions,
    date_conversions,
    with_amounts,
)
from homesift.operators.pages import deduplicate_fetches
from homesift.operators.skew import saved
from homesift.schemas import CATEGORY_FIELDS, SNAPSHOT_KEY
from homesift.wording import GREEK_VOCABULARY, Vocabulary

# Maps each part of an ad page that has its own selector to a column it populates.
_PAGE_PART_COLUMNS = {
    "price": "price",
    "heading": "name",
    "text": "description",
    "map": "coordinates",
}


def compute_extraction_health(records: DataFrame) -> DataFrame:
    """Compute the daily extraction rate of each page part from ``parse_ads`` output for fetched pages.

    Markup changes raise no errors: a selector silently stops matching and its rate drops.
    """
    extraction_flags = deduplicate_fetches(
        records.selectExpr(
            *SNAPSHOT_KEY,
            "reject_reason IS NULL AS paired",
            *(
                f"{column} IS NOT NULL AS {part}"
                for part, column in _PAGE_PART_COLUMNS.items()
            ),
        )
    )
    share_exprs = [
        f"avg(int({part})) AS {part}_share" for part in ("paired", *_PAGE_PART_COLUMNS)
    ]
    by_day = extraction_flags.groupBy(*exprs("date(fetched_at) AS fetch_day"))
    return by_day.agg(*exprs("count(*) AS n_pages", *share_exprs))


def find_unknown_labels(attributes: DataFrame) -> DataFrame:
    """Report unmapped labels in ``extract_ad_attributes`` output, with URL count and most common value."""
    unmapped = saved(
        attributes.filter("field IS NULL")
        .groupBy("label", "label_value", "url")
        .agg(*exprs("min(fetched_at) AS first_seen", "max(fetched_at) AS last_seen"))
    )
    label_stats = unmapped.groupBy("label").agg(
        *exprs(
            "count(DISTINCT url) AS n_urls",
            "min(first_seen) AS first_seen",
            "max(last_seen) AS last_seen",
        )
    )
    value_stats = (
        unmapped.groupBy("label", "label_value")
        .count()
        .groupBy("label")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "min_by(label_value, struct(-count, label_value)) AS top_value",
            )
        )
    )
    return label_stats.join(value_stats, "label").select(
        "label", "n_urls", "n_values", "first_seen", "last_seen", "top_value"
    )


def find_untranslated_values(
    records: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Find category values that still contain Greek after translating each distinct value once."""
    unpivoted = records.unpivot([], list(CATEGORY_FIELDS), "field", "raw_value")
    value_counts = (
        unpivoted.filter("raw_value IS NOT NULL").groupBy("field", "raw_value").count()
    )
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {translate_terms('raw_value', vocabulary.get(field, {}))}"
        for field in CATEGORY_FIELDS
    )
    translated = saved(
        with_columns(value_counts, translated_value=f"CASE field {when_clauses} END")
    )
    field_totals = translated.groupBy("field").agg(*exprs("sum(count) AS n_stated"))
    untranslated = translated.filter(has_greek("translated_value")).join(
        broadcast(field_totals), "field"
    )
    return untranslated.selectExpr(
        "field",
        "raw_value",
        "translated_value",
        "count AS n_records",
        "count / n_stated AS share",
    )


def compute_conversion_quality(
    records: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Count non-null values and type conversion failures per month for each typed field."""
    conversions = {
        "price": "stated_price",
        "area": "stated_area",
        "price_per_sqm": "unit_price",
        **count_conversions(vocabulary),
        **date_conversions(vocabulary),
    }
    stack_args = ", ".join(
        f"'{field}', {field} IS NOT NULL, if({conversion} IS NULL, {field}, NULL)"
        for field, conversion in conversions.items()
    )
    outcomes = with_amounts(records).selectExpr(
        f"{month_start('fetched_at')} AS month_start",
        f"stack({len(conversions)}, {stack_args}) AS (field, is_present, failure)",
    )
    n_present = "sum(if(is_present, count, 0))"
    n_failed = "sum(if(failure IS NULL, 0, count))"
    return (
        outcomes.groupBy("month_start", "field", "is_present", "failure")
        .count()
        .groupBy("month_start", "field")
        .agg(
            *exprs(
                "sum(count) AS n_records",
                f"{n_present} AS n_present",
                f"{n_failed} AS n_failed",
                f"try_divide({n_failed}, {n_present}) AS failed_share",
                "min_by(failure, struct(failure IS NULL, -count, failure)) AS top_failure",
            )
        )
    )
