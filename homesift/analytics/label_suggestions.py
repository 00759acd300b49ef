"""Suggest field mappings for unknown page labels, to handle labels renamed by the site.

Two signals identify a renamed label: its values resemble the field's, and the field is missing from
pages that have the label. A genuinely new label may show one signal, but rarely both.
"""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.functions.text import extract_all
from homesift.operators.skew import first_per_key, lookup_join, salted_join, saved
from homesift.schemas import SNAPSHOT_KEY

MIN_SCORE = 0.7


def suggest_fields(attributes: DataFrame) -> DataFrame:
    """Return the ``closest_field`` for each unknown label in the output of ``extract_ad_attributes``.

    ``value_similarity`` is the Bhattacharyya coefficient of the words and magnitudes in the values,
    ``vacancy`` is the share of the label's pages missing the field, and ``score`` is their product.
    ``suggested_field`` is the closest field if the score is at least ``MIN_SCORE``, otherwise null.
    """
    page_window = f"PARTITION BY {', '.join(SNAPSHOT_KEY)}"
    filled_expr = f"if(field IS NULL, sort_array(collect_set(field) OVER ({page_window})), NULL) AS filled"
    label_values = attributes.selectExpr("label", "field", "label_value", filled_expr)
    label_values = saved(
        label_values.groupBy(*label_values.columns).agg(*exprs("count(*) AS n"))
    )
    unmapped = label_values.filter("field IS NULL")

    field_tokens = _compute_token_shares(
        label_values.filter("field IS NOT NULL"), "field", "field_share"
    )
    similarities = (
        salted_join(
            _compute_token_shares(unmapped, "label", "label_share"),
            field_tokens,
            ["token"],
        )
        .groupBy("label", "field")
        .agg(
            *exprs("least(sum(sqrt(label_share * field_share)), 1) AS value_similarity")
        )
    )
    cooccurrences = unmapped.selectExpr("label", "n", "explode(filled) AS field")
    cooccurrence_counts = cooccurrences.groupBy("label", "field").agg(
        *exprs("sum(n) AS n_beside")
    )
    labels = unmapped.groupBy("label").agg(*exprs("sum(n) AS n_pages"))
    candidates = labels.join(similarities, "label", "left").join(
        cooccurrence_counts, ["label", "field"], "left"
    )
    candidates = with_columns(
        with_columns(
            candidates,
            vacancy="if(field IS NULL, NULL, 1 - nvl(n_beside, 0) / n_pages)",
        ),
        score="coalesce(value_similarity * vacancy, 0)",
    )
    return first_per_key(candidates, ["label"], ["score DESC", "field"]).selectExpr(
        "label",
        "n_pages",
        f"if(score >= {MIN_SCORE}, field, NULL) AS suggested_field",
        "field AS closest_field",
        "value_similarity",
        "vacancy",
        "score",
    )


def _compute_token_shares(
    label_values: DataFrame, group_col: str, share_col: str
) -> DataFrame:
    """Compute each token's relative frequency per group. Numbers are bucketed by magnitude."""
    words = extract_all("label_value", r"[0-9]+|\p{L}+", 0)
    token = "if(word < ':', '#' || floor(4 * log1p(double(word))), word)"
    tokens = label_values.selectExpr(
        group_col, "n", f"explode(transform({words}, word -> {token})) AS token"
    )
    counts = saved(tokens.groupBy(group_col, "token").agg(*exprs("sum(n) AS n")))
    totals = counts.groupBy(group_col).agg(*exprs("sum(n) AS total"))
    return lookup_join(counts, totals, [group_col]).selectExpr(
        group_col, "token", f"n / total AS {share_col}"
    )
