"""Connected components of a graph of any diameter."""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.skew import (
    ROWS_PER_TASK,
    MaterializedFrame,
    lookup_join,
    materialize_with_stats,
    get_setting,
)


def compute_component_labels(edges: DataFrame) -> MaterializedFrame:
    """Return a component ``label`` for each ``node`` that ``edges`` (``a``, ``b``) link to another.

    Each label is the ID of a node in the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each iteration maps every node to the member of its neighbourhood with the
    lowest hash, which removes a constant fraction of the nodes regardless of the graph's shape.
    Once no edges remain, the mappings are composed in reverse order.
    """
    mappings: list[MaterializedFrame] = []
    remaining_edges = materialize_with_stats(_deduplicate_edges(edges))
    while remaining_edges.n_rows or not mappings:
        n_partitions = _choose_num_partitions(remaining_edges)
        mapping = materialize_with_stats(
            _pick_representatives(remaining_edges.rows, seed=len(mappings)).coalesce(
                n_partitions
            )
        )
        mappings.append(mapping)
        contracted_edges = _relabel(
            _relabel(remaining_edges.rows, "a", mapping), "b", mapping
        )
        remaining_edges = materialize_with_stats(
            _deduplicate_edges(contracted_edges).coalesce(n_partitions)
        )

    labels = mappings.pop()
    while mappings:
        labels = materialize_with_stats(_relabel(mappings.pop().rows, "label", labels))
    return labels


def with_components(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID shared by rows whose nodes are connected by ``edges`` (``a``, ``b``)."""
    return _relabel(
        with_columns(df, component=node_column),
        "component",
        compute_component_labels(edges),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_num_partitions(edges: MaterializedFrame) -> int:
    """Scale the partition count down as the graph shrinks, to a minimum of one per core."""
    n_cores = edges.rows.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, edges.n_rows // get_setting(edges.rows, ROWS_PER_TASK) + 1)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    leader_expr = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS leader"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", leader_expr)
        .groupBy("node")
        .agg(*exprs(f"min_by(leader, xxhash64(leader, {seed})) AS label"))
    )


def _relabel(df: DataFrame, column: str, labels: MaterializedFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    label_lookup = labels._replace(
        rows=labels.rows.selectExpr(f"node AS {column}", "label AS _label")
    )
    labelled_df = lookup_join(df, label_lookup, [column], "left")
    return with_columns(labelled_df, **{column: f"coalesce(_label, {column})"}).drop(
        "_label"
    )
