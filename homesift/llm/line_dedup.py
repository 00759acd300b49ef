"""Removing blocks of lines that recur across a corpus, with built-in functions only.

Texts are cut into content-defined *chunks*, wherever a rolling hash of the last few lines'
hashes is a multiple of a small number. A block is therefore cut alike wherever it stands, and most
of a repeated one goes in whole chunks. Its ends share their chunks with other lines, so the chunks
that stay are searched again by their *pairs* of neighbouring non-blank lines.

Each chunk and each pair starts with the last line of the one before it. Any repeated block is thus
a chain of them, and is found whole whatever stands around it.
"""

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, let, with_columns, with_columns_evaluated_once
from homesift.llm.columns import (
    with_doc_key,
    restore_passthrough_columns,
    split_skewed_ids,
)
from homesift.operators.skew import JoinType, salted_join, saved

_LINES = r"split(text, '\n')"


def compute_line_chunks(
    docs: DataFrame, window_lines: int = 2, mean_lines: int = 3
) -> DataFrame:
    """The chunks and the pairs of each ``doc_key``, as a ``chunk`` and its ``chunk_hash``.

    A ``chunk`` is the lines from ``start`` up to ``stop``, counted from 0. The rolling hash covers
    ``window_lines`` lines, and ends a chunk at one non-blank line in ``mean_lines``. A pair has the
    chunk that holds it as its ``parent``; a chunk has none.
    """
    if not 1 <= window_lines <= 64 or mean_lines < 1:
        raise ValueError(
            "window_lines must lie between 1 and 64, and mean_lines be at least 1."
        )
    lines = with_columns_evaluated_once(
        with_doc_key(docs).filter("text IS NOT NULL"), lines=_LINES
    )
    hashed = with_columns_evaluated_once(
        lines.select("doc_key", "lines"),
        hashes="transform(lines, line -> xxhash64(line))",
        filled=r"filter(sequence(1, size(lines)), stop -> lines[stop - 1] RLIKE '\\S')",
    )
    is_cut = f"n IN (0, size(filled) - 1) OR pmod({_rolling_hash(window_lines)}, {mean_lines}) = 0"
    places = f"filter(sequence(0, size(filled) - 1), n -> {is_cut})"
    chunks = let("cuts", places, _chunks_between)
    chunk_hash = f"xxhash64({_slice_chunk('hashes', 'it.chunk')}, it.parent IS NULL)"
    described = f"struct(it.chunk, it.parent, {chunk_hash} AS chunk_hash)"
    return hashed.filter("size(filled) > 1").selectExpr(
        "doc_key", f"inline(transform({chunks}, it -> {described}))"
    )


def remove_repeated_chunks(
    docs: DataFrame, window_lines: int = 2, mean_lines: int = 3
) -> DataFrame:
    """Remove every chunk whose exact bytes are also an earlier chunk, and then every such pair.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. ``text``
    is replaced by the remaining lines, and each row gains ``removed_chunks``, the maximal removed
    runs (``start``, ``stop``), ``n_removed_lines``, and ``n_chunked_lines``, those of them that
    went in whole chunks. Only the last depends on the sizes of ``line_chunks``. Lines end at LF
    alone, and a line that recurs without a non-blank neighbour is never removed.

    Hashes select the candidates, so that only their bytes are shuffled and compared.

    A null text stays null, and a text that loses all its lines is empty. Rows without an id come
    last, and different texts under one id are ordered by their hash. Rows with equal id and text
    are one document, and each gets its result. Other columns are carried along, unless a result
    has their name. A text of any length is cut to its end, and no rows give no rows.
    """
    chunks = saved(compute_line_chunks(docs, window_lines, mean_lines))
    repeated = (
        chunks.groupBy("chunk_hash").count().filter("count > 1").select("chunk_hash")
    )
    candidates = saved(
        salted_join(chunks, repeated, ["chunk_hash"]).drop("chunk_hash").distinct()
    )

    ordinary, hot = (
        rows.drop("doc_id") for rows in split_skewed_ids(with_doc_key(docs))
    )
    # All uses of the texts read this one shuffle.
    ordinary = ordinary.repartition("doc_key")

    def texts_with(table: DataFrame, how: JoinType) -> DataFrame:
        spread = salted_join(hot, table, ["doc_key"], how)
        return ordinary.join(table, "doc_key", how).unionByName(spread)

    def repeats_among(listed: DataFrame) -> DataFrame:
        content = (
            rf"struct(chunk, array_join({_slice_chunk('lines')}, '\n') AS content)"
        )
        contents = let(
            "lines", _LINES, lambda _: f"transform(chunks, chunk -> {content})"
        )
        per_document = listed.groupBy("doc_key").agg(
            *exprs("collect_set(chunk) AS chunks")
        )
        firsts = (
            texts_with(per_document, "inner")
            .selectExpr("doc_key", f"inline({contents}) AS (chunk, content)")
            .groupBy("content")
            .agg(*exprs("min(struct(doc_key, chunk)) AS first"))
        )
        return listed.join(firsts.select("first.*"), ["doc_key", "chunk"], "left_anti")

    whole = repeats_among(candidates.filter("parent IS NULL"))
    gone = whole.selectExpr("doc_key", "chunk AS parent")
    pairs = candidates.filter("parent IS NOT NULL").join(
        gone, ["doc_key", "parent"], "left_anti"
    )
    verdicts = _merge_removed_runs(whole.unionByName(repeats_among(pairs)))
    removed = "coalesce(runs, array())"
    return restore_passthrough_columns(
        with_columns(
            texts_with(verdicts, "left"), doc_id="doc_key.id", removed=removed
        ),
        docs,
        text=f"if(size(removed) = 0, text, {let('lines', _LINES, _remaining_text_expr)})",
        removed_chunks="removed",
        n_removed_lines=_count_lines("removed"),
        n_chunked_lines="coalesce(n_chunked_lines, 0)",
    )


def _rolling_hash(window_lines: int) -> str:
    """The cyclic polynomial of the hashes of the lines up to the ``n``-th non-blank one."""
    terms = []
    for age in range(window_lines):
        line = f"coalesce(get(hashes, filled[n] - {age + 1}), 0L)"
        terms.append(
            f"(shiftleft({line}, {age}) | shiftrightunsigned({line}, {-age % 64}))"
        )
    return " ^ ".join(terms)


def _chunks_between(cuts: str) -> str:
    """The chunk from each cut to the next, and its pairs. Cuts count the non-blank lines.

    Blank lines at an end of the text get a further pair, so that they hide no repeat beside them.
    """

    def between(first: str, last: str) -> str:
        return _chunk_struct(f"filled[{first}] - 1", f"filled[{last}]")

    def entry(chunk: str, parent: str = _chunk_struct("0", "0")) -> str:
        return f"named_struct('chunk', {chunk}, 'parent', {parent})"

    whole = between(f"{cuts}[k]", "next")
    pairs = f"transform(sequence({cuts}[k], next - 1), n -> {entry(between('n', 'n + 1'), whole)})"
    family = f"concat(array({entry(whole, 'NULL')}), {pairs})"
    head = entry(_chunk_struct("0", "filled[1]"))
    tail = entry(_chunk_struct("element_at(filled, -2) - 1", "size(lines)"))
    return f"""concat(
        if(filled[0] > 1, array({head}), array()),
        flatten(transform(slice({cuts}, 2, size({cuts})), (next, k) -> {family})),
        if(element_at(filled, -1) < size(lines), array({tail}), array()))"""


def _chunk_struct(start: str, stop: str) -> str:
    return f"named_struct('start', {start}, 'stop', {stop})"


def _slice_chunk(array: str, chunk: str = "chunk") -> str:
    return f"slice({array}, {chunk}.start + 1, {chunk}.stop - {chunk}.start)"


def _merge_removed_runs(repeats: DataFrame) -> DataFrame:
    """Merge each document's repeated chunks and pairs into ``runs``, and count the former's."""
    listed = repeats.groupBy("doc_key").agg(
        *exprs(
            "sort_array(collect_list(chunk)) AS later",
            "sort_array(collect_list(if(parent IS NULL, chunk, NULL))) AS whole",
        )
    )
    n_chunked_lines = f"{_count_lines(_runs('whole'))} AS n_chunked_lines"
    return listed.selectExpr("doc_key", f"{_runs('later')} AS runs", n_chunked_lines)


def _runs(chunks: str) -> str:
    opening = f"filter({chunks}, (it, n) -> coalesce(it.start > get({chunks}, n - 1).stop, true))"
    closing = f"filter({chunks}, (it, n) -> coalesce(it.stop < get({chunks}, n + 1).start, true))"
    return f"zip_with({opening}, {closing}, (first, last) -> {_chunk_struct('first.start', 'last.stop')})"


def _count_lines(runs: str) -> str:
    return f"aggregate({runs}, 0, (total, run) -> total + run.stop - run.start)"


def _remaining_text_expr(lines: str) -> str:
    gaps = f"""zip_with(
        concat(array(0), removed.stop), concat(removed.start, array(size({lines}))),
        (low, high) -> slice({lines}, low + 1, high - low))"""
    return rf"array_join(flatten({gaps}), '\n')"
