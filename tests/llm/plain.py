"""Brute-force reference implementations that share no code with the operators under test."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import combinations, pairwise

import numpy as np
import xxhash


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    shingles = (" ".join(words[start : start + size]) for start in starts)
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_simhashes(fingerprints: Mapping[int, int]) -> dict[int, int]:
    return find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )


def find_benchmark_hits(
    texts: Mapping[int, str | None],
    items: Iterable[tuple[object, str | None]],
    size: int = 10,
) -> dict[int, dict]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)

    results, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ngram_item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results[doc_id] = {
            "n_words": len(words),
            "hit_words": sorted(hit_positions),
            "item_ids": item_ids,
        }
    return results


def remove_duplicate_substrings(
    texts: Mapping[int, str | None], size: int = 100
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"x" * size
            seen.add(data[start : start + size])
        results[doc_id] = {
            "removed": [
                {"start": m.start(), "stop": m.end()}
                for m in re.finditer(b"x+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


def get_non_blank_line_numbers(lines: list[str]) -> list[int]:
    return [line_no for line_no, line in enumerate(lines) if line.strip(" \t\r\v\f")]


def split_into_line_chunks(
    lines: list[str], window: int = 2, mean: int = 1, with_blank_ends: bool = True
) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64(line.encode(), 42).intdigest() for line in lines]
    non_blank = get_non_blank_line_numbers(lines)
    boundaries = []
    for line_no in non_blank:
        rolling_hash = 0
        for shift, line_hash in enumerate(
            reversed(hashes[max(0, line_no - window + 1) : line_no + 1])
        ):
            rolling_hash ^= (line_hash << shift | line_hash >> 64 - shift) % 2**64
        if (
            line_no in (non_blank[0], non_blank[-1])
            or (rolling_hash - (rolling_hash >> 63 << 64)) % mean == 0
        ):
            boundaries.append(line_no)
    chunks = [(first, last + 1) for first, last in pairwise(boundaries)]
    if not (chunks and with_blank_ends):
        return chunks
    return sorted({(0, chunks[0][1]), *chunks, (chunks[-1][0], len(lines))})


def find_duplicate_lines(
    texts: Mapping[int, str | None], **chunk_options: int
) -> dict[int, set[int]]:
    seen = set()
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        for start, stop in split_into_line_chunks(lines, **chunk_options):
            if (chunk := tuple(lines[start:stop])) in seen:
                removed[doc_id].update(range(start, stop))
            seen.add(chunk)
    return removed


def remove_duplicate_chunks(texts: Mapping[int, str | None]) -> dict[int, str | None]:
    def drop_lines(text: str, line_numbers: set[int]) -> str:
        return "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in line_numbers
        )

    return {
        doc_id: texts[doc_id] and drop_lines(texts[doc_id], lines)
        for doc_id, lines in find_duplicate_lines(texts).items()
    }


def get_shuffled_position(row_no: int, n_rows: int, seed: int) -> int:
    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    radix = next(2**bits for bits in range(1, 33) if 4**bits >= n_rows)
    left, right = divmod(row_no, radix)
    for round_no in range(6):
        left, right = (
            right,
            left ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_no)) % radix,
        )
    position = right * radix + left
    return (
        position if position < n_rows else get_shuffled_position(position, n_rows, seed)
    )


def iter_record_offsets(archive: bytes, is_compressed: bool) -> Iterator[int]:
    remaining = archive
    while remaining:
        yield len(archive) - len(remaining)
        if is_compressed:
            decompressor = zlib.decompressobj(wbits=31)
            decompressor.decompress(remaining)
            remaining = decompressor.unused_data
        else:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            remaining = remaining[
                int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4 :
            ]


def compute_posteriors(
    examples: list[tuple[str, str]], domains: list[str], text: str
) -> np.ndarray:
    def hash_tokens(document: str) -> list[int]:
        return [
            xxhash.xxh64(word.encode(), 42).intdigest() % 2**16
            for word in document.split()
        ]

    domain_texts = [
        [example for label, example in examples if label == domain]
        for domain in domains
    ]
    domain_counts = [Counter(hash_tokens(" ".join(texts))) for texts in domain_texts]
    smoothing = 0.5 * len(domains) / sum(map(Counter.total, domain_counts))
    tokens = hash_tokens(text)
    log_likelihoods = [
        sum(math.log(counts[token] / counts.total() + smoothing) for token in tokens)
        for counts in domain_counts
    ]
    unnormalized = np.exp(np.array(log_likelihoods) / math.sqrt(len(tokens))) * list(
        map(len, domain_texts)
    )
    return unnormalized / unnormalized.sum()


def fit_least_squares_rates(
    tokens: np.ndarray, targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Fit per-document sampling rates by coordinate descent, clipped to ``[0, max_rate]``."""
    rates = np.zeros(len(tokens))
    token_totals = tokens.sum(axis=0)
    for _ in range(500):
        for i, doc_tokens in enumerate(tokens):
            step = (
                (targets - rates @ tokens)
                @ (doc_tokens / token_totals)
                / (doc_tokens @ (doc_tokens / token_totals))
            )
            rates[i] = min(max(rates[i] + step, 0), max_rate)
    return rates


def rank_by_bm25(
    docs: Iterable[tuple], items: Iterable[tuple], k: int, k1: int, b: int
) -> list:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    doc_term_counts = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms: dict[object, set[str]] = {}
    for item_id, text in items:
        query_terms.setdefault(item_id, set()).update(tokenize(text))

    def score(terms: set[str], counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    rows = []
    for item_id, terms in query_terms.items():
        scored_docs = [
            (-score(terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        ]
        for rank, (neg_score, _, doc_id) in enumerate(sorted(scored_docs)[:k], start=1):
            if neg_score < 0:
                rows.append(
                    {
                        "item_id": item_id,
                        "rank": rank,
                        "doc_id": doc_id,
                        "score": -neg_score,
                    }
                )
    return rows
