"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from eventfold.llm.tokens import tokenizer_file


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text, eos_id, name="word_bpe_49k.json"):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(as_bytes(ids))


def shingles(text, width):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def near_duplicate_groups(rows, width=4, min_jaccard_percent=80):
    """Return (doc_id, n_shingles, component_id, kept), comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    n_shared = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), n in n_shared.items():
        if (
            100 * n
            >= min_jaccard_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def bm25_top_k(rows, queries, k, k1=1.2, b=0.75):
    """Score every document and return each query's top k as (query_id, rank, doc_id, score)."""
    term_counts = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    doc_frequencies = Counter(term for _, counts in term_counts for term in counts)
    mean_length = sum(counts.total() for _, counts in term_counts) / len(rows)
    idf = {
        term: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5))
        for term, n in doc_frequencies.items()
    }
    hits = []
    for query_id, query in queries:
        query_terms, scored = set(terms(query)), []
        for doc_id, counts in term_counts:
            if matched_terms := query_terms & counts.keys():
                length_norm = k1 * (1 - b + b * counts.total() / mean_length)
                term_scores = (
                    idf[t] * counts[t] * (k1 + 1) / (counts[t] + length_norm)
                    for t in matched_terms
                )
                scored.append((doc_id, math.fsum(term_scores)))
        scored.sort(key=lambda hit: (-round(hit[1], 9), hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits
