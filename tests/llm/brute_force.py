"""Brute-force reference implementations of the corpus queries."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import regex
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import ascii_lower, extract_words
from tidemark.llm.queries import TOKENIZER
from tidemark.llm.tokenizer import tokenizer_path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card_number(text):
    digits = _extract_digits(text)[::-1]
    luhn_digits = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits)]
    return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_identifier_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _terms(text):
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text):
        yield "".join(char.lower()[0] for char in match[0]), *match.span()


def _entity_key(kind, raw_value):
    if kind == "ip":
        return kind, *map(int, raw_value.split("."))
    return (
        (kind, raw_value.lower())
        if kind == "email"
        else (kind, *_extract_digits(raw_value))
    )


def find_revealing_terms(texts, max_disclosure=0.95):
    """Return the terms that reveal an entity, checking every term-entity pair."""
    texts, docs_by_term, docs_by_entity = set(texts), defaultdict(set), defaultdict(set)
    for doc_index, text in enumerate(texts):
        for term, _, _ in _terms(text):
            docs_by_term[term].add(doc_index)
            docs_by_term[f"{term[0]}*"].add(doc_index)
        for kind, start, end in find_identifier_spans(text):
            docs_by_entity[_entity_key(kind, text[start:end])].add(doc_index)

    def reveals_entity(term_docs, entity_docs):
        posterior = (len(term_docs & entity_docs) - 1) / len(term_docs)
        prior = len(entity_docs) / len(texts)
        return posterior > prior and posterior >= prior ** (1 - max_disclosure)

    return {
        term
        for term, term_docs in docs_by_term.items()
        if any(
            reveals_entity(term_docs, entity_docs)
            for entity_docs in docs_by_entity.values()
        )
    }


def _format_spans(spans):
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def personal_data_spans(rows, max_disclosure=0.95):
    revealing_terms = find_revealing_terms(
        (row["text"] or "" for row in rows), max_disclosure
    )
    for row in rows:
        spans = find_identifier_spans(row["text"])
        term_spans = [
            ("term", start, end)
            for term, start, end in _terms(row["text"] or "")
            if term in revealing_terms
            and all(
                end <= pii_start or pii_end <= start for _, pii_start, pii_end in spans
            )
        ]
        counts = Counter(kind for kind, _, _ in spans)
        yield {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": counts[kind] for kind in _IDENTIFIERS},
            "base_sha256": sha256(_format_spans(spans)),
            "spans": _format_spans(spans + term_spans),
        }


def bpe_round_trip(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        }


def source_mix(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(extract_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])
    for row in rows:
        yield {
            "doc_id": row["doc_id"],
            "size": len(extract_words(row["text"])),
            "source_size": sizes[row["source"]],
            "target": float(targets[row["source"]]),
        }


def find_repeated_word_positions(rows, ngram_size=13):
    """Yield each row's words and the positions covered by n-grams seen in an earlier document."""
    tokenized_docs = [(row["doc_id"], extract_words(row["text"])) for row in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized_docs):
        for i in range(len(words) - ngram_size + 1):
            first_doc_ids.setdefault(tuple(words[i : i + ngram_size]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - ngram_size + 1)
        repeat_starts = [
            i
            for i in starts
            if first_doc_ids[tuple(words[i : i + ngram_size])] < doc_id
        ]
        yield words, {i + offset for i in repeat_starts for offset in range(ngram_size)}


def repeated_passages(rows):
    for row, (words, removed_positions) in zip(
        rows, find_repeated_word_positions(rows)
    ):
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "kept_sha256": sha256(deduplicated_text),
        }


def tokenize(text):
    return [*extract_words(ascii_lower(text)), "the end"]


def language_model_scores(rows):
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in rows]
    texts = [tokenize(row["text"]) for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(texts, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + 0.1 * (len(counts) + 1)
    for row, tokens, is_held_out in zip(rows, texts, held_out_mask):
        yield {
            "doc_id": row["doc_id"],
            "held_out": is_held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": n_train_tokens,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }


def token_shards(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    start = 0
    for doc_id, text in sorted((row["doc_id"], row["text"] or "") for row in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
        }
        start += len(ids)


def shingle_fingerprint(text):
    words = extract_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(fingerprints, radius):
    """Map each ID to the smallest ID in its connected component, given a fingerprint per ID."""
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                n
                for n in fingerprints
                if n not in roots and (fingerprints[n] ^ current).bit_count() <= radius
            ]
            roots |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return roots


def near_duplicates(rows):
    fingerprints = {row["doc_id"]: shingle_fingerprint(row["text"]) for row in rows}
    roots = find_components(fingerprints, 4)
    for row in rows:
        doc_id = row["doc_id"]
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": roots[doc_id],
        }


def _normalize_lines(row):
    lines = (
        " ".join(extract_words(line)).lower()
        for line in (row["text"] or "").split("\n")
    )
    return [re.sub("[0-9]+", "0", line) for line in lines if line]


def _count_boilerplate_words(rows):
    rows_by_line = defaultdict(list)
    for row in rows:
        for line in _normalize_lines(row):
            rows_by_line[row["source"], line].append(row)
    first_doc_ids = {
        key: min(row["doc_id"] for row in matching_rows)
        for key, matching_rows in rows_by_line.items()
        if len({row["text"] for row in matching_rows}) > 4
    }
    for row in rows:
        removed_lines = [
            line
            for line in _normalize_lines(row)
            if (row["source"], line) in first_doc_ids
        ]
        if 2 * len(extract_words(" ".join(removed_lines))) > len(
            extract_words(row["text"])
        ):
            removed_lines = [
                line
                for line in removed_lines
                if first_doc_ids[row["source"], line] < row["doc_id"]
            ]
        yield len(extract_words(" ".join(removed_lines)))


def quality_verdicts(rows):
    for row, n_boilerplate_words in zip(rows, _count_boilerplate_words(rows)):
        text, words = row["text"] or "", extract_words(row["text"])
        lines = [line for line in text.split("\n") if extract_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
        ]
        n_repeat_words = len({i + offset for i in repeat_starts for offset in range(3)})
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": not base_failed and 2 * n_boilerplate_words <= len(words),
        }
