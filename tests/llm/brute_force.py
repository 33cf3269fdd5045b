"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int, str]


def brute_force_top_k(
    queries: Mapping[int, Sequence], vectors: Mapping[int, Sequence], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(x * y for x, y in zip(query, v))
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_groups(fingerprints: Iterable[int], radius: int) -> list[set[int]]:
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(set(group))
    return groups


def compute_cross_entropies(
    texts: Sequence[str | None],
    target_texts: Sequence[str | None],
    is_in_target: Sequence[bool],
    order: int,
    min_count: int = 2,
    weight: float = 0.5,
) -> list[tuple[float, float]]:
    """Return each text's bits per token under models trained on `target_texts` and on `texts`."""
    word_counts = Counter(
        word for text in target_texts for word in (text or "").lower().split()
    )
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        words = [
            word if word in vocabulary else "<unk>"
            for word in (text or "").lower().split()
        ]
        padded = ["<s>"] * order + words + ["</s>"]
        return [
            [(tuple(padded[pos - n : pos]), padded[pos]) for n in range(order)]
            for pos in range(order, len(padded))
        ]

    def score_texts(
        corpus: Sequence[str | None], is_in_corpus: Sequence[bool]
    ) -> list[float]:
        corpus_ngrams = [
            ngram
            for text in corpus
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        ]
        ngram_counts = Counter(corpus_ngrams)
        context_counts = Counter(context for context, _ in corpus_ngrams)

        def token_loss(ngrams: list[tuple], leave_out: bool) -> float:
            prob = (ngram_counts[ngrams[0]] - leave_out + 1) / (
                context_counts[()] - leave_out + len(vocabulary) + 2
            )
            for ngram in ngrams[1:]:
                if context_count := context_counts[ngram[0]] - leave_out:
                    prob = (
                        weight * (ngram_counts[ngram] - leave_out) / context_count
                        + (1 - weight) * prob
                    )
            return -math.log2(prob)

        losses = [
            [token_loss(t, leave_out) for t in extract_ngrams(text)]
            for text, leave_out in zip(texts, is_in_corpus)
        ]
        return [sum(text_losses) / len(text_losses) for text_losses in losses]

    return list(
        zip(
            score_texts(target_texts, is_in_target),
            score_texts(texts, [True] * len(texts)),
        )
    )


def _find_spans(text: str | None, rules: Mapping[str, tuple]) -> list[Span]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])


def secrets(text: str | None) -> list[Span]:
    key_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, rules)


def personal_data(text: str | None) -> list[Span]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match: re.Match) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, rules)


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
