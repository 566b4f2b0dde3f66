"""Brute-force reference implementations of the operators, processing one document at a time."""

import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import sentencepiece
import tokenizers
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_repeated_positions(texts, width):
    """Return each text's word positions covered by an n-gram repeated anywhere in the corpus."""
    ngrams_per_text = [sliding_windows(split_words(text), width) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_per_text
    ]


@cache
def fingerprint(text, width=3):
    words = split_words((text or "").encode().lower().decode())
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, is_adjacent):
    """Return the connected components as sets. Nodes must be distinct."""
    components = []
    for node in nodes:
        adjacent = [
            comp
            for comp in components
            if any(is_adjacent(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return components


def find_validated_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(digits):
        luhn_terms = (
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        )
        return (
            16 <= len(digits) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]( ?[0-9]|-[0-9])+",
            lambda match: is_valid_card(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    # Blank out very long words, on which the naive email regex would backtrack for minutes.
    text = re.sub(r"\bx{1000,} ", lambda match: " " * len(match[0]), text or "")
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@cache
def _load_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def token_ids(text, name="word_bpe_49k.json"):
    return tuple(_load_encoder(name)(text or ""))
