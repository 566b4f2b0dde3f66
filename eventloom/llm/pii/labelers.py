"""PII candidate extraction, labeling functions and classifier features."""

import re
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm.pii import gazetteers
from eventloom.llm.pii.certain import Span
from eventloom.llm.pii.kinds import KINDS, Kind

FOR, ABSTAIN, AGAINST = 1, 0, -1

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W_]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


class Candidate:
    """A potential PII span, with its words and surrounding context words in lowercase."""

    def __init__(self, kind: Kind, match: re.Match):
        text, (start, end) = match.string, match.span()
        self.kind = kind
        self.span = Span(kind.name, start, end)
        self.text = match[0]
        self.words = _WORD_PATTERN.findall(self.text.lower()) or [""]
        left_context = _WORD_PATTERN.findall(
            text[max(start - _CONTEXT_CHARS, 0) : start].lower()
        )
        self.before = ([""] * _CONTEXT_WORDS + left_context)[-_CONTEXT_WORDS:]
        self.after = _WORD_PATTERN.findall(
            text[end : end + _CONTEXT_CHARS].lower()
        ) or [""]

    @cached_property
    def votes(self) -> list[int]:
        """One vote per labeler, in `LABELERS` order."""
        return [labeler(self) for labeler in LABELERS]

    @property
    def features(self) -> list[str]:
        """A fixed-length list of feature names covering spelling, context and labeler votes.

        An abstention is encoded as the empty string, which has zero weight.
        """
        lexical_features = {
            "shape": _word_shape(self.text)[:_CONTEXT_CHARS],
            "first": self.words[0][:_CONTEXT_CHARS],
            "last": self.words[-1][:_CONTEXT_CHARS],
            "second before": self.before[-2],
            "before": self.before[-1],
            "after": self.after[0],
        }
        feature_names = [
            f"{self.kind.name} {name}={value}"
            for name, value in lexical_features.items()
        ]
        for labeler, vote in zip(LABELERS, self.votes):
            feature_names.append(
                f"{self.kind.name} {labeler.__name__}={vote}" if vote else ""
            )
        return feature_names


def _word_shape(text: str) -> str:
    """Map digits to `9`, uppercase letters to `A` and lowercase to `a`, then collapse repeats."""
    char_classes = (
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )
    return _REPEATED_CHAR_PATTERN.sub(r"\1", "".join(char_classes))


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return the PII candidates in each text. Candidates of different kinds may overlap."""
    candidates = [[] for _ in range(len(texts))]
    strings = texts.to_pylist()
    for kind in KINDS:
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, kind.sign)
        ).to_pylist():
            candidates[i] += (
                Candidate(kind, match) for match in kind.finder.finditer(strings[i])
            )
    return candidates


def usual_spelling(candidate: Candidate) -> int:
    """Vote FOR if the candidate matches the standard format of its kind."""
    strict_pattern = candidate.kind.strict
    return (
        FOR
        if strict_pattern and re.fullmatch(strict_pattern, candidate.text)
        else ABSTAIN
    )


def checksum(candidate: Candidate) -> int:
    """Vote FOR if the kind's validator passes, AGAINST if it fails, and otherwise abstain."""
    is_valid = candidate.kind.check and candidate.kind.check(candidate.text)
    return {True: FOR, None: ABSTAIN, False: AGAINST}[is_valid]


def known_opening(candidate: Candidate) -> int:
    """Vote FOR if the candidate starts with a known given name, key prefix or country code."""
    has_known_prefix = candidate.kind.opens
    return (
        FOR
        if has_known_prefix and has_known_prefix(candidate.text.lower())
        else ABSTAIN
    )


def known_closing(candidate: Candidate) -> int:
    """Vote FOR if the candidate ends with a known family name, street type or top-level domain."""
    return FOR if candidate.words[-1] in candidate.kind.closes else ABSTAIN


def impersonal_word(candidate: Candidate) -> int:
    """Vote AGAINST if the candidate has a common word or placeholder, or is one repeated word."""
    words = candidate.words
    is_repeated_word = len(words) > 1 and len(set(words)) == 1
    return (
        AGAINST
        if is_repeated_word or gazetteers.NON_PII_WORDS.intersection(words)
        else ABSTAIN
    )


def personal_cue(candidate: Candidate) -> int:
    """Vote FOR if the preceding words include a cue for the candidate's kind."""
    return FOR if candidate.kind.cues.intersection(candidate.before) else ABSTAIN


def impersonal_cue(candidate: Candidate) -> int:
    """Vote AGAINST if the preceding words include a cue for a non-personal identifier."""
    return (
        AGAINST if gazetteers.NON_PII_CUES.intersection(candidate.before) else ABSTAIN
    )


def uncorroborated(candidate: Candidate) -> int:
    """Vote AGAINST if the candidate has fewer positive votes than its kind requires."""
    supporting_labelers = (
        usual_spelling,
        checksum,
        known_opening,
        known_closing,
        personal_cue,
    )
    n_positive_votes = sum(labeler(candidate) == FOR for labeler in supporting_labelers)
    return AGAINST if n_positive_votes < candidate.kind.signs_needed else ABSTAIN


LABELERS = (
    usual_spelling,
    checksum,
    known_opening,
    known_closing,
    impersonal_word,
    personal_cue,
    impersonal_cue,
    uncorroborated,
)
