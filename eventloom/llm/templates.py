"""Text templates: case-folded tokens without punctuation, with numbers, names and units masked.

"Maya buys 3 kg of rice for $4.50" and "Omar buys 12 lbs of rice for €7" both normalize to
NAME buys NUMBER UNIT of rice for UNIT NUMBER.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm import ragged
from eventloom.llm.words import Words, hash_strings, window_hashes, window_starts

WORD, NUMBER, UNIT, NAME = range(4)

_TOKEN_PATTERN = r"(\pL[\pL\pM]*|\pN+(?:[.,]\pN+)*|[%°\p{Sc}])|."
_PUNCTUATION = "!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Treated as units only next to a number.
_UNIT_SIGNS = "$ € £ ¥ ₹ % °".split()
_UNIT_ABBREVIATIONS = """
    mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph usd eur gbp
    kb mb gb tb w kw kwh hz percent foot feet inch inches
""".split()
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    gram kilogram ton tonne ounce pound liter litre gallon pint cup
    second minute hour day week month year dollar cent euro rupee yen degree watt volt joule
""".split()
_UNITS = (
    _UNIT_SIGNS
    + _UNIT_ABBREVIATIONS
    + _UNIT_NOUNS
    + [f"{noun}s" for noun in _UNIT_NOUNS]
)

# Common sentence-initial words, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute determine did do does during
    each every find for from given he her his how however i if in is it its let my no now of on our
    she since so solve some suppose that the their then there these they this those to was we were
    what when where which while who why will with you your
""".split()


class Templates:
    """A tokenized batch of texts, with token hashes in `values` and token types in `kinds`."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        tokens = Words(_separate_tokens(words.vocabulary))
        token_counts = tokens.counts[words.codes]
        codes = tokens.codes[
            ragged.concat_ranges(tokens.bounds[words.codes], token_counts)
        ]
        casefolded = pc.utf8_lower(
            pc.replace_substring(pc.utf8_upper(tokens.vocabulary), "ẞ", "SS")
        )
        self.bounds = ragged.bounds(token_counts)[words.bounds]
        self.owners = ragged.owners(np.diff(self.bounds))
        self.values = hash_strings(casefolded)[codes]
        self.kinds = _classify_tokens(tokens.vocabulary, casefolded)[codes]

        is_number = self.kinds == NUMBER
        in_same_text = self.owners[1:] == self.owners[:-1]
        next_to_number = np.zeros_like(is_number)
        next_to_number[1:] |= is_number[:-1] & in_same_text
        next_to_number[:-1] |= is_number[1:] & in_same_text
        self.kinds[(self.kinds == UNIT) & ~next_to_number] = WORD

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and template hashes of all sliding windows of `width` tokens.

        Names are detected by capitalization alone, so a window containing one is also hashed with
        names unmasked. This lets it match copies that use different casing.
        """
        starts = window_starts(self.bounds, width)
        is_placeholder = self.kinds != WORD
        literal_hashes = window_hashes(self.values, width)[starts]

        def hash_masked(mask: np.ndarray) -> np.ndarray:
            tokens = np.where(mask, self.kinds.astype(np.uint64), self.values)
            mask_cumsum = ragged.bounds(mask)
            # A mostly masked window would match any numeric table, so hash its literal values.
            is_mostly_masked = (
                3 * (mask_cumsum[starts + width] - mask_cumsum[starts]) > 2 * width
            )
            return np.where(
                is_mostly_masked, literal_hashes, window_hashes(tokens, width)[starts]
            ).view(np.int64)

        names_unmasked = hash_masked(is_placeholder & (self.kinds != NAME))
        names_masked = hash_masked(is_placeholder)
        differs = names_masked != names_unmasked
        return np.append(starts, starts[differs]), np.append(
            names_unmasked, names_masked[differs]
        )


def _separate_tokens(words: pa.Array) -> pa.Array:
    """Split each word into space-separated tokens, running the regex only where it is needed."""
    trimmed = pc.ascii_trim(words, _PUNCTUATION)
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    spaced = pc.replace_substring_regex(
        trimmed.filter(needs_regex), _TOKEN_PATTERN, r"\1 "
    )
    return pc.replace_with_mask(trimmed, needs_regex, spaced)


def _classify_tokens(tokens: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, pa.array(words)))

    is_number = np.asarray(pc.utf8_is_numeric(pc.utf8_slice_codeunits(tokens, 0, 1)))
    is_name = np.asarray(pc.utf8_is_title(tokens)) & ~is_in(_SENTENCE_STARTERS)
    conditions = [is_number | is_in(_NUMBER_WORDS), is_in(_UNITS), is_name]
    return np.select(conditions, [NUMBER, UNIT, NAME], WORD).astype(np.int8)
