"""Normalise text to a template by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import to_flat_bytes, to_python_strings, mix64
from tillhouse.llm.words import split_words

WORD, NUMBER, NAME, UNIT, _SHORT_UNIT = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()
# Treated as units in any position, with or without a plural "s".
UNIT_WORDS = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer inch inches foot
    feet yard mile milligram gram kilogram tonne ton ounce pound millilitre milliliter litre liter
    cup pint quart gallon second minute hour day week month year dollar cent euro rupee yen peso
    degree percent
""".split()
# Treated as units only after a number.
UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph".split()
)
# Words that often start a sentence, so capitalisation does not mark them as names.
COMMON_SENTENCE_STARTERS = """
    a an the this that these those there each every all some both no i you he she it we they his
    her its their my our your how what when where which who why if then so and but or as after
    before because since while in on at by for from of to with is are was were do does did can
    will find calculate compute solve suppose assume given let question answer
""".split()

_KNOWN_WORD_TYPES = (
    dict.fromkeys(COMMON_SENTENCE_STARTERS, WORD)
    | dict.fromkeys(NUMBER_WORDS, NUMBER)
    | dict.fromkeys(UNIT_WORDS + [unit + "s" for unit in UNIT_WORDS], UNIT)
    | dict.fromkeys(UNIT_ABBREVIATIONS, _SHORT_UNIT)
)
_PLACEHOLDERS = mix64(np.arange(UNIT + 1, dtype=np.uint64))
# Separators allowed within a multi-word value: "Mary Jane", "twenty-five", "O'Neil".
_IS_WORD_JOINER = np.isin(np.arange(256), list(b" -'"))


@dataclass(frozen=True)
class Tokens:
    """A tokenization of a batch of texts. Token ``i`` spans the words ``bounds[i]:bounds[i + 1]``.

    ``fills`` holds a hash of the words that a placeholder replaced, and 0 for any other token.
    """

    hashes: np.ndarray
    fills: np.ndarray
    bounds: np.ndarray
    text_offsets: np.ndarray


@dataclass(frozen=True)
class Template:
    """The words in a batch of texts, each with its type and the hash of its lowercase form.

    ``run_ons`` holds the indices of continuation words, which share a slot with the previous word.
    """

    kinds: np.ndarray
    literal: np.ndarray
    run_ons: np.ndarray
    text_offsets: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """The ``literal`` hashes, with numbers, names and units replaced by their placeholders."""
        return np.where(self.kinds == WORD, self.literal, _PLACEHOLDERS[self.kinds])

    def as_written(self) -> Tokens:
        """Return one token per word, without placeholders."""
        bounds = np.arange(len(self.literal) + 1)
        return Tokens(
            self.literal, np.zeros_like(self.literal), bounds, self.text_offsets
        )

    def with_slots(self) -> Tokens:
        """Return tokens with one placeholder per number, name or unit, even a multi-word one."""
        bounds = np.delete(np.arange(len(self.literal) + 1), self.run_ons)
        value_hashes = (self.literal * (self.kinds != WORD))[bounds[:-1]]
        slots = np.searchsorted(bounds, self.run_ons) - 1
        offsets_in_slot = (self.run_ons - bounds[slots]).astype(np.uint64)
        np.add.at(
            value_hashes, slots, mix64(self.literal[self.run_ons] + offsets_in_slot)
        )
        text_offsets = np.searchsorted(bounds, self.text_offsets)
        return Tokens(self.canonical[bounds[:-1]], value_hashes, bounds, text_offsets)


def canonicalise(texts: pa.Array) -> Template:
    """Build a template by classifying each word. Punctuation and currency symbols are skipped.

    A name is any capitalised word that is not a common sentence starter. This rule ignores context,
    so a passage produces the same template wherever it appears in a sentence. Words of the same
    type separated only by a space, hyphen or apostrophe share one slot.
    """
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct)
    known_types = pa.array(_KNOWN_WORD_TYPES.values()).take(
        pc.index_in(lowercased, pa.array(list(_KNOWN_WORD_TYPES)))
    )
    is_number = pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercased, 0, 1))
    inferred_types = pc.if_else(
        is_number, NUMBER, pc.if_else(pc.utf8_is_title(words.distinct), NAME, WORD)
    )
    word_types = pc.coalesce(known_types, inferred_types).to_numpy()[words.codes]

    abbreviations = np.flatnonzero(word_types == _SHORT_UNIT)
    follows_number = (word_types[abbreviations - 1] == NUMBER) & ~np.isin(
        abbreviations, words.text_offsets
    )
    word_types[abbreviations] = np.where(follows_number, UNIT, WORD)

    candidates = (
        np.flatnonzero((word_types[1:] != WORD) & (word_types[1:] == word_types[:-1]))
        + 1
    )
    gaps = words.byte_ends[candidates - 1]
    is_joined = (words.byte_starts[candidates] == gaps + 1) & _IS_WORD_JOINER[
        to_flat_bytes(texts)[0][gaps]
    ]
    continuations = candidates[is_joined & ~np.isin(candidates, words.text_offsets)]
    hashes = np.fromiter(
        map(xxh64_intdigest, to_python_strings(lowercased.view(pa.binary()))), np.uint64
    )
    return Template(word_types, hashes[words.codes], continuations, words.text_offsets)
