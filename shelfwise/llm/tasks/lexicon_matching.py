"""Normalisation of obfuscated spellings, and lexicon phrase matching with an Aho-Corasick automaton."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from functools import cached_property

import ahocorasick
import pyarrow as pa
from xxhash import xxh32_intdigest

from shelfwise.llm.tasks.arrays import iter_text_chunks

# Cyrillic, Greek and small-capital letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВΒʙ",
    "c": "сСϲςᴄ",
    "d": "ԁᴅđ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟł",
    "m": "мМΜᴍ",
    "n": "Νɴ",
    "o": "оОοΟᴏø",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νѵᴠ",
    "w": "ԝᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ",
}
HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Leetspeak substitutions. A 1 can mean "i" or "l", so it maps to a placeholder that is resolved per phrase.
I_OR_L = "|"
LEETSPEAK_TABLE = str.maketrans("0123456789@$!", f"o{I_OR_L}zeasgtbgasi")
# Starting with an unquantified character class makes the search several times faster than using ``+``.
LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
LEETSPEAK_SYMBOLS = "@$!"
UNICODE_FORMAT_CATEGORY = "Cf"

EXCEPTION_MARKER = None


class _CharacterFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if (category := unicodedata.category(character))[
            0
        ] in "LMN" or character in LEETSPEAK_SYMBOLS:
            lowered = HOMOGLYPH_TO_LETTER.get(character, character).lower()
            self[code_point] = HOMOGLYPH_TO_LETTER.get(lowered, lowered)
        else:
            self[code_point] = "" if category == UNICODE_FORMAT_CATEGORY else " "
        return self[code_point]


_FOLDING_TABLE = _CharacterFoldingTable()


def normalise_and_tokenize(text: str) -> list[str]:
    """Normalise case, width, homoglyphs and leetspeak, remove invisible characters, and split into words.

    Accents are preserved because in many languages they alone distinguish an insult from a harmless word.
    """
    return _normalise_text(text).replace(I_OR_L, "i").split()


def _normalise_text(text: str) -> str:
    return LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text).translate(_FOLDING_TABLE)
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak, keeping standalone numbers and stripping symbols at word boundaries except a leading ``$``."""
    text, (start, end), matched = run.string, run.span(), run[0]
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not after_letter:
        matched = matched.lstrip("@!")
    if not before_letter:
        matched = matched.rstrip(LEETSPEAK_SYMBOLS)
    return (
        matched.translate(LEETSPEAK_TABLE)
        if after_letter or before_letter
        else matched.strip(LEETSPEAK_SYMBOLS)
    )


class LexiconMatcher:
    """Broadcastable matcher for weighted phrases and exception phrases. Phrases match whole words only."""

    def __init__(self, weights: Mapping[str, float], exceptions: Collection[str]):
        self.phrases = {**weights, **dict.fromkeys(exceptions, EXCEPTION_MARKER)}

    def match(self, text: str) -> tuple[int, int, float]:
        """Return the word count, match count and total match weight, ignoring matches inside exception phrases."""
        words = _normalise_text(text).split()
        hits, total_weight, exception_end = 0, 0.0, -1
        # Sort by start offset, exceptions first, so each match follows every exception that could contain it.
        for _, is_scored, end, weight in sorted(self._spans(_join_with_padding(words))):
            if not is_scored:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits = hits + 1
                total_weight = total_weight + weight
        return len(words), hits, total_weight

    def match_all(self, texts: pa.Array) -> pa.Array:
        """Apply ``match`` to each text and return the results as a struct array."""
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        matches = [
            self.match(text) for chunk in chunks for text in chunk["text"].to_pylist()
        ]
        return pa.array(
            matches,
            pa.struct(
                {"n_words": pa.int64(), "n_hits": pa.int64(), "weight": pa.float64()}
            ),
        )

    def _spans(self, text: str) -> Iterator[tuple[int, bool, int, float]]:
        """Yield ``(start, is_scored, end, weight)`` per match. If ambiguous, prefer exceptions, then lowest weight."""
        candidates = (
            self._automaton.iter(_to_search_key(text)) if len(self._automaton) else ()
        )
        for last_index, (length, phrases) in candidates:
            start, end = last_index + 1 - length, last_index + 1
            weights = [
                weight
                for phrase, weight in phrases.items()
                if _matches_phrase(text[start:end], phrase)
            ]
            if EXCEPTION_MARKER in weights:
                yield start, False, end, 0.0
            elif weights:
                yield start, True, end, min(weights)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        phrases_by_key = defaultdict(dict)
        for phrase, weight in self.phrases.items():
            if words := normalise_and_tokenize(phrase):
                phrases_by_key[_to_search_key(_join_with_padding(words))][
                    _join_with_padding(words)
                ] = weight
        automaton = ahocorasick.Automaton()
        for search_key, phrases in phrases_by_key.items():
            automaton.add_word(search_key, (len(search_key), phrases))
        automaton.make_automaton()
        return automaton


def word_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``word``, yield its ``clean`` document counts and its ``context`` hashes from toxic documents."""
    schema = pa.schema(
        {"word": pa.string(), "clean": pa.int64(), "context": pa.int64()}
    )
    for batch in iter_text_chunks(batches):
        clean_counts, contexts = Counter(), set()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = normalise_and_tokenize(text)
            if is_toxic:
                neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
                contexts.update(
                    (word, xxh32_intdigest(" ".join(pair).encode()))
                    for word, pair in neighbours.items()
                )
            else:
                clean_counts.update(set(words))
        yield pa.record_batch(
            [
                list(clean_counts),
                list(clean_counts.values()),
                [None] * len(clean_counts),
            ],
            schema,
        )
        yield pa.record_batch(
            [
                [word for word, _ in contexts],
                [0] * len(contexts),
                [h for _, h in contexts],
            ],
            schema,
        )


def _join_with_padding(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _to_search_key(text: str) -> str:
    """Map ``l`` and ``I_OR_L`` to ``i`` so that a single search covers every interpretation of the text."""
    return text.replace("l", "i").replace(I_OR_L, "i")


def _matches_phrase(candidate: str, phrase: str) -> bool:
    """Return whether a candidate matches a phrase with the same search key, treating ``I_OR_L`` as a wildcard."""
    return candidate == phrase or all(
        actual in (expected, I_OR_L) for actual, expected in zip(candidate, phrase)
    )
