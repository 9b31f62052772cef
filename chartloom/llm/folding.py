"""Normalization of obfuscated spellings for lexicon matching."""

from __future__ import annotations

import re
import string
import unicodedata

# Each pair is a homoglyph followed by the ASCII letter it resembles.
_CYRILLIC_HOMOGLYPHS = "АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ аa еe кk мm оo рp сc тt уy хx ѕs іi јj ԁd"
_GREEK_HOMOGLYPHS = (
    "ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX αa εe ιi κk νv οo ρp τt υu χx"
)
_LATIN_HOMOGLYPHS = "ıi ɑa ɡg"
_HOMOGLYPHS = {
    ord(homoglyph): latin
    for homoglyph, latin in f"{_CYRILLIC_HOMOGLYPHS} {_GREEK_HOMOGLYPHS} {_LATIN_HOMOGLYPHS}".split()
}

# Digits and symbols used as leetspeak substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_LEETSPEAK_BYTES = b"0123456789@$!"

_NON_WESTERN_CHAR_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_SEPARATORS = (string.punctuation + "".join(map(chr, [*range(32), 127]))).encode()
# "1" can stand for "i" or "l", so all three normalize to the same letter.
_WORD_NORMALIZATION_TABLE = bytes.maketrans(
    b"l" + _SEPARATORS, b"i" + b" " * len(_SEPARATORS)
)


def fold(text: str) -> str:
    """Return the text as lowercase, single-spaced words with homoglyphs and leetspeak decoded.

    Accents are preserved because they distinguish words. Numbers that are not adjacent to a letter
    are left unchanged.
    """
    if not text.isascii() and _NON_WESTERN_CHAR_PATTERN.search(text):
        text = _NON_WESTERN_CHAR_PATTERN.sub(
            _normalize_char, unicodedata.normalize("NFKC", text)
        )
    data = text.lower().encode()
    if len(data.translate(None, _LEETSPEAK_BYTES)) < len(data):
        data = _LEETSPEAK_PATTERN.sub(_decode_leetspeak, data.decode()).encode()
    return b" ".join(data.translate(_WORD_NORMALIZATION_TABLE).split()).decode()


def _normalize_char(match: re.Match[str]) -> str:
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    return match[0].translate(_HOMOGLYPHS) if category[0] in "LMN" else " "


def _decode_leetspeak(match: re.Match[str]) -> str:
    """Decode a run of digits and symbols into letters, depending on the adjacent characters."""
    symbols = match[0]
    start = match.start()
    stop = match.end()
    follows_letter = match.string[max(0, start - 1) : start].isalpha()
    precedes_letter = match.string[stop : stop + 1].isalpha()
    if follows_letter and precedes_letter:
        return symbols.translate(_LEETSPEAK_TABLE)
    # At a word boundary, treat these symbols and runs of more than two characters as punctuation.
    stripped = symbols.rstrip("!") if follows_letter else symbols.lstrip("!@")
    if (follows_letter or precedes_letter) and len(stripped) <= 2:
        return stripped.translate(_LEETSPEAK_TABLE)
    return f" {symbols} "
