"""Porter (1980) suffix stripping, in the variant with the departures below.

Departures from the published algorithm:

* exact irregular tokens map to fixed stems (``IRREGULAR_STEMS``);
* tokens of one or two characters are returned unchanged, case included;
* ``ies`` and ``ied`` become ``ie`` in four-letter words and ``i`` otherwise;
* a final ``y`` becomes ``i`` only after a consonant that is not the first letter;
* a two-letter vowel-consonant stem counts as ending consonant-vowel-consonant;
* step 2 tries ``alli -> al`` first and then runs again, maps ``bli -> ble``,
  and adds ``fulli -> ful`` and ``logi -> log``.

Only ``a e i o u`` are vowels, plus ``y`` after a consonant; every other
character, non-ASCII letters included, counts as a consonant.
"""

from __future__ import annotations

from collections.abc import Callable

# Exact tokens whose stem is fixed instead of computed.
IRREGULAR_STEMS: dict[str, str] = {
    "sky": "sky", "skies": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "inning": "inning", "innings": "inning",
    "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning",
    "howe": "howe", "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """For every position, whether the character there acts as a consonant."""
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(True if i == 0 else not flags[i - 1])
        else:
            flags.append(True)
    return flags


def measure(stem: str) -> int:
    """Porter's m: the number of vowel-to-consonant transitions."""
    flags = _consonants(stem)
    return sum(1 for a, b in zip(flags, flags[1:]) if not a and b)


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _ends_cvc(word: str) -> bool:
    flags = _consonants(word)
    if len(word) >= 3:
        return flags[-3] and not flags[-2] and flags[-1] and word[-1] not in "wxy"
    return len(word) == 2 and not flags[0] and flags[1]


Rule = tuple[str, str, Callable[[str], bool]]


def _apply_first(word: str, rules: list[Rule]) -> str:
    """Apply the first rule whose suffix ends ``word``; its condition decides alone."""
    for suffix, replacement, condition in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + replacement if condition(stem) else word
    return word


def _always(stem: str) -> bool:
    return True


def _m_positive(stem: str) -> bool:
    return measure(stem) > 0


def _m_above_one(stem: str) -> bool:
    return measure(stem) > 1


def _step1a(word: str) -> str:
    if len(word) == 4 and word.endswith("ies"):
        return word[:-3] + "ie"
    return _apply_first(word, [("sses", "ss", _always), ("ies", "i", _always), ("ss", "ss", _always), ("s", "", _always)])


def _step1b(word: str) -> str:
    if word.endswith("ied"):
        return word[:-3] + ("ie" if len(word) == 4 else "i")
    if word.endswith("eed"):
        stem = word[:-3]
        return stem + "ee" if measure(stem) > 0 else word
    stem = None
    for suffix in ("ed", "ing"):
        if word.endswith(suffix) and _has_vowel(word[: -len(suffix)]):
            stem = word[: -len(suffix)]
            break
    if stem is None:
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if _double_consonant(stem):
        return stem if stem[-1] in "lsz" else stem[:-1]
    if measure(stem) == 1 and _ends_cvc(stem):
        return stem + "e"
    return stem


def _step1c(word: str) -> str:
    if word.endswith("y"):
        stem = word[:-1]
        if len(stem) > 1 and _consonants(stem)[-1]:
            return stem + "i"
    return word


_STEP2_RULES: list[Rule] = [
    ("ational", "ate", _m_positive),
    ("tional", "tion", _m_positive),
    ("enci", "ence", _m_positive),
    ("anci", "ance", _m_positive),
    ("izer", "ize", _m_positive),
    ("bli", "ble", _m_positive),
    ("alli", "al", _m_positive),
    ("entli", "ent", _m_positive),
    ("eli", "e", _m_positive),
    ("ousli", "ous", _m_positive),
    ("ization", "ize", _m_positive),
    ("ation", "ate", _m_positive),
    ("ator", "ate", _m_positive),
    ("alism", "al", _m_positive),
    ("iveness", "ive", _m_positive),
    ("fulness", "ful", _m_positive),
    ("ousness", "ous", _m_positive),
    ("aliti", "al", _m_positive),
    ("iviti", "ive", _m_positive),
    ("biliti", "ble", _m_positive),
    ("fulli", "ful", _m_positive),
    # The l of logi stays with the stem when measuring, so geo-, theo- work.
    ("logi", "log", lambda stem: measure(stem + "l") > 0),
]


def _step2(word: str) -> str:
    if word.endswith("alli") and measure(word[:-4]) > 0:
        return _step2(word[:-4] + "al")
    return _apply_first(word, _STEP2_RULES)


_STEP3_RULES: list[Rule] = [
    ("icate", "ic", _m_positive),
    ("ative", "", _m_positive),
    ("alize", "al", _m_positive),
    ("iciti", "ic", _m_positive),
    ("ical", "ic", _m_positive),
    ("ful", "", _m_positive),
    ("ness", "", _m_positive),
]

_STEP4_RULES: list[Rule] = [
    (suffix, "", _m_above_one)
    for suffix in ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent")
] + [("ion", "", lambda stem: measure(stem) > 1 and stem[-1:] in ("s", "t"))] + [
    (suffix, "", _m_above_one) for suffix in ("ou", "ism", "ate", "iti", "ous", "ive", "ize")
]


def _step5(word: str) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        m = measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            word = stem
    if word.endswith("ll") and measure(word[:-1]) > 1:
        word = word[:-1]
    return word


def stem(token: str) -> str:
    """The stem of one token."""
    if token in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[token]
    if len(token) <= 2:
        return token
    word = token.lower()
    word = _step1a(word)
    word = _step1b(word)
    word = _step1c(word)
    word = _step2(word)
    word = _apply_first(word, _STEP3_RULES)
    word = _apply_first(word, _STEP4_RULES)
    return _step5(word)
