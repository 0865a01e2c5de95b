"""Text-preparation rules as JVM regular expressions.

The tokenizer follows Penn-Treebank conventions: it pads separable
punctuation with spaces through a chain of ``regexp_replace`` calls and then
splits at white space, so the whole step runs inside whole-stage codegen.

Java and Python regular expressions differ in what counts as white space,
digits and word characters; the classes below spell out Python's meaning so
that results do not depend on the engine.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as white space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE_CHARS) + "]"
# The same but the space itself; runs are written as ranges, which match faster than single characters.
_OTHER_WHITESPACE = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A word character as Python's ``\w`` sees it.
_WORD = r"[\p{L}\p{N}_]"

# The 32 ASCII punctuation characters, as in Python's string.punctuation.
ASCII_PUNCTUATION = string.punctuation

# Ordered rewrite rules of the tokenizer: (pattern, replacement).  The first makes
# the space the only white space.  Every pattern begins with the characters that it
# needs, so that most positions of a text are passed by after one comparison.  No rule
# looks past a space, so a text has the tokens of its words, one word after the other.
TOKENIZER_RULES: list[tuple[str, str]] = [
    (_OTHER_WHITESPACE, " "),
    # A straight double quote opening a token becomes ``.
    (r'"(?<![^ (\[{<]")', " `` "),
    # Any other straight double quote becomes ''.
    (r'"', " '' "),
    # Brackets, the symbols ; @ # $ % & ? !, typographic double quotes, ellipsis and
    # double dash stand alone; so do comma and colon unless a digit follows.
    (r"(?=[!#-&(),\-.:;<>?@\[\]{}\x{201C}-\x{201E}])(?:[^.,:\-]|\.\.\.|--|[:,](?!\p{Nd}))", " $0 "),
    # A period before white space or the end, possibly past closing quotes or
    # brackets, splits off (inner periods and ellipses stay).
    (r"\.(?<=[^.]\.)(?=['\"\])}>]*(?: |\z))", " ."),
    # Clitics and a trailing apostrophe split off at the end of a token.
    (r"(?i)(?=['n])(?<=[^' ])('s|'m|'d|'ll|'re|'ve|n't|')(?= |\z)", " $1"),
    # Fused words split in two, and off whatever adjoins them.
    (
        r"(?i)(?=[cgl])(?<!" + _WORD + r")(?:(can)(not)|(gon)(na)|(got)(ta)|(gim)(me)|(lem)(me))(?!" + _WORD + r")",
        " $1$3$5$7$9 $2$4$6$8$10 ",
    ),
    # This one only at the end of a token.
    (r"(?i)(?=w)(?<!" + _WORD + r")(wan)(na)(?= |\z)", " $1 $2"),
]


def treebank_tokens(text: Column) -> Column:
    """``ARRAY<STRING>`` of the tokens of ``text``; null text gives an empty array."""
    padded = F.translate(F.coalesce(text, F.lit("")), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))  # the first rule, but faster
    for pattern, replacement in TOKENIZER_RULES[1:]:
        padded = F.regexp_replace(padded, pattern, replacement)
    pieces = F.split(padded, " ")
    return F.filter(pieces, lambda t: t != F.lit(""))


def _python_rule(pattern: str, replacement: str) -> tuple[re.Pattern, str]:
    """A tokenizer rule for Python, matching what it matches in the JVM.

    There ``(?i)`` means ASCII letters only, and a look behind sees no letter in a
    character beyond the basic plane, of which it reads one half.
    """
    behind = r"(?<!(?u:[^\W\U00010000-\U0010FFFF]))"
    for java, python in ((f"(?<!{_WORD})", behind), (_WORD, r"(?u:\w)"), (r"\p{Nd}", r"(?u:\d)"), (r"\z", r"\Z")):
        pattern = pattern.replace(java, python)
    pattern = re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), pattern)
    if pattern.startswith("(?i)"):
        pattern = f"(?ai:{pattern[4:]})"
    return re.compile(pattern), re.sub(r"\$(\d+)", r"\\g<\1>", replacement)


_WORD_RULES = [_python_rule(*rule) for rule in TOKENIZER_RULES[1:]]


def word_tokens(word: str) -> list[str]:
    """The tokens of one word, a piece of text between white space, without ASCII punctuation at their ends."""
    for pattern, replacement in _WORD_RULES:
        word = pattern.sub(replacement, word)
    return [token.strip(ASCII_PUNCTUATION) for token in word.split(" ") if token]


def strip_ascii_punctuation(token: Column) -> Column:
    """Remove ASCII punctuation from both ends of a token; it may become empty."""
    return F.btrim(token, F.lit(ASCII_PUNCTUATION))


# English stop words, in the order of the classic NLTK list (179 entries).
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he",
    "him", "his", "himself", "she", "she's", "her", "hers", "herself", "it", "it's",
    "its", "itself", "they", "them", "their", "theirs", "themselves", "what",
    "which", "who", "whom", "this", "that", "that'll", "these", "those", "am",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've",
    "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn",
    "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn",
    "hasn't", "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't",
    "mustn", "mustn't", "needn", "needn't", "shan", "shan't", "shouldn",
    "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
)


def default_exclusions() -> tuple[str, ...]:
    """Stop words, single lowercase letters, single digits, ASCII punctuation and ``."""
    extra = list(string.ascii_lowercase) + list(string.digits) + list(ASCII_PUNCTUATION) + ["``"]
    seen: dict[str, None] = {}
    for w in list(ENGLISH_STOP_WORDS) + extra:
        seen.setdefault(w, None)
    return tuple(seen)
