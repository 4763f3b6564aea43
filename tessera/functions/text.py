"""Column expressions for cleaning and splitting text.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so it runs inside the JVM, in batch and streaming
plans alike, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"): 181 words.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him "
    "his himself she her hers herself it its itself they them their theirs themselves "
    "what which who whom this that these those am is are was were be been being have "
    "has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above "
    "below to from up down in out on off over under again further then once here "
    "there when where why how all any both each few more most other some such no nor "
    "not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's "
    "she's it's we're they're i've we've you've they've isn't aren't wasn't weren't "
    "haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()

# The six ASCII white-space characters text is split at: space, tab, line feed,
# carriage return, form feed and vertical tab (Java regex syntax).
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B]"

# Everything that is not a letter, a number, '_' or white space (any script).
NON_WORD_CLASS = "[^\\p{L}\\p{N}_\\s\\p{Z}]"

# Sentence boundaries: runs of '.', '!', '?' and line feeds.
SENTENCE_BREAKS = "[.!?\\n]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_word(c: Column | str) -> Column:
    """Delete every character that is neither a letter, a number, '_' nor white space."""
    return F.regexp_replace(_as_col(c), NON_WORD_CLASS, "")


def split_whitespace(c: Column | str) -> Column:
    """Split at each single white-space character; runs give empty pieces."""
    return F.split(_as_col(c), WHITESPACE_CLASS, -1)


def split_words(c: Column | str) -> Column:
    """Lower-case and split at each white-space character, dropping empty pieces at
    the end only: ``''`` gives ``['']`` and white space alone gives ``[]``.

    These are the pieces of Spark ML's ``Tokenizer``, as a column expression.
    """
    lowered = F.lower(_as_col(c))
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (F.when(lowered == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(split_whitespace(stripped)))


def is_stop_word(t: Column) -> Column:
    """Membership in the stop-word list; Spark turns a long IN list into a hash-set test."""
    return t.isin(*ENGLISH_STOP_WORDS)


def remove_stop_words(tokens: Column | str) -> Column:
    """Drop English stop words, keeping order and repeats."""
    return F.filter(_as_col(tokens), lambda t: ~is_stop_word(t))


def drop_blank(tokens: Column | str) -> Column:
    """Trim the six white-space characters from each token and drop empty ones."""
    trimmed = F.transform(
        _as_col(tokens), lambda t: F.regexp_replace(t, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", ""))
    return F.filter(trimmed, lambda t: t != "")


def clean_tokens(c: Column | str) -> Column:
    """Cleaned word tokens: strip punctuation and symbols, lower-case, split at white
    space, drop stop words and blanks.  ``Don't  stop the Café!`` gives
    ``[dont, stop, café]``."""
    pieces = split_whitespace(F.lower(strip_non_word(c)))
    # Pieces split at the six white-space characters cannot hold them, so trimming
    # them is a no-op here and one filter drops blanks and stop words together.
    return F.filter(pieces, lambda t: (t != "") & ~is_stop_word(t))


def word_tokens(c: Column | str) -> Column:
    """Cleaned tokens with stop words kept: strip, lower-case, split, drop empties."""
    pieces = split_whitespace(F.lower(strip_non_word(c)))
    return F.filter(pieces, lambda t: t != "")


def topic_terms(c: Column | str, min_length: int = 4) -> Column:
    """Topic-model terms: lower-case, split at white space, keep letters-only pieces
    of at least ``min_length`` characters that are not stop words.  Pieces with
    punctuation, digits or symbols are dropped, not cleaned."""
    pieces = split_whitespace(F.lower(_as_col(c)))
    return F.filter(pieces, lambda t: (F.length(t) >= min_length)
                    & t.rlike(r"^\p{L}+\z") & ~is_stop_word(t))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Adjacent ``n`` tokens joined by one space; fewer than ``n`` tokens give ``[]``."""
    arr = _as_col(tokens)
    size = F.size(arr)
    count = size - (n - 1)
    parts = [F.slice(arr, k + 1, count) for k in range(n)]
    if n == 1:
        joined = parts[0]
    elif n == 2:
        joined = F.zip_with(parts[0], parts[1], lambda a, b: F.concat(a, F.lit(" "), b))
    else:
        joined = F.transform(
            F.arrays_zip(*parts),
            lambda s: F.concat_ws(" ", *[s[str(k)] for k in range(n)]))
    return F.when(size >= n, joined).otherwise(F.array().cast("array<string>"))


def sentence_tokens(c: Column | str) -> Column:
    """Sentences as token arrays: split at runs of '.', '!', '?' and line feeds,
    clean each piece into tokens, and drop pieces without tokens."""
    pieces = F.split(_as_col(c), SENTENCE_BREAKS, -1)
    tokenized = F.transform(pieces, lambda p: word_tokens(p))
    return F.filter(tokenized, lambda toks: F.size(toks) > 0)


def contains_keyword(c: Column | str, keyword: str) -> Column:
    """True when the lower-cased keyword equals one of the text's cleaned tokens."""
    return F.coalesce(F.array_contains(word_tokens(c), keyword.lower()), F.lit(False))
