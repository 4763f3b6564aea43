"""DuckDB spellings of the text expressions, for the reference SQL beside the queries.

RE2's ``\\s`` lacks the vertical tab, so the six white-space characters are
spelled out, as in the Spark expressions.
"""

from __future__ import annotations

from tessera.functions.text import ENGLISH_STOP_WORDS

# The English stop words as a DuckDB list literal.
STOP_WORDS_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"
NON_WORD = "[^\\p{L}\\p{N}_ \\t\\n\\r\\f\\x0B\\p{Z}]"


def pieces_sql(col: str) -> str:
    """Lower-cased pieces of ``col`` after deleting non-word characters."""
    return f"string_split_regex(lower(regexp_replace({col}, '{NON_WORD}', '', 'g')), '{WHITESPACE}')"


def word_tokens_sql(col: str) -> str:
    """Cleaned tokens with stop words kept."""
    return f"list_filter({pieces_sql(col)}, lambda x: x <> '')"


def clean_tokens_sql(col: str) -> str:
    """Cleaned tokens without stop words."""
    return f"list_filter({pieces_sql(col)}, lambda x: x <> '' AND NOT list_contains({STOP_WORDS_LIST}, x))"


def sentence_scores_sql(col: str, lexicon_map: str) -> str:
    """Lexicon score of every sentence of ``col``, given a DuckDB map expression."""
    sentences = (f"list_filter(list_transform(string_split_regex({col}, '[.!?\\n]+'), "
                 f"lambda piece: {word_tokens_sql('piece')}), lambda t: len(t) > 0)")
    return (f"list_transform({sentences}, lambda toks: least(greatest(2 + "
            f"list_sum(list_transform(toks, lambda w: coalesce({lexicon_map}[w], 0))), 0), 4)::INTEGER)")
