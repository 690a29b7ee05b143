"""Text standardisation rules for names, emails and geography."""

from __future__ import annotations

# A letter starts a word at the start of the text or after white space or ASCII
# punctuation other than the apostrophe, so "mary-jane" becomes "Mary-Jane" and
# "o'neil" becomes "O'neil".
WORD_START = r"(?<=[\s\p{Punct}&&[^\x27]])"


def trim_spaces(expr: str) -> str:
    """Remove leading and trailing space characters (U+0020) only; tabs stay."""
    return f"trim({expr})"


def title_case(expr: str) -> str:
    """Upper-case the first letter of every word and lower-case every other letter."""
    return (
        f"array_join(transform(split({expr}, r'{WORD_START}', -1), "
        f"w -> concat(upper(left(w, 1)), lower(substr(w, 2)))), '')"
    )


def blank_to_null(expr: str) -> str:
    """NULL for the empty string, the value otherwise."""
    return f"nullif({expr}, '')"
