"""Text cleaning as JVM-side column expressions: UTF-8 repair, white space, emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the page cleaners see it: space, tab, LF, VT, FF and CR (Java's \s).
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Characters that may form an email atom. Markup mode also stops at angle brackets and
# quotes, so an address touching a tag or attribute does not eat the markup around it.
EMAIL_ATOM_TOKEN = r"[^.@\s]"
EMAIL_ATOM_MARKUP = r"[^.@\s<>\"']"
EMAIL_MODES = ("markup", "token")


def email_pattern(mode: str = "markup") -> str:
    """Dot-separated atoms, '@', then at least two dot-separated atoms.

    The address may not start inside a longer run of atom characters (the two
    look-behinds), and possessive quantifiers keep matching linear in the input length,
    so a long unbroken run such as an inline image cannot make the engine backtrack.
    """
    if mode not in EMAIL_MODES:
        raise ValueError(f"mode must be one of {EMAIL_MODES}, not {mode!r}")
    c = EMAIL_ATOM_MARKUP if mode == "markup" else EMAIL_ATOM_TOKEN
    return rf"(?<!{c})(?<!{c}\.){c}++(?:\.{c}++)*+@{c}++(?:\.{c}++)++"


def utf8_text(binary_col: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary_col.cast("string"))


def _may_hold_address(text: Column) -> Column:
    # Every address has an '@'. Most pages have none, and looking for one is far cheaper
    # than running the pattern, whose look-behinds are tried at every position.
    return F.instr(text, "@") > 0


def redact_emails(text: Column, mode: str = "markup", replacement: str = " ") -> Column:
    """Every email-shaped run replaced by one space; case is kept."""
    replaced = F.regexp_replace(text, F.lit(email_pattern(mode)), F.lit(replacement))
    return F.when(_may_hold_address(text), replaced).otherwise(text)


def count_emails(text: Column, mode: str = "markup") -> Column:
    """How many addresses redact_emails would replace (NULL for NULL text)."""
    found = F.regexp_count(text, F.lit(email_pattern(mode))).cast("int")
    return F.when(_may_hold_address(text), found).when(text.isNotNull(), F.lit(0))


def collapse_whitespace(text: Column) -> Column:
    """Each run of white space becomes one space; a leading and a trailing space go.

    No-break and other Unicode spaces are kept. Idempotent.
    """
    collapsed = F.regexp_replace(text, F.lit(WHITESPACE_CLASS + "+"), F.lit(" "))
    # trim removes U+0020 only, which after collapsing is at most one space at each end
    return F.trim(collapsed)


def strip_line_feeds(text: Column) -> Column:
    """Every LF removed; CR kept and no space inserted, so words can join."""
    return F.translate(text, "\n", "")


def strip_link_marker(text: Column, marker: str = "[[!;;;;") -> Column:
    """Every literal link marker removed; closing brackets stay."""
    return F.replace(text, F.lit(marker), F.lit(""))


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other characters, non-ASCII letters included, stay as they are.

    Host names and header names compare without ASCII case, as the protocols define
    it; Unicode lower-casing would also fold characters those rules leave alone.
    """
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

