"""Extract tokens, hashtags, links and mentions from post text.

A token is a non-empty substring delimited by ASCII whitespace, which is exactly what ``\\s`` matches
in Java. Case, punctuation and Unicode form are preserved. The extractors match directly against the
text to avoid copying unrelated tokens. Text with no match yields null or an empty array.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"\S+"
_HASHTAG_PATTERN = r"#(?<!\S#)\S*"
_URL_PATTERN = r"(?<!\S)\S*?http\S*"
_LINK_PATTERN = r"(?i)(?<!\S)\S*?https?://\S*"
_LINK_HOST_PATTERN = r"(?i)https?://([a-z0-9.-]*)"
_MENTION_PATTERN = r"@(?<!\S@)([A-Za-z0-9_]+)"
_TAG_BODY_PATTERN = r"^#([\p{L}\p{M}\p{Nd}_]*)"
_TRAILING_PUNCTUATION_PATTERN = r"(?<![\p{P}\p{S}])[\p{P}\p{S}]++\z"
_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def _extract_matches(
    text: str, pattern: str, required_substring: str, group: int = 0
) -> Column:
    """Extract all matches of ``pattern``, skipping the regex for text without ``required_substring``."""
    return F.when(
        F.contains(text, F.lit(required_substring)),
        F.regexp_extract_all(text, F.lit(pattern), group),
    )


def extract_tokens(text: str = "text") -> Column:
    """Extract all tokens in order, including duplicates."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def extract_matching_tokens(words: Iterable[str], text: str = "text") -> Column:
    """Extract the tokens that exactly match one of ``words``."""
    # A single SQL IN list is much faster to build than one Column per word, and hex literals need no escaping.
    literals = (
        ", ".join(f"string(X'{word.encode().hex()}')" for word in words) or "NULL"
    )
    return F.expr(
        f"filter(regexp_extract_all(`{text}`, r'{_TOKEN_PATTERN}', 0), token -> token IN ({literals}))"
    )


def extract_hashtags(text: str = "text") -> Column:
    """Extract the tokens that start with ``#``."""
    return _extract_matches(text, _HASHTAG_PATTERN, "#")


def extract_urls(text: str = "text") -> Column:
    """Extract the tokens that contain lowercase ``http``."""
    return _extract_matches(text, _URL_PATTERN, "http")


def links(text: str = "text") -> Column:
    """Extract the tokens that contain ``http://`` or ``https://``, ignoring case."""
    return _extract_matches(text, _LINK_PATTERN, "://")


def extract_mentions(text: str = "text") -> Column:
    """Extract the name following each token's leading ``@``, preserving case."""
    return _extract_matches(text, _MENTION_PATTERN, "@", group=1)


def words(text: str = "text") -> Column:
    """Extract runs of letters, marks and digits, preserving case. Any other character is a delimiter."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def text_digest(text: str = "text") -> Column:
    """Return a 128-bit hash of the text, used as a grouping key when aggregating tokens back into rows."""
    return F.unhex(F.md5(text))


def is_hashtag(token: Column | str) -> Column:
    return F.startswith(token, F.lit("#"))


def is_url(token: Column | str) -> Column:
    return F.contains(token, F.lit("http"))


def is_plain_token(token: Column | str) -> Column:
    """Return true if the token is not a hashtag, mention or URL."""
    return ~(is_hashtag(token) | F.startswith(token, F.lit("@")) | is_url(token))


def is_blank(text: str) -> Column:
    return ~F.regexp_like(text, F.lit(r"\S"))


def folded(token: Column | str) -> Column:
    """Lowercase a token and strip trailing punctuation and symbols."""
    token = F.col(token) if isinstance(token, str) else token
    # Fast path: most tokens end in a lowercase ASCII letter and can skip the regex.
    ends_with_letter = F.substring(token, -1, 1).between("a", "z")
    return F.lower(
        F.when(ends_with_letter, token).otherwise(
            F.regexp_replace(token, _TRAILING_PUNCTUATION_PATTERN, "")
        )
    )


def extract_link_host(link: str) -> Column:
    """Extract the lowercased host after a link's first scheme, without a leading ``www.`` or trailing dots."""
    host = F.lower(F.regexp_extract(link, _LINK_HOST_PATTERN, 1))
    return F.rtrim(F.regexp_replace(host, r"^www\.", ""), F.lit("."))


def extract_tag_body(hashtag: str) -> Column:
    """Extract the lowercased run of letters, marks, digits and underscores after a hashtag's ``#``."""
    return F.lower(F.regexp_extract(hashtag, _TAG_BODY_PATTERN, 1))


def normalize_nfc(text: str) -> Column:
    """Normalize the text to Unicode NFC.

    Spark has no built-in for this, so it uses a pandas UDF. ASCII text is already normalized and
    is passed to the UDF as null.
    """
    normalize = F.pandas_udf(
        lambda texts: texts.astype("string").str.normalize("NFC"), "string"
    )
    non_ascii = F.when(F.octet_length(text) > F.length(text), F.col(text))
    return F.coalesce(normalize(non_ascii), F.col(text))
