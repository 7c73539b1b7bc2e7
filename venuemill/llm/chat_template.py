"""Chat template turn delimiters, control string escaping, and parsing of formatted text."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

ASSISTANT = "assistant"
# Opening and closing delimiters for each standard role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# Any other role is named explicitly: [ROLE]tool[TURN]text[/TURN].
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_OF_TURN = "[/TURN]"
CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    _ROLE,
    _TURN,
    _END_OF_TURN,
)

# Escaping inserts a backslash after the first character of a control string, even if it already has backslashes there.
# All other text is unchanged, and removing one backslash restores the original.
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(delimiter[1:]) for delimiter in CONTROL_STRINGS
)
_ESCAPE_PATTERN = rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))"
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))")
_DELIMITER_PATTERN = re.compile(
    "({})".format("|".join(map(re.escape, CONTROL_STRINGS)))
)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: Column | str) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN, r"$1\\")


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def turn_delimiters(role: Column) -> tuple[Column, Column]:
    """Return the opening and closing delimiters that wrap a turn's escaped text."""
    opening = concat(lit(_ROLE), escape(role), lit(_TURN))
    closing = lit(_END_OF_TURN)
    for role_name, delimiters in ROLE_DELIMITERS.items():
        opening = when(role == role_name, delimiters[0]).otherwise(opening)
        closing = when(role == role_name, delimiters[1]).otherwise(closing)
    return opening, closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    segments = _DELIMITER_PATTERN.split(formatted)
    for before, delimiter, after in zip(segments[0::2], segments[1::2], segments[2::2]):
        if delimiter == _TURN:
            yield unescape(before), unescape(after)
        elif delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER[delimiter], unescape(after)
