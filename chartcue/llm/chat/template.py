"""A chat template that round-trips losslessly for any message content.

    <s>[SYS] system text [/SYS][INST] user text [/INST][ANS] assistant text </s>

Any other role is named explicitly, as in `[ROLE] tool [SAYS] its text [/ROLE]`.

To prevent turn injection, control strings in the text are escaped with a backslash after the first
character, so `</s>` becomes `<\\/s>`, and `<\\/s>` in turn becomes `<\\\\/s>`. All other text is
unchanged.
"""

import re
from collections.abc import Iterable
from itertools import chain

BEGIN = "<s>"
# Opening and closing control strings for each role.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (BEGIN, *chain(*_ROLE_DELIMITERS.values()), _ROLE, _SAYS, _END_ROLE)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(
    "|".join(rf"{re.escape(tag[0])}\\*+{re.escape(tag[1:])}" for tag in CONTROL_STRINGS)
)
_ROLE_BY_OPENING_TAG = {
    open_tag: role for role, (open_tag, _) in _ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render `(role, text)` pairs and return the training text and its loss mask.

    The mask lists the half-open code point range of each assistant message.
    """
    parts = [BEGIN]
    length = len(BEGIN)
    loss_spans = []
    for role, text in turns:
        open_tag, close_tag = _ROLE_DELIMITERS.get(role) or (
            f"{_ROLE} {escape(role)} {_SAYS}",
            _END_ROLE,
        )
        body = escape(text)
        start = length + len(open_tag) + 1
        if role == "assistant":
            loss_spans.append((start, start + len(body)))
        parts.append(f"{open_tag} {body} {close_tag}")
        length += len(parts[-1])
    return "".join(parts), loss_spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by `render` back into `(role, text)` pairs.

    Raises:
        ValueError: If the text does not follow the chat template.
    """
    parts = _CONTROL_PATTERN.split(formatted)
    turns, role = [], ""
    for tag, content in zip(parts[1::2], parts[2::2]):
        if tag == _ROLE:
            role = unescape(content[1:-1])
        elif tag == _SAYS or tag in _ROLE_BY_OPENING_TAG:
            turns.append((_ROLE_BY_OPENING_TAG.get(tag, role), unescape(content[1:-1])))
    if render(turns)[0] != formatted:
        raise ValueError("the text does not follow the chat template")
    return turns
