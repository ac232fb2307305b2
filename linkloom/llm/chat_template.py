"""Chat template that serializes turns as consecutive `<turn>role<say>text</turn>` lines.

A turn that overflows into another window continues as `<more>text</turn>`. Anything in a role or
text that resembles a control string is reversibly escaped with an extra backslash after its `<`.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

OPEN = "<turn>"
SAY = "<say>"
MORE = "<more>"
CLOSE = "</turn>\n"
# Matches what follows the `<` of a control string or of a tokenizer's special token.
CONTROL_SUFFIX_PATTERN = r"\\*(?:/?turn>|say>|more>|\|)"
# Initial estimate of characters per token when searching for a split point.
FIRST_GUESS = 6


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn as a template line, escaping its role and text."""
    role, text = (
        regexp_replace(column, f"<(?={CONTROL_SUFFIX_PATTERN})", r"<\\")
        for column in (role, text)
    )
    return concat(lit(OPEN), role, lit(SAY), text, lit(CLOSE))


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original form."""
    return re.sub(rf"<\\(?={CONTROL_SUFFIX_PATTERN})", "<", text)


def text_start(line: str) -> int:
    """Return the offset of the text in a rendered line."""
    return len(MORE) if line.startswith(MORE) else line.index(SAY) + len(SAY)


def parse_window(text: str) -> list[tuple[str | None, str]]:
    """Parse a window into unescaped (role, text) pairs. The role of a continued turn is None."""
    turns = []
    for line in text.split(CLOSE)[:-1]:
        header = line[: text_start(line)]
        body = line[text_start(line) :]
        role = None if header == MORE else unescape(header[len(OPEN) : -len(SAY)])
        turns.append((role, unescape(body)))
    return turns


def split_turn_line(
    line: str, max_tokens: int, count_tokens: Callable[[str], int]
) -> Iterator[tuple[str, int]]:
    """Split a turn into lines of at most `max_tokens` tokens, yielding each with its token count.

    Splits before a nearby space where possible. A line can exceed the limit only if the role uses
    the entire token budget.
    """
    header = line[: text_start(line)]
    body = unescape(line[text_start(line) : -len(CLOSE)])
    offset = 0
    while header != MORE or offset < len(body):
        size = min(len(body) - offset, max_tokens * FIRST_GUESS)
        min_size = int(header == MORE)
        while True:
            space_index = body.rfind(
                " ", offset + size * 9 // 10 + 1, offset + size + 1
            )
            if space_index > 0 and offset + size < len(body):
                size = space_index - offset
            chunk = (
                header
                + re.sub(
                    f"<(?={CONTROL_SUFFIX_PATTERN})",
                    r"<\\",
                    body[offset : offset + size],
                )
                + CLOSE
            )
            if (n_tokens := count_tokens(chunk)) <= max_tokens or size == min_size:
                break
            size = max(min_size, size * max_tokens // n_tokens)
        yield chunk, n_tokens
        header, offset = MORE, offset + size
