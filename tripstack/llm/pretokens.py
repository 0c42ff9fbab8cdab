"""Pre-token boundaries by scanning transition functions instead of a regular expression.

The split rules are a small automaton over character classes: contractions such as
``'s``, runs of letters, of digits and of other visible characters, each with one
space in front, and runs of white space.  What a character does is a function from
the automaton's state before it to the state after it.  Composing such functions is
associative, so a text of any length is scanned in rows side by side: each row is
reduced to one function, the rows' functions give the state in which each row
starts, and a second sweep finds the state at every character.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

LETTER, DIGIT, OTHER, SHORT, LONG, RUN, SPACE, BREAK = range(8)
"""What a character is to the automaton.

``SHORT`` and ``LONG`` are apostrophes before one or two letters that they may form a
contraction with.  White space is ``RUN`` before more of it and at the end of a text;
before a visible character it is ``SPACE`` if it is a space, else ``BREAK``.
"""

FRESH, LETTERS, DIGITS, OTHERS, BLANKS, JOINING, ONE_MORE, TWO_MORE = range(8)
"""States: what the token so far is. ``JOINING``: a space that the next character joins."""

#: Unicode's characters with the property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character, and whether it begins a token."""
    if kind == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (FRESH if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, JOINING)
    if kind == DIGIT:
        return DIGITS, state not in (DIGITS, JOINING)
    if kind in (OTHER, SHORT, LONG):
        if state in (OTHERS, JOINING) or kind == OTHER:
            return OTHERS, state not in (OTHERS, JOINING)
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    if kind == RUN:
        return BLANKS, state != BLANKS
    return (JOINING if kind == SPACE else FRESH), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions by number (row: state after each state), their composition, next states and token starts.

    The first 16 functions are those of the 8 kinds and of the 8 kinds at the start
    of a text, which forget the state before.
    """
    steps = [[_step(s, k) for s in range(8)] for k in range(8)] + [[_step(FRESH, k)] * 8 for k in range(8)]
    functions = [tuple(x for x, _ in row) for row in steps]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    i = 0
    while i < len(functions):
        for j in range(16):
            both = tuple(functions[j][x] for x in functions[i])
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
        i += 1
    table = np.array(functions, np.uint8)
    compose = np.array([[known[tuple(g[f].tolist())] for g in table] for f in table], np.uint16)
    return table, compose, table[:16].copy(), np.array([[x for _, x in row] for row in steps])


def _states(functions: np.ndarray, start: int = FRESH, width: int = 256) -> np.ndarray:
    """State before each character."""
    table, compose, *_ = _automaton()
    n = len(functions)
    if n <= width:
        states = np.empty(n, np.uint8)
        for i, f in enumerate(functions.tolist()):
            states[i] = start
            start = int(table[f, start])
        return states
    rows = -(-n // width)
    padded = np.zeros(rows * width, functions.dtype)
    padded[:n] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, width).T)
    total = columns[0].astype(np.uint16)
    flat = compose.reshape(-1)
    for column in columns[1:]:
        total = flat[total.astype(np.int32) * len(table) + column]
    state = _states(total, start, width)
    states, after = np.empty((width, rows), np.uint8), table.reshape(-1)
    for i, column in enumerate(columns):
        states[i] = state
        state = after[column.astype(np.int32) * 8 + state]
    return states.T.reshape(-1)[:n]


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point, apart from what depends on the next ones."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        group = unicodedata.category(chr(i))[0]
        if group in "LN":
            kinds[i] = LETTER if group == "L" else DIGIT
    kinds[WHITE_SPACE] = RUN
    return kinds


def token_starts(chars: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where tokens begin in the code points of several texts; ``heads``: where the non-empty texts begin."""
    if not len(chars):
        return np.zeros(0, np.int64)
    kinds = _kinds()[chars]
    first = np.zeros(len(chars) + 2, bool)
    first[heads] = True
    first[len(chars) :] = True
    blank = kinds == RUN
    before_visible = np.zeros(len(chars), bool)
    before_visible[:-1] = ~blank[1:]
    before_visible &= blank & ~first[1 : len(chars) + 1]
    kinds[before_visible] = np.where(chars[before_visible] == 0x20, SPACE, BREAK)
    marks = np.flatnonzero(chars == ord("'"))
    follows = np.concatenate([chars, np.zeros(2, chars.dtype)])
    one, two = follows[marks + 1], follows[marks + 2]
    inside = ~first[marks + 1]
    kinds[marks[inside & np.isin(one, [ord(x) for x in SHORT_ENDINGS])]] = SHORT
    pairs = np.any([(one == ord(a)) & (two == ord(b)) for a, b in LONG_ENDINGS], axis=0)
    kinds[marks[inside & pairs & ~first[marks + 2]]] = LONG
    kinds[heads] += 8
    *_, begins = _automaton()
    return np.flatnonzero(begins.reshape(-1)[kinds.astype(np.int32) * 8 + _states(kinds)])


def split(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of each text; joined, they are the text again."""
    lengths = np.array([len(x) for x in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = "".join(texts)
    starts = token_starts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets[:-1][lengths > 0])
    cuts = [*starts.tolist(), len(joined)]
    found = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
    first = np.searchsorted(starts, offsets).tolist()
    return [found[a:b] for a, b in zip(first, first[1:])]
