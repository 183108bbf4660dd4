"""Find the entries of a lexicon in words, spelled right or with one mistake."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

# Entries with fewer letters must be spelled right.
FUZZY_LETTERS = 5

# Signs that stand in for letters inside a word.
STAND_INS = "*@$!+"

_BREAK, _OTHER = 0, 1

# Letters with digits and stand-ins among them, and letters alone.
_RUN = re.compile(rf"(?:[^\W_]|[{re.escape(STAND_INS)}])+")
_LETTERS = re.compile(r"[^\W\d_]+")


class Entry(NamedTuple):
    """A lexicon entry; a stem also matches all words that it begins."""

    letters: str
    stem: bool


class Automaton(NamedTuple):
    """Transitions by symbol, the result of each state at the end of a word, and which states can still change.

    A result is 0 for none, else ``2 * entry + 1``, plus 1 if misspelled.
    """

    symbols: np.ndarray
    moves: np.ndarray
    results: np.ndarray
    alive: np.ndarray


def build_automaton(entries: list[Entry]) -> Automaton:
    """Intersect the trie of all entries with Levenshtein automata of distance one, as one deterministic automaton.

    A state is the set of trie nodes that a prefix of a word can have reached,
    each with the mistakes made so far: a wrong, a missing or an extra letter, or two
    neighbours swapped, never the first letter. Between two swapped letters,
    the one still to come stands in place of the number of mistakes.
    """
    children: list[dict[str, int]] = [{}]
    ends: list[tuple[int, bool] | None] = [None]
    fuzzy = [False]
    for index, (letters, stem) in enumerate(entries):
        node = 0
        for letter in letters:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append(None)
                fuzzy.append(False)
            node = children[node][letter]
            fuzzy[node] |= len(letters) >= FUZZY_LETTERS
        if ends[node] is None or stem:
            ends[node] = (index, stem)
    alphabet = sorted({c for e in entries for c in e.letters})
    symbols = np.array([_OTHER if chr(c).isalnum() or chr(c) in STAND_INS else _BREAK for c in range(1 << 16)], np.int32)
    for i, letter in enumerate(alphabet, 2):
        symbols[ord(letter)] = i

    def closed(places: set[tuple[int, int | str]]) -> frozenset:
        missing = {(child, 1) for node, wrong in places if not wrong and node
                   for child in children[node].values() if fuzzy[child]}
        return frozenset(places | missing)

    def result(places, stems_only: bool) -> int:
        found = [2 * ends[node][0] + 1 + wrong for node, wrong in places
                 if wrong in (0, 1) and ends[node] and (ends[node][1] or not stems_only) and (not wrong or len(entries[ends[node][0]].letters) >= FUZZY_LETTERS)]
        return min(found, key=lambda r: ((r - 1) % 2, r), default=0)

    def step(places: frozenset, letter: str | None) -> frozenset:
        after = set()
        for node, wrong in places:
            if wrong not in (0, 1):
                after |= {(node, 1)} if letter == wrong else set()
                continue
            if letter in children[node]:
                after.add((children[node][letter], wrong))
            if not wrong and node:
                if fuzzy[node]:
                    after.add((node, 1))
                after |= {(child, 1) for c, child in children[node].items() if c != letter and fuzzy[child]}
                after |= {(children[child][letter], c) for c, child in children[node].items()
                          if c != letter and letter in children[child] and fuzzy[children[child][letter]]}
        return closed(after)

    # A state is the set of places and the best stem passed so far; a stem spelled right ends the search.
    start = (frozenset({(0, 0)}), 0)
    known, queue, moves = {start: 0}, [start], []
    for places, passed in queue:
        row = []
        for symbol in range(len(alphabet) + 2):
            if symbol == _BREAK:
                final = passed or result(places, False)
                after = start if places == start[0] else (frozenset(), final)
            else:
                reached = step(places, alphabet[symbol - 2] if symbol > 1 else None)
                stem = min(filter(None, (passed, result(reached, True))), key=lambda r: ((r - 1) % 2, r), default=0)
                after = (frozenset() if stem % 2 else reached, stem)
                if not passed and not reached and places == start[0]:
                    after = (frozenset(), 0)
            if after not in known:
                known[after] = len(known)
                queue.append(after)
            row.append(known[after])
        moves.append(row)
    states = list(known)
    results = [min(filter(None, (passed, result(places, False))), key=lambda r: ((r - 1) % 2, r), default=0) for places, passed in states]
    return Automaton(symbols, np.array(moves, np.int32), np.array(results, np.int32), np.array([bool(p) for p, _ in states]))


def match_words(automaton: Automaton, words: list[str]) -> np.ndarray:
    """The result for the first run of letters in each word; all words advance together, one letter at a time."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols = np.where(codes < len(automaton.symbols), automaton.symbols[np.minimum(codes, len(automaton.symbols) - 1)], _BREAK)
    lengths = np.array([len(w) for w in words], np.int64)
    at = np.cumsum(lengths) - lengths
    stop = at + lengths
    state = np.zeros(len(words), np.int32)
    active = np.flatnonzero(lengths)
    while len(active):
        state[active] = automaton.moves[state[active], symbols[at[active]]]
        at[active] += 1
        active = active[automaton.alive[state[active]] & (at[active] < stop[active])]
    return automaton.results[state]


def find_entries(automaton: Automaton, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many entries each word holds, and their results word by word.

    A word is split at every sign that is no letter. Where none of the letters
    between digits and stand-ins give an entry spelled right, these signs are
    taken for letters.
    """
    runs, owner, whole = [], [], []
    for i, word in enumerate(words):
        for run in [word] if word.isalpha() else _RUN.findall(word):
            parts = [run] if run.isalpha() else [run, *_LETTERS.findall(run)]
            runs += parts
            owner += [i] * len(parts)
            whole += [len(parts) - 1] + [-1] * (len(parts) - 1)
    result = match_words(automaton, runs) if runs else np.zeros(0, np.int32)
    for at in np.flatnonzero(np.array(whole, np.int64) > 0):
        parts = slice(at + 1, at + 1 + whole[at])
        if (result[parts] % 2).any():
            result[at] = 0
        elif result[at]:
            result[parts] = 0
    found = np.flatnonzero(result)
    return np.bincount(np.array(owner, np.int64)[found], minlength=len(words)), result[found]
