"""Finite automata as transition arrays, run over many pieces of text in step.

A nondeterministic automaton is given by a start set and a function from a set of
states and a symbol to the next set. Subset construction turns it into an array
``table[state, symbol]``; minimisation merges states that no continuation can tell
apart. ``run`` advances one state per piece of text, all pieces by one symbol at a
time, so the cost per symbol is an array lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

#: Symbols of a piece that are read in one go.
CHUNK = 4096


def determinise(start: frozenset, step: Callable[[frozenset, int], frozenset], symbols: int,
                output: Callable[[frozenset], Hashable]) -> tuple[np.ndarray, list]:
    """Subset construction: the transition array (start state 0) and each state's output."""
    known, order, rows = {start: 0}, [start], []
    for states in order:
        row = []
        for symbol in range(symbols):
            after = step(states, symbol)
            if after not in known:
                known[after] = len(order)
                order.append(after)
            row.append(known[after])
        rows.append(row)
    return np.array(rows, np.int32), [output(s) for s in order]


def minimise(table: np.ndarray, outputs: list) -> tuple[np.ndarray, list]:
    """Merge equivalent states by refining the classes of equal output until they are stable."""
    names = {o: i for i, o in enumerate(dict.fromkeys(outputs))}
    group, count = np.array([names[o] for o in outputs]), len(names)
    while True:
        _, first, refined = np.unique(np.column_stack([group, group[table]]), axis=0,
                                      return_index=True, return_inverse=True)
        group = refined.ravel()
        if len(first) == count:
            break
        count = len(first)
    swap = np.arange(count)  # the start state stays at 0
    swap[[0, group[0]]] = group[0], 0
    group, first = swap[group], first[swap]
    return group[table[first]].astype(np.int32), [outputs[i] for i in first]


def run(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
        sticky: int | None = None) -> np.ndarray:
    """Final state of each piece ``symbols[start:end]``, read from state 0.

    With ``sticky``, states from that number on are kept once reached. Long pieces are cut into
    chunks that all start from state 0 at once; those that really begin in another state are
    read again, until every chunk begins where the one before it ended.
    """
    chunks = np.maximum(-(-(ends - starts) // CHUNK), 1)
    last = np.cumsum(chunks) - 1
    at = starts.repeat(chunks) + (np.arange(chunks.sum()) - (last - chunks + 1).repeat(chunks)) * CHUNK
    to = np.minimum(at + CHUNK, ends.repeat(chunks))
    begin = np.zeros(len(at), np.int32)
    final = _advance(table, symbols, at, to, begin, sticky)
    inner = np.setdiff1d(np.arange(len(at)), last - chunks + 1)  # chunks that follow another
    while len(wrong := inner[begin[inner] != final[inner - 1]]):
        begin[wrong] = final[wrong - 1]
        final[wrong] = _advance(table, symbols, at[wrong], to[wrong], begin[wrong], sticky)
    return final[last]


def _advance(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             begin: np.ndarray, sticky: int | None) -> np.ndarray:
    """Final state of each piece, read from its state in ``begin``."""
    width = table.shape[1]
    flat = (table * width).ravel()  # states are held as row offsets
    if sticky is not None:
        flat = flat.copy()
        for state in range(sticky, len(table)):
            flat[state * width:(state + 1) * width] = state * width
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, longest_first = starts[order], lengths[order]
    state = begin[order] * width
    alive = len(starts)
    for t in range(int(longest_first[0]) if alive else 0):
        while longest_first[alive - 1] <= t:
            alive = int(np.searchsorted(-longest_first[:alive], -t, side="left"))
        now = state[:alive]
        now += symbols[at[:alive] + t]
        state[:alive] = flat[now]
    final = np.empty(len(starts), np.int32)
    final[order] = state // width
    return final
