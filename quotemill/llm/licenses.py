"""Detect license notices and texts using templates with optional and variable regions.

Templates use the SPDX license list markup:

    <<beginOptional>> ... <<endOptional>>   optional region; may be nested
    <<var;name="x";match="a|b c">>          one of the listed phrases
    <<var;name="x";match=".{0,20}">>        wildcard for as many words as can fit in 20 characters
    <<var;name="x";match=".+">>             any other pattern: wildcard for any number of words

An unbounded wildcard is non-greedy: it ends where the rest of its template first matches, or at the
end of the text if the template has no more literal words.

All other text is required and must match word for word. A word is a run of ASCII letters, digits
and non-ASCII characters, with A-Z lowercased, so punctuation, comment markers and line breaks are
ignored. The templates compile to a single word-level automaton, and the scan runs in one pass
without a shuffle.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    find_key_matches,
    parent_indices,
    apply_text_udf,
    find_run_starts,
    to_struct_lists,
)
from quotemill.llm.corpus import text_or_empty, with_struct_fields
from quotemill.llm.license_templates import TEMPLATES, Template
from quotemill.llm.words import NO_PUNCTUATION, Words
from quotemill.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_START_STATE = 0
_OTHER_WORD, _ANY_WORD, _FIRST_WORD = range(3)

_SCAN_RESULT_SCHEMA = (
    "n_words long, coverage double, "
    "matches array<struct<template: string, label: string, first_word: long, n_words: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `matches`, `licenses` (sorted distinct match labels) and `coverage` columns.

    Only the longest match is kept for each template and start position; word positions are
    zero-based. Coverage is the fraction of words inside a match. Rows are scanned independently,
    and a null or empty text has no words, no matches and coverage 0.
    """
    automaton = _Automaton([template.markup for template in templates])
    names = pa.array([template.name for template in templates], pa.string())
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> list:
        words = Words.of(texts, NO_PUNCTUATION)
        start, template_idx, length = automaton.matches(words)
        doc_idx = parent_indices(words.bounds, start)
        max_end = np.maximum.accumulate(start + length)
        newly_covered = max_end - np.maximum(start, np.append(0, max_end)[:-1])
        matches = to_struct_lists(
            doc_idx,
            len(texts),
            template=names.take(template_idx),
            label=labels.take(template_idx),
            first_word=start - words.bounds[doc_idx],
            n_words=length,
        )
        covered_counts = np.bincount(doc_idx, newly_covered, len(texts))
        return [words.counts, covered_counts / np.maximum(words.counts, 1), matches]

    scanned = with_struct_fields(
        docs, apply_text_udf(scan_batch, _SCAN_RESULT_SCHEMA, text_or_empty(text_col))
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.label"))
    )


class _Automaton:
    """An NFA without epsilon transitions, with one state per template word."""

    def __init__(self, markups: Sequence[str]):
        self._symbols: dict[str, int] = {}
        self._edges: list[tuple[int, int, int]] = []
        self._states = 1
        accept_states = [self._compile(markup) for markup in markups]
        self._accepts = np.full(self._states, -1)
        for template_idx, states in enumerate(accept_states):
            self._accepts[list(states)] = template_idx
        self._alphabet = _FIRST_WORD + len(self._symbols)
        source, symbol, self._targets = (
            np.array(sorted(self._edges), np.int64).reshape(-1, 3).T
        )
        self._moves = source * self._alphabet + symbol
        self._last_states = np.array(
            [max(states) for states in accept_states], np.int64
        )
        # Self-loop states of unbounded wildcards, and the symbols that exit each one.
        self._loops = source[source == self._targets]
        self._exits = {loop: symbol[source == loop] for loop in self._loops}

    def matches(self, words: Words) -> np.ndarray:
        """Return each match's start, template and length, sorted. All starts advance in lockstep."""
        symbol_idx = pc.index_in(
            words.vocabulary, pa.array(list(self._symbols), words.vocabulary.type)
        )
        symbols = (
            pc.add(symbol_idx, _FIRST_WORD)
            .fill_null(_OTHER_WORD)
            .to_numpy()[words.codes]
        )
        start = np.flatnonzero(np.isin(np.arange(self._alphabet), self._moves)[symbols])
        state = np.full(len(start), _START_STATE)
        pos = start
        accepted = []

        @cache
        def find_exits(loop: int) -> np.ndarray:
            return np.append(
                np.flatnonzero(np.isin(symbols, self._exits[loop])), len(symbols)
            )

        while True:
            row = state * self._alphabet
            run_idx, edge_idx = find_key_matches(
                self._moves, np.concatenate([row + symbols[pos], row + _ANY_WORD])
            )
            next_keys = (
                np.tile(start, 2)[run_idx] * self._states + self._targets[edge_idx]
            )
            run_keys, first_idx = np.unique(next_keys, return_index=True)
            (start, state), pos = (
                np.divmod(run_keys, self._states),
                np.tile(pos, 2)[run_idx[first_idx]] + 1,
            )
            candidates = np.stack([start, self._accepts[state], pos - start])
            accepted.append(candidates[:, self._accepts[state] >= 0])
            doc_end = words.bounds[parent_indices(words.bounds, start) + 1]
            is_active = (pos < doc_end) & ~self._closed(run_keys)
            start = start[is_active]
            state = state[is_active]
            pos = pos[is_active]
            if not len(start):
                break
            pos = np.minimum(
                self._skip(start, state, pos, find_exits), doc_end[is_active] - 1
            )
        start, template_idx, length = matches = np.hstack(accepted)
        matches = matches[:, np.lexsort([-length, template_idx, start])]
        return matches[:, find_run_starts(*matches[:2])]

    def _closed(self, run_keys: np.ndarray) -> np.ndarray:
        """Flag runs still in an unbounded wildcard when the rest of their template has just matched."""
        state = run_keys % self._states
        last_keys = (
            run_keys
            - state
            + self._last_states[np.searchsorted(self._last_states, state)]
        )
        lo, hi = np.searchsorted(
            run_keys[self._accepts[state] >= 0], [run_keys, last_keys], "right"
        )
        return np.isin(state, self._loops) & (lo < hi)

    def _skip(
        self,
        start: np.ndarray,
        state: np.ndarray,
        pos: np.ndarray,
        find_exits: Callable,
    ) -> np.ndarray:
        """Skip to the next exit word for each start whose runs are all in unbounded wildcards."""
        next_pos = pos.copy()
        for loop in np.intersect1d(state, self._loops):
            in_loop = state == loop
            next_pos[in_loop] = find_exits(loop)[
                np.searchsorted(find_exits(loop), pos[in_loop])
            ]
        group_starts = find_run_starts(start)
        return np.repeat(
            np.minimum.reduceat(next_pos, group_starts),
            np.diff(group_starts, append=len(start)),
        )

    def _compile(self, markup: str) -> set[int]:
        """Add a template to the automaton and return its accepting states."""
        frontier, optional_stack = {_START_STATE}, []
        for position, part in enumerate(
            re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)
        ):
            if position % 2 == 0:
                frontier = self._wording(frontier, part)
            elif part.startswith("beginOptional"):
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif alternatives := re.fullmatch(
                r'var;.*match="([\w\s|-]+)"', part, re.DOTALL
            ):
                frontier = set().union(
                    *(
                        self._wording(frontier, phrase)
                        for phrase in alternatives[1].split("|")
                    )
                )
            elif part.startswith("var;"):
                bound = re.search(r'match="\.\{(?:\d*,)?(\d+)\}\??"', part)
                frontier = self._free_region(
                    frontier, (int(bound[1]) + 1) // 2 if bound else None
                )
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or _START_STATE in frontier:
            raise ValueError(
                "a template needs mandatory wording, and must close its regions"
            )
        return frontier

    def _wording(self, frontier: set[int], text: str) -> set[int]:
        for word in text.encode().translate(NO_PUNCTUATION).split():
            symbol = self._symbols.setdefault(
                word.decode(), _FIRST_WORD + len(self._symbols)
            )
            frontier = self._step(frontier, symbol)
        return frontier

    def _free_region(self, frontier: set[int], max_words: int | None) -> set[int]:
        """Add a wildcard. It never starts a match, since it is optional and would match everywhere."""
        sources = frontier - {_START_STATE}
        if sources and max_words is None:
            (loop,) = self._step(sources, _ANY_WORD)
            self._edges.append((loop, _ANY_WORD, loop))
            return frontier | {loop}
        for _ in range(max_words if sources else 0):
            sources = self._step(sources, _ANY_WORD)
            frontier = frontier | sources
        return frontier

    def _step(self, frontier: set[int], symbol: int) -> set[int]:
        self._edges += [(source, symbol, self._states) for source in frontier]
        self._states += 1
        return {self._states - 1}
