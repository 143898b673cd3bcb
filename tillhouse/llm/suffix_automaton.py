"""Suffix automaton construction (Blumer et al., 1985) and vectorised cross-parsing of other texts against it."""

import numpy as np

# Pads the last chunk of a text. It must not occur in the input and never starts a phrase.
PADDING = b"\0"


def build_automaton(text: bytes) -> np.ndarray:
    """Build (state, byte, next state) transition rows that match exactly the substrings of `text` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    max_lengths = [0]
    suffix_links = [-1]
    last_state = 0
    for byte in text:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    transition_rows = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(transition_rows, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Count the greedy longest-match phrases in each byte column of `chunks`. An unknown byte counts as one phrase."""
    states, labels, targets = automaton.T
    alphabet = np.unique(labels)
    symbol_ids = np.ones(256, np.int32)
    symbol_ids[PADDING[0]], symbol_ids[alphabet] = 0, np.arange(len(alphabet)) + 2
    n_symbols = len(alphabet) + 2

    # Each entry packs the next state's row offset with a low bit that marks the start of a phrase. When a match
    # cannot be extended, the entry falls back to the start state's transition.
    start_row = np.zeros(n_symbols, np.int32)
    start_row[symbol_ids[labels[states == 0]]] = 2 * n_symbols * targets[states == 0]
    start_row[1:] += 1
    transition_table = np.tile(start_row, targets.max(initial=0) + 1)
    transition_table[states * n_symbols + symbol_ids[labels]] = (
        2 * n_symbols * targets + (states == 0)
    )

    offsets, phrase_counts = np.zeros((2, chunks.shape[1]), np.int32)
    for row in chunks:
        entries = transition_table.take(offsets + symbol_ids.take(row))
        phrase_counts += entries & 1
        offsets = entries >> 1
    return phrase_counts
