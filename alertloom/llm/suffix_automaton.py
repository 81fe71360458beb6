"""Cross-parsing (Ziv and Merhav, 1993) with a suffix automaton, vectorized across texts.

Each text is greedily split into *phrases*, each the longest match in the reference starting at the
current position. A byte missing from the reference forms its own phrase.
"""

from __future__ import annotations

import numpy as np

# The byte used to pad a block. It never occurs in normalized text.
PADDING = 0


def suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions. Paths from state 0 are exactly the reference's substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last_state = [-1], [0], 0
    for byte in reference:
        state, new_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[last_state] + 1)
        last_state = new_state
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = new_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[new_state] = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[new_state] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def parsing_table(reference: bytes) -> tuple[bytes, np.ndarray]:
    """Return a byte-to-column map and a flat transition table that restarts on a mismatch.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a phrase.
    """
    transitions = suffix_automaton(reference)
    alphabet = [PADDING, *sorted(set(reference))]
    n_columns = len(alphabet) + 1
    column_map = np.full(256, n_columns - 1, np.uint8)
    column_map[alphabet] = np.arange(len(alphabet))

    edges = [
        (state, *edge) for state, row in enumerate(transitions) for edge in row.items()
    ]
    states, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
    table = np.zeros((len(transitions), n_columns), np.int32)
    table[states, column_map[symbols]] = targets * n_columns * 2
    # Transitions from state 0 start a phrase. Missing transitions fall back to those of state 0.
    table[0] += 1
    table = np.where(table > 0, table, table[0])
    table[:, column_map[PADDING]] = np.arange(len(transitions)) * n_columns * 2
    return column_map.tobytes(), table.ravel()


def count_phrases(
    blocks: np.ndarray, column_map: bytes, table: np.ndarray
) -> np.ndarray:
    """Count the phrases in each column of the byte matrix `blocks`."""
    symbols = np.frombuffer(blocks.tobytes().translate(column_map), np.uint8).reshape(
        blocks.shape
    )
    entries, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
    for row in symbols:
        entries = table.take((entries >> 1) + row)
        phrase_counts += entries & 1
    return phrase_counts
