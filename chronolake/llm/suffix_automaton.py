"""A word-level suffix automaton (Blumer et al., 1985), stored in plain lists so that it can be broadcast."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

# Per state: its transitions, its suffix link, and the length of the longest word sequence that leads to it.
Automaton = tuple[list[dict], list[int], list[int]]


def new_automaton() -> Automaton:
    """Return an empty automaton."""
    return [{}], [-1], [0]


def add_passage(automaton: Automaton, words: Iterable[Hashable]) -> list[int]:
    """Add a passage and return, for each word, the length of the longest previously added sequence ending there.

    Each passage is prefixed with a unique sentinel, so that matches cannot cross passage boundaries.
    """
    transitions, suffix_link, max_length = automaton
    last, match_lengths = 0, []
    for word in (len(transitions), *words):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_link[state]
        if state >= 0:
            suffix_link[last] = target = transitions[state][word]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = suffix_link[state]
        match_lengths.append(max_length[suffix_link[last]])
    return match_lengths[1:]


def matching_statistics(automaton: Automaton, words: Iterable[Hashable]) -> list[int]:
    """Return, for each word, the length of the longest sequence ending there that occurs in an added passage."""
    transitions, suffix_link, max_length = automaton
    state, length, match_lengths = 0, 0, []
    for word in words:
        while state and word not in transitions[state]:
            state = suffix_link[state]
            length = max_length[state]
        state = transitions[state].get(word, 0)
        length = length + 1 if state else 0
        match_lengths.append(length)
    return match_lengths
