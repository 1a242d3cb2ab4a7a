"""Finds the minimum-cost edits that make conversation roles alternate, using min-plus matrices over a grammar.

The role initials of a valid conversation match ``(s?(ua)+)?``, which a four-state automaton recognizes. For a span of
rows, matrix entry ``[i, j]`` is the minimum cost of editing the span so that it transitions from state ``i`` to state
``j``. A grammar rule's matrix is the min-plus product of its two children's matrices, so it is computed once and reused.

Each entry's edit script (the initials of its edits) is stored as a rope: a rule records only the intermediate state
between its children. Insertions are attributed to the following row, so the scripts of a span are prefix-free.
Concatenated scripts therefore compare by their left part, then their right, and a rank per entry is enough to break
ties without materializing them.
"""

from typing import NamedTuple, Self

import numpy as np

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.re_pair import compress

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)

# A row's symbol encodes its role initial and fault (none, truncated, duplicate or blank). END_SYMBOL ends a conversation.
ROLES, FAULTS = "sua?", "-tdb"
END_SYMBOL = len(ROLES) * len(FAULTS)

MATRIX_DTYPE = np.dtype([("cost", "<f8", (4, 4)), ("rank", "i1", (4, 4))])


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for a truncated row that is not deleted. Keeping a row has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Alphabet(NamedTuple):
    """The terminal symbols' ``matrices`` and each entry's edit script (``audits``), in row-major order."""

    matrices: np.ndarray
    audits: RaggedArray

    @classmethod
    def of(cls, costs: EditCosts) -> Self:
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                f"No cost may be negative, and an insertion must cost something; got {costs}."
            )
        best_edits = [
            min(
                (
                    (cost, script)
                    for cost, script, next_state in _list_candidate_edits(
                        symbol, state, costs
                    )
                    if next_state == target
                ),
                default=(np.inf, ""),
            )
            for symbol in range(END_SYMBOL + 1)
            for state in _STATES
            for target in _STATES
        ]
        min_costs, scripts = zip(*best_edits)
        script_bytes = RaggedArray.of_lengths(
            np.frombuffer("".join(scripts).encode(), np.uint8), np.char.str_len(scripts)
        )
        return cls(
            _build_ranked_matrices(
                np.reshape(min_costs, (-1, 4, 4)), np.reshape(scripts, (-1, 4, 4))
            ),
            script_bytes,
        )


class MatrixProducts:
    """The min-plus products of matrix sequences, evaluated bottom-up over their shared grammar."""

    def __init__(self, sequences: RaggedArray, terminals: np.ndarray) -> None:
        """Compute the products of ``sequences``, each a non-empty list of indices into ``terminals``."""
        grammar = compress(sequences, len(terminals))
        self._roots = grammar.roots
        self._terminals = len(terminals)
        self._halves = np.concatenate(
            [np.zeros((len(terminals), 2), np.int64), *grammar.levels]
        )
        self._between = np.zeros((len(self._halves), 4, 4), np.int8)
        matrices = np.resize(terminals, len(self._halves))
        offset = len(terminals)
        for rules in grammar.levels:
            level = slice(offset, offset := offset + len(rules))
            matrices[level], self._between[level] = _multiply(
                matrices[rules[:, 0]], matrices[rules[:, 1]]
            )
        self.matrices = matrices[grammar.roots]

    def paths(self, start_states: np.ndarray, end_states: np.ndarray) -> np.ndarray:
        """Expand each sequence's optimal path between two states into (terminal, from state, to state) rows."""
        steps = np.column_stack([self._roots, start_states, end_states])
        while (is_rule := steps[:, 0] >= self._terminals).any():
            rules = steps[is_rule]
            left = np.flatnonzero(is_rule) + np.arange(len(rules))
            steps = np.repeat(steps, 1 + is_rule, axis=0)
            steps[left, 0], steps[left + 1, 0] = self._halves[rules[:, 0]].T
            steps[left, 2] = steps[left + 1, 1] = self._between[tuple(rules.T)]
        return steps


def _multiply(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise min-plus products of two matrix arrays and each entry's optimal intermediate state."""
    costs = left["cost"][:, :, :, None] + right["cost"][:, None]
    min_costs = costs.min(axis=2)
    sort_keys = np.where(
        costs == min_costs[:, :, None],
        4 * left["rank"][:, :, :, None] + right["rank"][:, None],
        16,
    )
    return _build_ranked_matrices(min_costs, sort_keys.min(axis=2)), sort_keys.argmin(
        axis=2
    )


def _build_ranked_matrices(costs: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Build matrices with entries ranked within each row by ``sort_keys``, which must sort like their edit scripts."""
    matrices = np.empty(len(costs), MATRIX_DTYPE)
    matrices["cost"], matrices["rank"] = costs, sort_keys.argsort(axis=2).argsort(
        axis=2
    )
    return matrices


def _list_candidate_edits(
    symbol: int, state: int, costs: EditCosts
) -> list[tuple[int, str, int]]:
    """List the (cost, edit script, next state) options for one symbol. More than two insertions only revisit a state."""
    candidates = []
    for n_inserts in range(3):
        next_turn = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        if symbol == END_SYMBOL:
            steps = [(0, "", START)] if state in (START, AFTER_ASSISTANT) else []
        else:
            role = ROLES[symbol // len(FAULTS)]
            fault = FAULTS[symbol % len(FAULTS)]
            steps, penalty = [(costs.delete, "D", state)], costs.truncated * (
                fault == "t"
            )
            if fault in "-t":
                steps.append((penalty + costs.rerole, "R", next_turn))
                if role == ("a" if state == AFTER_USER else "u"):
                    steps.append((penalty, "K", next_turn))
                if role == "s" and state == START:
                    steps.append((penalty, "K", AFTER_SYSTEM))
        candidates += [
            (n_inserts * costs.insert + cost, "I" * n_inserts + op, target)
            for cost, op, target in steps
        ]
        state = next_turn
    return candidates
