"""Reference implementation of conversation repair: row-by-row dynamic programming that tracks full audit strings."""

import hashlib
import re
from itertools import pairwise

_ROLE_TRANSITIONS = {
    ("", "s"): "s",
    ("", "u"): "u",
    ("s", "u"): "u",
    ("u", "a"): "a",
    ("a", "u"): "u",
}


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": non_whitespace[-1:] not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit and repaired ``(turn, role, text, edit)`` rows for sorted ``(turn, role, text)`` rows."""
    best_paths = {"": (0, "", ())}

    def extend_paths(edits: list[tuple]) -> dict:
        next_paths = {}
        for state, (cost, audit, repaired) in best_paths.items():
            for edit_cost, edit_code, row in edits:
                if (
                    next_state := (
                        _ROLE_TRANSITIONS.get((state, row[1][:1])) if row else state
                    )
                ) is not None:
                    candidate = (
                        cost + edit_cost,
                        audit + edit_code,
                        (*repaired, (*row, edit_code)) if row else repaired,
                    )
                    next_paths[next_state] = min(
                        next_paths.get(next_state, candidate),
                        candidate,
                        key=lambda path: path[:2],
                    )
        return next_paths

    insertions = [
        (0, "", None),
        (5, "I", (None, "user", "")),
        (5, "I", (None, "assistant", "")),
    ]
    for row, fault in [*zip(rows, find_faults(rows)), (None, None)]:
        for _ in range(4):
            best_paths = extend_paths(insertions)
        if row:
            turn, _, text = row
            penalty = 5 * (fault == "truncated")
            retaining_edits = [
                (penalty, "K", row),
                *[
                    (penalty + 1, "R", (turn, role, text))
                    for role in ("user", "assistant")
                ],
            ]
            best_paths = extend_paths(
                [
                    (2, "D", None),
                    *([] if fault in ("blank", "duplicate") else retaining_edits),
                ]
            )
    return min(
        (best_paths[state] for state in ("", "a") if state in best_paths),
        key=lambda path: path[:2],
    )


def sort_turns(rows: list[tuple]) -> list[tuple]:
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def reference_report(rows: list[tuple]) -> tuple:
    """Return the gap, per-fault and invalid transition counts, cost, audit and digest of an unsorted conversation."""
    rows = sort_turns(rows)
    turns = {turn for turn, _, _ in rows} - {None}
    faults = find_faults(rows)
    cost, audit, repaired = find_min_cost_repair(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            (prev[1][:1], curr[1][:1]) not in map(tuple, ("su", "ua", "au"))
            for prev, curr in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for _, role, text, _ in repaired).encode()
        ).hexdigest(),
    )
