"""Dialog state machine shared by the batch and streaming jobs.

``/start`` opens a dialog, the next four plain-text messages answer its questions, and ``/cancel``
aborts it. A user's *stage* is ``IDLE`` or the 1-based index of the question awaiting an answer.
"""

from __future__ import annotations

import numpy as np

QUESTIONS = ("groceries", "meal_type", "prep_time", "diet")

IDLE = 0
LAST_STAGE = len(QUESTIONS)

# Dialog event types, stored in the ``move`` column.
OTHER, START, ANSWER, CANCEL = range(4)


def next_stage(stage: int, move: int) -> int:
    """Return the stage after an event. An open dialog ignores all commands except ``/cancel``."""
    if stage == IDLE:
        return 1 if move == START else IDLE
    if move == ANSWER:
        return IDLE if stage == LAST_STAGE else stage + 1
    return IDLE if move == CANCEL else stage


# Transition table: the next stage, indexed by [event type, current stage].
_TRANSITIONS = np.array(
    [[next_stage(stage, move) for stage in range(LAST_STAGE + 1)] for move in range(4)],
    np.int8,
)


class DialogStateMachine:
    """Vectorized state machine over events sorted by user and time.

    Transitions are precomputed for every initial stage. A *state* is
    ``(user_id, stage, dialog_id)``, where ``dialog_id`` is the id of the dialog's start event.
    """

    def __init__(
        self, user_ids: np.ndarray, event_ids: np.ndarray, event_types: np.ndarray
    ):
        self._users = user_ids
        self._events = event_ids
        self._moves = event_types
        transitions = _TRANSITIONS[event_types]
        self._newcomers = np.flatnonzero(user_ids[1:] != user_ids[:-1]) + 1
        transitions[self._newcomers] = transitions[self._newcomers, IDLE, None]
        self._stages_after = _cumulative_transitions(transitions)

    def follow(self, state: tuple) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Return the final state, the stage before each event and each event's latest dialog id.

        The dialog id is meaningless for an event that leaves an idle user idle.
        """
        user_id, stage, dialog_id = state
        stage = stage if user_id == int(self._users[0]) else IDLE
        stages = np.append(stage, self._stages_after[:, stage])
        stages[self._newcomers] = IDLE
        is_start = (stages[:-1] == IDLE) & (self._moves == START)
        dialog_ids = np.append(dialog_id or 0, self._events[is_start])[
            np.cumsum(is_start)
        ]
        latest_dialog_id = int(dialog_ids[-1]) if is_start.any() else dialog_id
        return (
            (int(self._users[-1]), int(stages[-1]), latest_dialog_id),
            stages[:-1],
            dialog_ids,
        )


def _cumulative_transitions(transitions: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan of transitions by recursively composing adjacent pairs."""
    if len(transitions) < 2:
        return transitions
    cumulative = transitions.copy()
    cumulative[1::2] = _cumulative_transitions(
        np.take_along_axis(transitions[1::2], transitions[:-1:2], axis=1)
    )
    cumulative[2::2] = np.take_along_axis(transitions[2::2], cumulative[1:-1:2], axis=1)
    return cumulative
