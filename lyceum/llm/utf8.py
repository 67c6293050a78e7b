"""An incremental UTF-8 decoder for token streams, where a character may be split across tokens."""

from __future__ import annotations

START_STATE = "between"

# Well-formed UTF-8 sequences (Unicode Standard, table 3-7), as state -> [(low byte, high byte, next state)].
TRANSITIONS = {
    START_STATE: [
        (0x00, 0x7F, START_STATE),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, START_STATE)],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}

_NEXT_STATE = {
    (state, byte): next_state
    for state, transitions in TRANSITIONS.items()
    for low, high, next_state in transitions
    for byte in range(low, high + 1)
}

_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emit each character as soon as it is complete. Malformed bytes become U+FFFD, regardless of chunk boundaries."""

    def __init__(self) -> None:
        self._unfinished = b""

    def push(self, chunk: bytes) -> str:
        """Decode ``chunk`` and return the completed characters, buffering any incomplete trailing sequence."""
        data = self._unfinished + chunk
        # A leading byte always resets the state machine, so the final state depends only on the last few bytes.
        state, pending_count = START_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _NEXT_STATE:
                state, pending_count = START_STATE, 0
            state = _NEXT_STATE.get((state, byte), START_STATE)
            pending_count = 0 if state == START_STATE else pending_count + 1
        complete, self._unfinished = (
            data[: len(data) - pending_count],
            data[len(data) - pending_count :],
        )
        return complete.decode("utf-8", "replace")

    def close(self) -> str:
        """Reset the decoder for reuse. Return U+FFFD if the stream ended mid-character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
