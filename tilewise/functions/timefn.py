"""Time helpers: epoch milliseconds and epoch-aligned sliding windows.

A sliding window of length ``L`` and slide ``S`` (``L`` a multiple of ``S``)
is ``[end - L, end)`` with ``end`` a multiple of ``S``. A time ``t`` in ms lies
in the ``L / S`` windows ending at ``(t div S + 1 + i) * S`` for
``i = 0 .. L/S - 1``. Windows are named by their end in epoch ms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Timestamp to epoch milliseconds, truncating the microseconds."""
    return F.unix_millis(_col(ts))


def check_window(length_ms: int, slide_ms: int) -> int:
    """Validate window parameters and return windows per row (``length / slide``)."""
    if slide_ms <= 0 or length_ms <= 0 or length_ms % slide_ms:
        raise ValueError(f"window length {length_ms} must be a positive multiple of slide {slide_ms}")
    return length_ms // slide_ms


def slot(t_ms, slide_ms: int) -> Column:
    """Index of the slide-sized slot holding ``t_ms`` (floor division)."""
    t = _col(t_ms).cast("long")
    size = F.lit(slide_ms).cast("long")
    return F.call_function("div", t, size) - F.when(t % size < 0, 1).otherwise(0)


def window_end_slots(slot_col, windows: int) -> Column:
    """Array of the slot indices ``s + 1 .. s + windows`` whose window ends contain the slot."""
    s = _col(slot_col)
    return F.sequence(s + F.lit(1), s + F.lit(windows))


def window_spec(length_ms: int, slide_ms: int) -> tuple[str, str]:
    """Duration strings for ``F.window`` (used on streams)."""
    return f"{length_ms} milliseconds", f"{slide_ms} milliseconds"
