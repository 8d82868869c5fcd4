"""Bar resolutions and their labels."""

from __future__ import annotations

from collections.abc import Iterable

# Duration in minutes of each supported resolution.
RESOLUTIONS = {
    "1m": 1,
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "2h": 120,
    "1d": 1440,
    "1w": 10080,
}
MINUTES_PER_DAY = RESOLUTIONS["1d"]
MINUTES_PER_WEEK = RESOLUTIONS["1w"]

_LABELS_BY_MINUTES = {minutes: label for label, minutes in RESOLUTIONS.items()}
_MINUTES_PER_UNIT = {"d": MINUTES_PER_DAY, "h": 60, "m": 1}


def resolution_minutes(label: str) -> int:
    """Return the duration of a resolution in minutes. The label is case-insensitive."""
    try:
        return RESOLUTIONS[label.lower()]
    except KeyError:
        supported = ", ".join(RESOLUTIONS)
        raise ValueError(
            f"Unknown resolution {label!r}; choose from {supported}."
        ) from None


def resolution_label(minutes: int) -> str:
    """Return the standard label for a duration, or build one from the largest unit dividing it."""
    if minutes < 1:
        raise ValueError("A bar is at least one minute wide.")
    unit = next(unit for unit, size in _MINUTES_PER_UNIT.items() if minutes % size == 0)
    return _LABELS_BY_MINUTES.get(
        minutes, f"{minutes // _MINUTES_PER_UNIT[unit]}{unit}"
    )


def get_derivable_resolutions(targets: Iterable[str], base: str) -> dict[str, int]:
    """Map label to minutes for each target that is a multiple of ``base``, skipping the rest."""
    base_minutes = resolution_minutes(base)
    target_minutes = [resolution_minutes(target) for target in targets]
    return {
        resolution_label(minutes): minutes
        for minutes in target_minutes
        if minutes % base_minutes == 0
    }
