"""Leaderboard configuration: tag prefix, size and sliding window."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoardSettings:
    """Settings for a leaderboard of the ``k`` most frequent words starting with ``prefix``.

    Windows are ``window_s`` seconds long and slide every ``slide_s`` seconds.
    A window covers ``[end - window_s, end)`` and ends at a multiple of ``slide_s`` since the Unix epoch.
    """

    k: int = 10
    window_s: int = 60
    slide_s: int = 5
    prefix: str = "#"

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.slide_s < 1:
            raise ValueError(f"slide_s must be positive, got {self.slide_s}")
        if self.window_s < 1 or self.window_s % self.slide_s:
            raise ValueError(
                f"window_s must be a positive multiple of slide_s, got {self.window_s}"
            )
        if self.prefix.split() != [self.prefix]:
            raise ValueError(
                f"prefix must be non-empty and free of white space, got {self.prefix!r}"
            )

    @property
    def panes(self) -> int:
        """The number of panes (non-overlapping intervals of ``slide_s`` seconds) per window."""
        return self.window_s // self.slide_s


DEFAULTS = BoardSettings()
