"""Window settings."""

from __future__ import annotations

import math
from dataclasses import dataclass

DAY_S = 86_400


@dataclass(frozen=True)
class Hopping:
    """Epoch-aligned hopping windows ``[s, s + size)``, ``s`` a multiple of the advance.

    ``grace_s`` is how long after a window ends late ticks are still accepted.
    Left unset it defaults to one day minus the window size, floored at zero,
    which is the retention a continuous job keeps by default.
    """

    size_s: int
    advance_s: int
    grace_s: int | None = None

    def __post_init__(self) -> None:
        if not (isinstance(self.size_s, int) and isinstance(self.advance_s, int)):
            raise TypeError("size_s and advance_s must be whole seconds")
        if not 0 < self.advance_s <= self.size_s:
            raise ValueError(f"need 0 < advance <= size, got advance={self.advance_s} size={self.size_s}")
        if self.grace_s is not None and self.grace_s < 0:
            raise ValueError("grace_s must not be negative")

    @property
    def size_ms(self) -> int:
        return self.size_s * 1000

    @property
    def advance_ms(self) -> int:
        return self.advance_s * 1000

    @property
    def grace_ms(self) -> int:
        grace = self.grace_s if self.grace_s is not None else max(0, DAY_S - self.size_s)
        return grace * 1000

    @property
    def pane_ms(self) -> int:
        """Width of the panes that tile every window exactly: gcd(size, advance)."""
        return math.gcd(self.size_s, self.advance_s) * 1000

    @property
    def steady_skip(self) -> int:
        """Windows a series opens before its first full window: size div advance."""
        return self.size_s // self.advance_s

    @classmethod
    def tumbling(cls, size_s: int, grace_s: int | None = None) -> "Hopping":
        return cls(size_s, size_s, grace_s)


PRODUCTION = Hopping(600, 60)
TEST_SETTINGS = Hopping(10, 1)
HOURLY = Hopping.tumbling(3600)
