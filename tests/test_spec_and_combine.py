"""Window settings, and the map-side combine in front of the streaming state."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from tickmove.spec import Hopping


def test_settings_are_checked():
    with pytest.raises(ValueError):
        Hopping(10, 11)
    with pytest.raises(ValueError):
        Hopping(10, 0)
    assert Hopping(600, 60).grace_ms == (86_400 - 600) * 1000
    assert Hopping(86_400 * 2, 3600).grace_ms == 0
    assert Hopping(10_000, 3_000).pane_ms == 1_000_000
    assert Hopping(10, 1).steady_skip == 10
