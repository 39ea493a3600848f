"""Live sessions over hand-made arriving files."""

import pandas as pd

from quarry.streaming.sessions import SessionKeeper, feed_sessions, merge_sessions


def test_merging():
    assert merge_sessions([(9, 9, 1, 1, 0), (0, 4, 3, 2, 1), (6, 6, 1, 0, 1)], 2) == [(0, 6, 4, 2, 2), (9, 9, 1, 1, 0)]
    assert merge_sessions([(9, 9, 1, 1, 0), (0, 4, 3, 2, 1), (6, 7, 2, 0, 2)], 2) == [(0, 9, 6, 3, 3)]


class OneValue:
    """Stands in for the state of a group and counts how often it is used."""

    def __init__(self):
        self.value, self.calls = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def listTimers(self):
        return []

    def registerTimer(self, at):
        self.timer = at


def test_state_is_used_once_for_many_users():
    keeper, state = SessionKeeper(gap=10, lateness=100), OneValue()
    keeper.init(state)
    rows = pd.DataFrame([(u, 5 * i, 5 * i, 10 * u + i, i == 0) for u in range(300) for i in range(2)],
                        columns=["user_id", "ts_us", "received_us", "row", "is_view"])
    changed = pd.concat(keeper.handleInputRows((0,), iter([rows]), None))
    assert sorted(changed.itertuples(index=False, name=None)) == [(u, 0, 5, 2, 1, 1) for u in range(300)]
    assert state.calls == 2
    assert list(keeper.handleInputRows((0,), iter([rows]), None)) == []
