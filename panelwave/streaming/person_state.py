"""What a stream remembers of each person, one person at a time in Python.

For streams that do more with a person than columns can express.  The
event-study profile keeps the same facts in Spark columns (see
:mod:`.profile`), since a Python call per person is slow for whole panels.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def rank(values: tuple) -> tuple:
    """Orders rows as Spark orders structs: nulls first, NaN last."""
    return tuple((0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values)


class PersonState(StatefulProcessor):
    """Keeps a person's current answers, one per wave, and corrections.

    Takes rows with either an ``answer`` (a struct that starts with the wave,
    then what decides which answer is the latest) or the person's ``fixes`` as
    they were ``noted_at`` some time.  If these change what is known, it
    returns the person twice: as before with ``sign`` -1, and as now with 1.
    """

    def __init__(self, schema: T.StructType):
        self._schema = schema
        self._answer, self._fix = (schema[c].dataType.elementType.names for c in ("answers", "fixes"))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getValueState("known", self._schema)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        answers, fixes, noted_at = self._known.get() or ([], [], 0)
        before = sorted(map(tuple, answers)), list(map(tuple, fixes))
        latest, fixes = {a[0]: a for a in before[0]}, before[1]
        for row in rows:
            if row.answer is not None:
                answer = tuple(row.answer.values())
                if answer[0] not in latest or rank(answer) > rank(latest[answer[0]]):
                    latest[answer[0]] = answer
            elif row.noted_at > noted_at:
                fixes, noted_at = [tuple(fix.values()) for fix in row.fixes], row.noted_at
        now = [latest[wave] for wave in sorted(latest)], fixes
        if now != before:
            self._known.update((*now, noted_at))
            for sign, (held, fixed) in ((-1, before), (1, now)):
                if held:
                    yield Row(
                        idpers=key[0],
                        sign=sign,
                        answers=[dict(zip(self._answer, a, strict=True)) for a in held],
                        fixes=[dict(zip(self._fix, f, strict=True)) for f in fixed],
                    )

    def close(self) -> None:
        pass
