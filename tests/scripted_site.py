"""A transport that plays a script in place of the network, and notes what it was asked."""

import json
import sys
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from pyspark import cloudpickle

from townsift.sources.sites import LiveSite

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Answers the n-th request to a URL with the ``responses`` row of that attempt.

    Tasks run in other processes, so the notes are kept in a file. A connection that has finished
    ``crash_after`` URLs with ``crash_at`` in them crashes at the next such URL.
    """

    def __init__(
        self,
        responses: list[tuple],
        folder: Path,
        crash_at: str | None = None,
        crash_after: int = 0,
    ):
        self._answers = {
            (url, attempt): (status, body)
            for url, attempt, _, status, _, body in responses
        }
        self._notes = folder / f"notes-{uuid.uuid4().hex}.jsonl"
        self._notes.touch()
        self._crash_at = crash_at
        self._crash_after = crash_after

    def site(self, **options) -> LiveSite:
        return LiveSite(
            transport=self._connect,
            sleep=lambda seconds: self._note("sleep", seconds),
            **options,
        )

    def noted(self, kind: str) -> list:
        return [
            details
            for own, details in map(json.loads, self._notes.read_text().splitlines())
            if own == kind
        ]

    def requested(self) -> Counter:
        return Counter(url for url, _headers, _timeout in self.noted("request"))

    @contextmanager
    def _connect(self):
        self._note("connect", None)
        asked = Counter()

        def request(url, headers, timeout):
            if self._crash_at and self._crash_at in url and url not in asked:
                if (
                    sum(self._crash_at in earlier for earlier in asked)
                    >= self._crash_after
                ):
                    raise RuntimeError("stopped on purpose")
            self._note("request", [url, headers, timeout])
            asked[url] += 1
            status, body = self._answers.get((url, asked[url]), (None, None))
            if status is None:
                raise TimeoutError(url)
            return status, body

        yield request

    def _note(self, kind: str, details) -> None:
        with self._notes.open("a") as notes:
            notes.write(json.dumps([kind, details]) + "\n")
