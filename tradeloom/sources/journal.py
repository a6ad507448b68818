"""Durable checkpoints for tracking job progress."""

import json
from collections.abc import Iterable

from tradeloom.classifications import SourceRules
from tradeloom.sources.locations import Location


class Journal:
    """An append-only log of numbered JSON files, where the latest entry is the current state.

    Entries are immutable and written atomically, so an interrupted job leaves either the new state
    or the previous one. Only one writer is supported at a time: a concurrent writer fails when its
    sequence number already exists.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        filenames = folder.glob("*.json")
        self.entry_count = int(filenames[-1].removesuffix(".json")) if filenames else 0
        self.latest: dict = (
            json.loads((folder / filenames[-1]).read_text()) if filenames else {}
        )

    def record(self, state: dict) -> None:
        """Append `state` as the latest entry."""
        (self.folder / f"{self.entry_count + 1:012d}.json").create_text(
            json.dumps(state)
        )
        self.entry_count += 1
        self.latest = state


class CompletedYears:
    """Tracks the years that harmonisation has fully written. Use one instance per run."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)
        self._run = max(self.runs().values(), default=0) + 1

    def runs(self) -> dict[int, int]:
        """Map each completed year to the number of the run that completed it."""
        return {int(year): run for year, run in self._journal.latest.items()}

    def add(self, years: Iterable[int]) -> None:
        self._journal.record(
            self._journal.latest | {str(year): self._run for year in years}
        )

    def clear(self) -> None:
        """Clear all completed years and reset the run number to 1."""
        self._journal.record({})
        self._run = 1


class SourceRulesStore:
    """Persists the source rules used to build a series so that later updates can reuse them."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)

    def read(self) -> SourceRules:
        """Return the stored rules, or the defaults if none have been stored."""
        entry = self._journal.latest
        spans = {source: tuple(span) for source, span in entry.get("spans", {}).items()}
        return SourceRules(spans, entry.get("match_nulls", True))

    def write(self, rules: SourceRules) -> None:
        if rules != self.read():
            self._journal.record(
                {"spans": dict(rules.spans), "match_nulls": rules.match_nulls}
            )
