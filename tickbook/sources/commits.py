"""Append-only commit log for table writes.

Overwriting partitions in place is not atomic: old files are deleted before the new ones exist.
Instead, a job writes to a new directory and then appends a small log entry that makes the data
visible. The entry also records the job's progress, so data and progress are committed atomically.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Any

from tickbook.sources.layout import Chunk


def _chunks_to_json(chunks: Iterable[Chunk]) -> list[dict[str, Any]]:
    return [{"day": day.isoformat(), "slot": slot} for day, slot in sorted(chunks)]


def _chunks_from_json(entries: Iterable[Mapping[str, Any]]) -> list[Chunk]:
    return [(date.fromisoformat(entry["day"]), entry["slot"]) for entry in entries]


@dataclass(frozen=True, eq=False)
class Commit:
    """The changes made to a table by a single job step."""

    write_id: str | None = None
    chunks: frozenset[Chunk] = frozenset()
    """The chunks that this write contains rows for."""
    replaces: frozenset[Chunk] = frozenset()
    """The chunks whose existing rows this commit supersedes."""
    progress: Mapping[str, Any] = field(default_factory=dict)
    bytes_before: Mapping[Chunk, int] = field(default_factory=dict)
    """Each chunk's previous size. Set only by compaction, which leaves row data unchanged."""
    history: str | None = None
    """The path to the external files. Set only when registering history."""
    spared: Mapping[Chunk, int] = field(default_factory=dict)
    """For each partially compacted chunk, the version up to which its writes are retained."""

    def to_json(self) -> dict[str, Any]:
        sizes = [size for _, size in sorted(self.bytes_before.items())]
        retained_versions = [
            self.spared.get(chunk, 0) for chunk in sorted(self.replaces)
        ]
        chunk_fields = {
            "chunks": _chunks_to_json(self.chunks),
            "replaces": _chunks_to_json(self.replaces),
        }
        return {
            **vars(self),
            **chunk_fields,
            "bytes_before": sizes,
            "spared": retained_versions,
        }

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> "Commit":
        chunks = _chunks_from_json(entry["chunks"])
        replaces = _chunks_from_json(entry["replaces"])
        retained_versions = zip(replaces, entry.get("spared", ()), strict=False)
        return cls(
            entry["write_id"],
            frozenset(chunks),
            frozenset(replaces),
            entry["progress"],
            dict(zip(chunks, entry["bytes_before"], strict=False)),
            entry["history"],
            {chunk: version for chunk, version in retained_versions if version},
        )


ChunksByCommit = Mapping[Commit, frozenset[Chunk]]
"""A mapping from each commit to the chunks selected from it."""


@dataclass(frozen=True)
class CommitLog:
    """A snapshot of a table's commit history, oldest first."""

    commits: tuple[Commit, ...] = ()

    @property
    def version(self) -> int:
        return len(self.commits)

    @cached_property
    def progress(self) -> dict[str, Any]:
        """The latest committed value for each progress key."""
        return {
            key: value
            for commit in self.commits
            for key, value in commit.progress.items()
        }

    @cached_property
    def live(self) -> ChunksByCommit:
        """The active commits, each mapped to its chunks that have not been superseded."""
        live_by_commit, max_retained_version = {}, {}
        for version, commit in reversed(list(enumerate(self.commits, start=1))):
            if live_chunks := {
                c
                for c in commit.chunks
                if version <= max_retained_version.get(c, version)
            }:
                live_by_commit[commit] = frozenset(live_chunks)
            for chunk in commit.replaces:
                max_retained_version[chunk] = min(
                    commit.spared.get(chunk, 0),
                    max_retained_version.get(chunk, version),
                )
        return live_by_commit

    @cached_property
    def chunks(self) -> frozenset[Chunk]:
        """The table's non-empty chunks."""
        return frozenset().union(*self.live.values())

    def holding(self, chunks: Iterable[Chunk]) -> ChunksByCommit:
        """Return the active commits for the given chunks, each mapped to its matching chunks."""
        chunks = frozenset(chunks)
        return {
            commit: live_chunks & chunks
            for commit, live_chunks in self.live.items()
            if live_chunks & chunks
        }
