"""Local file and fault injection helpers for testing jobs that read and write directories."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from starsift.sources import folders


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_part_file_lines(directory: Path) -> list[str]:
    """Read all lines from a directory's part files, in file name order."""
    parts = sorted(directory.glob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def list_paths_recursively(directory: Path) -> set[Path]:
    """Return all paths under a directory, so tests can detect whether anything was written."""
    return set(directory.rglob("*"))


@contextmanager
def stopping_before(
    fragment: str, error: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Inject a crash before a move to a path containing `fragment` and expect `error`."""
    original_move = folders.move

    def move_or_crash(spark, source: str, target: str) -> None:
        if fragment in target:
            raise SimulatedCrash(f"stopped before {fragment}")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped before"
    ):
        patch.setattr(folders, "move", move_or_crash)
        yield
