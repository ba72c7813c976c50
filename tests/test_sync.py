"""Tests that stored rows stay in sync as source files are added, overwritten, moved and deleted."""

import os
from datetime import datetime
from pathlib import Path

from recoup.sinks.store import Store
from recoup.sources.folders import read_folder
from recoup.sources.sync import sync_workbooks
from recoup.sources.workbooks import (
    SCANNED_TABLE,
    UNREADABLE_TABLE,
    explode_cells,
    sheet_rows,
)
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopped_at_release
from tests.support.workbooks import workbook, write_tree


def book(*values: int) -> bytes:
    return workbook({"sheet": [["金额"], *([value] for value in values)]})


def tree(folder: Path, files: dict[str, tuple[bytes, int]]) -> str:
    """Write files from a mapping of path to (content, modification month in 2019)."""
    root = write_tree(folder, {path: content for path, (content, _) in files.items()})
    for path, (_, month) in files.items():
        os.utime(folder / path, (0, datetime(2019, month, 15).timestamp()))
    return root


def test_sync_parses_only_changed_files_and_recovers_from_interruption(
    spark, tmp_path, output_dir
):
    def run_sync(root: str) -> list[tuple]:
        return collect_sorted_rows(sync_workbooks(store, read_folder(spark, root)))

    def read_stored_cells() -> list[tuple]:
        return collect_sorted_rows(
            explode_cells(sheet_rows(store.read(SCANNED_TABLE))), "file_path", "value"
        )

    store = Store(spark, output_dir)
    # Files that are not valid workbooks are intentionally corrupt.
    initial_files = {
        "kept": (book(1), 1),
        "edited": (book(2), 1),
        "moved": (book(3), 2),
        "mended": (b"PK", 2),
        "_spoiled": (book(4), 2),
    }
    updated_files = {
        # The modification time and size are unchanged, so this content must never be read.
        "kept": (bytes(len(book(1))), 1),
        "edited": (book(5, 6), 3),
        "old/moved": (book(3), 2),
        "mended": (book(7), 2),
        "_spoiled": (b"", 3),
        "~$kept": (b"lock", 3),
    }
    run_sync(tree(tmp_path / "before", initial_files))
    root = tree(tmp_path / "after", updated_files)
    initial_cells = read_stored_cells()
    with stopped_at_release(output_dir):
        run_sync(root)
    assert read_stored_cells() == initial_cells

    assert run_sync(root) == [
        ("_spoiled", "changed", 1, 0, True),
        ("edited", "changed", 1, 2, False),
        ("kept", "unchanged", 1, 1, False),
        ("mended", "changed", 0, 1, False),
        ("moved", "removed", 1, 0, False),
        ("old/moved", "added", 0, 1, False),
        ("~$kept", "added", 0, 0, False),
    ]
    expected_cells = [
        ("edited", "5"),
        ("edited", "6"),
        ("kept", "1"),
        ("mended", "7"),
        ("old/moved", "3"),
    ]
    folders = store.current().folders(SCANNED_TABLE)
    assert {action for _, action, *_ in run_sync(root)} == {"unchanged"}
    assert (
        read_stored_cells() == expected_cells
        and store.current().folders(SCANNED_TABLE) == folders
    )
    assert collect_sorted_rows(store.read(UNREADABLE_TABLE), "file_path") == [
        ("_spoiled",)
    ]
