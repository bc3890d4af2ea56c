"""Replace a table's folders using renames that can be resumed after a failure.

New files are staged in `.swaps/<table>/<id>/new`, next to the table's folder. Once staging completes,
the planned moves are recorded in a marker file. This commits the swap: if it is interrupted, the next
writer completes it. Replaced files are moved to `old`. Only folders are moved: partition folders, or
the table's root folder for a full overwrite.
"""

import json
from dataclasses import asdict, dataclass
from uuid import uuid4

from trendlake.sources.storage import Storage

SWAPS_FOLDER = ".swaps"

# Relative path of the table's root folder.
WHOLE_TABLE = ""


def _pending_marker_path(storage: Storage) -> str:
    return f"../{SWAPS_FOLDER}/{storage.name}/pending.json"


def new_swap_folder(storage: Storage) -> str:
    """Return a unique staging path for a swap, relative to the table. It is hidden, so readers skip it."""
    return f"../{SWAPS_FOLDER}/{storage.name}/{uuid4().hex}"


@dataclass(frozen=True)
class Swap:
    """A swap plan: the folders to move out of and into a table, and the resulting schema and layout."""

    folder: str
    old: list[str]
    new: list[str]
    replaces_all: bool
    schema: dict
    data_file: str | None

    @classmethod
    def pending(cls, storage: Storage) -> "Swap | None":
        """Return the table's unfinished swap, if any."""
        marker_path = _pending_marker_path(storage)
        return (
            cls(**json.loads(storage.read_text(marker_path)))
            if storage.exists(marker_path)
            else None
        )

    def begin(self, storage: Storage) -> None:
        """Write the pending marker. It is renamed into place, so readers never see a partial write."""
        storage.write_text(f"{self.folder}/planned.json", json.dumps(asdict(self)))
        storage.move(f"{self.folder}/planned.json", _pending_marker_path(storage))

    def move_files(self, storage: Storage) -> None:
        """Apply the planned moves, skipping any that a previous attempt completed."""
        for entry in self.old:
            if not storage.exists(f"{self.folder}/old/{entry}"):
                storage.move(entry, f"{self.folder}/old/{entry}")
        for entry in self.new:
            if storage.exists(f"{self.folder}/new/{entry}"):
                storage.move(f"{self.folder}/new/{entry}", entry)

    def end(self, storage: Storage) -> None:
        """Mark the swap as complete, making its folder eligible for expiration."""
        storage.move(_pending_marker_path(storage), f"{self.folder}/done.json")
