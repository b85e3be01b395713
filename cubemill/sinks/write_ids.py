"""Write IDs, which make writes idempotent by letting a table detect those already applied.

An ID is either chosen by the caller or identifies a streaming micro-batch. A run applies its
micro-batches in order, so its highest ID acts as a high-water mark and table metadata stays small.
"""

import re
import uuid
from collections.abc import Iterable

_STREAM_WRITE_ID_PATTERN = re.compile(
    r"run(?P<run>\d+)_read(?P<read>\d+)(?:_slice(?P<slice>\d+))?(?P<rest>\w*)"
)
_UNNAMED_PREFIX = "unnamed_"


def make_write_id(run_id: int, micro_batch_id: int, slice_no: int | None = None) -> str:
    return f"run{run_id}_read{micro_batch_id}" + (
        "" if slice_no is None else f"_slice{slice_no}"
    )


def validate_or_generate_id(write_id: str | None) -> str:
    """Validate that the ID is safe as a directory name, or generate one for a one-off write."""
    if write_id is None:
        return _UNNAMED_PREFIX + uuid.uuid4().hex
    if not re.fullmatch(r"\w+", write_id):
        raise ValueError(
            f"a write id may hold only letters, digits and _: {write_id!r}"
        )
    return write_id


def parse_run_id(write_id: str) -> int | None:
    match = _STREAM_WRITE_ID_PATTERN.fullmatch(write_id)
    return int(match["run"]) if match else None


def place_in_run(write_id: str) -> tuple[int, int, str]:
    """Return the sort key of an ID within its run: (micro-batch ID, slice number, suffix)."""
    match = _STREAM_WRITE_ID_PATTERN.fullmatch(write_id)
    return (
        (int(match["read"]), int(match["slice"] or 0), match["rest"])
        if match
        else (0, 0, "")
    )


class AppliedWrites:
    """A set of applied write IDs that implicitly includes all earlier IDs of the same runs."""

    def __init__(self, write_ids: Iterable[str]):
        self._highest = {
            key: ids[-1] for key, ids in _group_by_series(write_ids).items()
        }

    def __contains__(self, write_id: str | None) -> bool:
        highest_id = write_id and self._highest.get(_get_series_key(write_id))
        return bool(highest_id) and place_in_run(write_id) <= place_in_run(highest_id)

    def lacking(self, write_ids: Iterable[str]) -> list[list[str]]:
        """Return unapplied IDs, grouped by run and sorted. A group's last ID implies the rest."""
        return list(
            _group_by_series(id_ for id_ in write_ids if id_ not in self).values()
        )

    def summary(self) -> list[str]:
        """Return the minimal list of IDs needed to reconstruct this set."""
        return list(self._highest.values())


def _group_by_series(write_ids: Iterable[str]) -> dict[int | str, list[str]]:
    """Group IDs by run, in sorted order. Each non-streaming ID forms its own series."""
    series: dict[int | str, list[str]] = {}
    for write_id in sorted(write_ids, key=place_in_run):
        series.setdefault(_get_series_key(write_id), []).append(write_id)
    return series


def _get_series_key(write_id: str) -> int | str:
    run_id = parse_run_id(write_id)
    return write_id if run_id is None else run_id
