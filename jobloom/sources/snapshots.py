"""Point-in-time snapshots of the stored tables, identified by run ID.

Each snapshot is itself a store, so any job can read it or resume from it.
"""

import re
from datetime import datetime

from jobloom.sources.files import Location
from jobloom.sources.schemas import STORED_TABLES
from jobloom.sources.store import Changes, Store


def format_run_id(run_time: datetime) -> str:
    return f"{run_time:%Y%m%d_%H%M%S}"


def save_snapshot(store: Store, run_id: str, tables: Changes | None = None) -> None:
    """Copy the stored tables to a new snapshot, with ``tables`` as overrides. Fails if it exists."""
    snapshot = _get_snapshot_store(store, run_id)
    if snapshot.version:
        raise FileExistsError(f"The snapshot {run_id} exists already.")
    tables = tables or {}
    snapshot.commit(
        replace={t: tables[t] if t in tables else store.read(t) for t in STORED_TABLES}
    )


def open_snapshot(store: Store, run_id: str) -> Store:
    """Open a saved snapshot. A partially written snapshot is treated as missing."""
    snapshot = _get_snapshot_store(store, run_id)
    if not snapshot.version:
        raise FileNotFoundError(f"There is no complete snapshot {run_id}.")
    return snapshot


def list_snapshots(store: Store) -> list[str]:
    """Return the sorted run IDs of all committed snapshots."""
    run_ids = Location(store.spark, f"{store.root}/snapshots").children()
    return [run_id for run_id in run_ids if _get_snapshot_store(store, run_id).version]


def back_up(store: Store, now: datetime) -> str:
    """Snapshot the current state before a job runs, unless a previous attempt already did.

    Data files are immutable, so the snapshot references them without copying.
    """
    run_id = f"{format_run_id(now)}_v{store.version}"
    snapshot = _get_snapshot_store(store, run_id)
    if not snapshot.version:
        snapshot.commit(tables_of=store)
    return run_id


def _get_snapshot_store(store: Store, run_id: str) -> Store:
    if not re.fullmatch(r"[\w-]+", run_id):
        raise ValueError(
            f"A run name consists of letters, digits, '_' and '-': {run_id!r}"
        )
    return Store(store.spark, store.data_dir, f"{store.root}/snapshots/{run_id}")
