"""Maintain `application_keys`, the index used to detect duplicate applications.

It stores only a digest of each (job, email address) pair and is updated incrementally from the
files of `applicants`, regardless of which writer added them. A batch of applications then reads a
few index pages instead of scanning all applicants.
"""

from __future__ import annotations

from hireloom.operators.intake import application_key
from hireloom.operators.key_table import (
    KEY_SCHEMA,
    KeyTable,
    get_num_buckets,
    with_bucket,
)
from hireloom.sources import increments
from hireloom.sources.files import count_input_files
from hireloom.sources.layouts import get_table_layout
from hireloom.sources.warehouse import Transaction

TABLE = "application_keys"
_BUCKET_COUNT_KEY = f"buckets/{TABLE}"


def catch_up(tx: Transaction, afresh: bool = False) -> None:
    """Start a write that appends the keys of new applicants or rebuilds the table.

    A rebuild (`afresh`) is required after email addresses are erased. Rebuilding also adjusts the
    bucket count to the table size.
    """
    applicants = tx.read("applicants")
    to_index = increments.read_new_rows(tx, "applicants", TABLE)
    # If all files have been replaced, e.g. by compaction, appending would duplicate every key.
    all_files_new = to_index is not None and count_input_files(
        to_index
    ) == count_input_files(applicants)
    if afresh := afresh or all_files_new or not tx.has(TABLE):
        to_index = applicants
        tx.marks[_BUCKET_COUNT_KEY] = get_num_buckets(applicants.count())
    if to_index is not None:
        keys = to_index.dropna(subset="job_id").select(application_key()).distinct()
        write = tx.replace if afresh else tx.append
        write(
            TABLE,
            get_table_layout(TABLE).cluster(
                with_bucket(keys, tx.marks[_BUCKET_COUNT_KEY])
            ),
        )


def stored(tx: Transaction) -> KeyTable:
    """Return the stored keys once `catch_up` has finished."""
    return KeyTable(tx.read_or_empty(TABLE, KEY_SCHEMA), tx.marks[_BUCKET_COUNT_KEY])
