"""Permanently erase records from the cleaned zone."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tidemark.operators.erasure import naming_erased, find_tables_with_record_ids
from tidemark.sources.zones import Zones

logger = logging.getLogger(__name__)


def erase_records(zones: Zones, table: str, ids_df: DataFrame) -> list[str]:
    """Delete the records listed in the single-column ``ids_df`` and set every reference to them to null.

    Foreign key columns come from the specs' referential checks. The ids are persisted first, and every subsequent
    write to these tables filters them out, so later loads cannot restore them from the raw zone, which is unchanged.
    Rerun an interrupted erasure to complete it. Quarantine tables are not searched.

    Superseded folders written by this run are deleted. The library never deletes another run's output, so the
    remaining folders are returned. The erasure is complete once the retention job has removed them.
    """
    spec = zones.domain.table(table)
    erasure_table = zones.erasures(spec.name)
    new_ids_df = ids_df.toDF(spec.record_id).dropna().distinct()
    snapshot = erasure_table.snapshot()
    existing_ids_df = erasure_table.read(snapshot, if_missing=new_ids_df.schema)
    erasure_table.publish(
        erasure_table.stage(
            new_ids_df.join(existing_ids_df, spec.record_id, "left_anti")
        ),
        snapshot,
    )

    stale_folders = []
    for affected_spec in find_tables_with_record_ids(spec.name, zones.domain):
        target = zones.cleaned(affected_spec.name)
        if target.exists():
            find_affected_rows = partial(
                naming_erased,
                spec=affected_spec,
                domain=zones.domain,
                erased=zones.erased_ids,
            )
            # An identity rewrite is enough, since the table applies erasures on every write.
            target.rewrite(find_affected_rows, lambda df: df)
            stale_folders += target.remove_own_unused_folders()
    if stale_folders:
        logger.warning(
            "%d replaced folders may hold erased ids until they are removed",
            len(stale_folders),
        )
    return stale_folders
