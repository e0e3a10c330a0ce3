"""Load feeds of JSON lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import prepare_load_rows
from tidemark.operators.frames import ensure_parallelism
from tidemark.operators.ordered import get_top_row_per_key
from tidemark.plans.loader import APPEND, write_with_audit
from tidemark.plans.routing import append_to_tables, compute_delivery_epoch
from tidemark.sources.json_lines import LOADED, parse_lines
from tidemark.sources.scratch import WriteResult, temporary_tables
from tidemark.sources.table import Epoch, StoredTable
from tidemark.sources.zones import Zones
from tidemark.specs import TableSpec
from tidemark.specs.batch import Batch

ROW_DIGEST = "row_digest"

_FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def load_json_lines(
    zones: Zones,
    table: str,
    lines: DataFrame,
    batch: Batch,
    *,
    distinct: bool = False,
    epoch: Epoch | None = None,
) -> int:
    """Append the lines whose ``payload`` is a JSON object that fits the spec, and log the load.

    Loaded rows keep the lines' other columns after their lineage. The remaining lines go unchanged, and so
    unmasked, to the quarantine ``LINES`` with their ``outcome`` and ``bad_column``. Loading the same lines under the
    same batch id or ``epoch`` again completes an interrupted load, and otherwise changes nothing.

    With ``distinct``, a cleaned row that the table holds already, or that comes twice, is stored only once. The
    table then has one more column, the digest by which its rows are compared.
    """
    spec = zones.domain.table(table)
    carried = lines.drop("payload").columns
    loaded = F.col("outcome") == LOADED

    def write(target: StoredTable) -> int:
        with temporary_tables(zones.spark) as hold:
            # Both routes read the parsed lines; parsing them twice would cost more than writing them down.
            judged = parse_lines(ensure_parallelism(lines), spec)
            parsed = hold(
                judged.withColumn("payload", F.when(~loaded, F.col("payload")))
            ).read()
            records = parsed.filter(loaded).select("record.*", *carried)
            rows = prepare_load_rows(
                records, spec, zones.domain.source_system, batch, *carried
            )
            if distinct:
                rows = _deduplicate_against_target(rows, target, spec, hold)
            refused = (
                parsed.filter(~loaded)
                .drop("record")
                .withColumn("batch_id", F.lit(batch.batch_id))
            )
            routes = [(zones.quarantine(spec.name, "LINES"), refused), (target, rows)]
            return append_to_tables(
                routes, epoch or compute_delivery_epoch(batch, lines)
            )

    return write_with_audit(zones, batch, spec.name, APPEND, write)


def _deduplicate_against_target(
    rows: DataFrame,
    target: StoredTable,
    spec: TableSpec,
    hold: Callable[..., WriteResult],
) -> DataFrame:
    """One of each distinct row that the table does not hold yet, with its digest.

    Copies are dropped before they are shuffled. Of the table, only digests are read, and only within the rows' range
    of the clustering column, since a copy shares that value.
    """
    compared = [name for name in spec.targets if name not in spec.run_dependent]
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*compared), _FULL_PRECISION_OPTIONS), 256)
    )
    others = [name for name in rows.columns if name not in spec.targets]
    distinct = get_top_row_per_key(
        rows.withColumn(ROW_DIGEST, digest), [ROW_DIGEST], others
    )
    if not target.exists():
        return distinct

    clustering = next(
        (F.col(name) for name in spec.cluster_by if name in compared), F.lit(0)
    )
    arrived = hold(
        distinct,
        low=F.min(clustering).cast("string"),
        high=F.max(clustering).cast("string"),
    )
    nearby = clustering.isNull() | clustering.between(
        arrived.metrics["low"], arrived.metrics["high"]
    )
    stored = target.read().filter(nearby).select(ROW_DIGEST)
    # In two steps, Spark can broadcast a small delivery both times and never has to shuffle the table.
    known = stored.join(arrived.read().select(ROW_DIGEST), ROW_DIGEST, "left_semi")
    return arrived.read().join(known, ROW_DIGEST, "left_anti").select(*distinct.columns)
