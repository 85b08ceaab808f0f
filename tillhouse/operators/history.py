"""Slowly changing dimension (SCD) Type 2 histories: every version of an id with its validity period and surrogate key.

These functions compute rows but do not write to the history table. Keys and periods are derived from the ordering
columns alone. Full rows are shuffled once, ordered by the ``partition_by`` columns, and can then be written without
another shuffle. If the records have ``ROW_LOCATOR_COLUMNS``, these replace the much longer record key in the join
and are dropped from the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import (
    join_in_order,
    with_global_row_number,
    with_adjacent_values,
)
from tillhouse.session import scratch_table
from tillhouse.sources.places import ROW_LOCATOR_COLUMNS

_POSITION = "_position"


@dataclass(frozen=True)
class HistoryLayout:
    """Column configuration for an SCD Type 2 history.

    Versions with the same ``id_column`` are sorted ascending by ``time_column``, then ``tie_breakers``, then the
    unique ``record_key``. The surrogate key column is named ``sk_<id_column>`` unless ``surrogate_key`` is set, and
    is omitted if ``keyed`` is false.
    """

    id_column: str
    time_column: str
    record_key: str
    tie_breakers: tuple[str, ...] = ()
    surrogate_key: str | None = None
    keyed: bool = True
    valid_from: str = "effective_from"
    valid_to: str = "effective_to"
    active_flag: str = "is_active"

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return self.surrogate_key or f"sk_{self.id_column}"

    @property
    def source_flag(self) -> str:
        """The name given to a source column that collides with the active flag."""
        return f"source_{self.active_flag}"

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns that define a total order over all versions."""
        return self.id_column, self.time_column, *self.tie_breakers, self.record_key

    @property
    def period(self) -> tuple[str, str, str]:
        """The columns that describe a version's validity period."""
        return self.valid_from, self.valid_to, self.active_flag


@dataclass(frozen=True)
class HistoryChanges:
    """Changes to apply to a history.

    ``added`` holds the new versions. ``closed`` holds the id, record key and updated validity period of each stored
    version they supersede.
    """

    added: DataFrame
    closed: DataFrame


def compute_validity_periods(
    versions: DataFrame,
    spec: HistoryLayout,
    position_column: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each version's ordering and ``carry`` columns with its validity period and global row number.

    Row numbers start at 1 and go in ``position_column``. Among versions of an id with the same timestamp, all but
    the last get a zero-length period.
    """
    numbered = with_global_row_number(
        filter_versionable_records(versions, spec).select(*spec.order, *carry),
        spec.order,
        position_column,
    )
    periods = with_adjacent_values(
        numbered,
        [spec.id_column],
        position_column,
        1,
        {spec.valid_to: spec.time_column},
    )
    return periods.withColumns(
        {
            spec.valid_from: col(spec.time_column),
            spec.active_flag: col(spec.valid_to).isNull(),
        }
    )


def build_history(
    records: DataFrame, spec: HistoryLayout, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Build a full history with one version per record, changed or not, and consecutive surrogate keys from 1."""
    partition_columns = _get_attribute_columns(records, spec, partition_by)
    periods = compute_validity_periods(
        records,
        spec,
        _POSITION,
        [
            *partition_columns,
            *_get_attribute_columns(records, spec, ROW_LOCATOR_COLUMNS),
        ],
    )
    return _build_version_rows(
        records, periods, spec, partition_columns, greatest_key=0
    )


def extend_history(
    existing: DataFrame,
    records: DataFrame,
    spec: HistoryLayout,
    greatest_key: int = 0,
    partition_by: Sequence[str] = (),
) -> HistoryChanges:
    """Compute the changes that new records, including late-arriving ones, make to an existing history.

    The records are sorted together with the existing versions of their ids that had not ended before them. A new
    surrogate key is ``greatest_key`` plus the row number in that order, so existing versions leave gaps in the key
    sequence. Existing keys never change.
    """
    valid_to = col(spec.valid_to)
    old_period = col("_old")
    earliest = (
        records.groupBy(spec.id_column)
        .agg(F.min(spec.time_column).alias("_earliest"))
        .dropna()
    )
    affected = (
        join_lookup(existing, earliest, [spec.id_column], "inner")
        .filter(valid_to.isNull() | (valid_to >= col("_earliest")))
        .select(*spec.order, struct(valid_to).alias("_old"))
    )
    partition_columns = _get_attribute_columns(records, spec, partition_by)
    passthrough_columns = [
        *partition_columns,
        *_get_attribute_columns(records, spec, ROW_LOCATOR_COLUMNS),
    ]
    combined = affected.unionByName(
        records.select(*spec.order, *passthrough_columns), allowMissingColumns=True
    )
    periods = scratch_table(
        compute_validity_periods(
            combined, spec, _POSITION, carry=["_old", *passthrough_columns]
        )
    )
    valid_to_changed = old_period.isNotNull() & ~valid_to.eqNullSafe(
        old_period[spec.valid_to]
    )
    return HistoryChanges(
        added=_build_version_rows(
            records,
            periods.filter(old_period.isNull()),
            spec,
            partition_columns,
            greatest_key,
        ),
        closed=periods.filter(valid_to_changed).select(
            spec.id_column, spec.record_key, *spec.period
        ),
    )


def filter_versionable_records(records: DataFrame, spec: HistoryLayout) -> DataFrame:
    """Drop records with a null id or timestamp, which cannot be versioned."""
    return records.filter(
        col(spec.id_column).isNotNull() & col(spec.time_column).isNotNull()
    )


def _get_attribute_columns(
    records: DataFrame, spec: HistoryLayout, columns: Sequence[str]
) -> list[str]:
    """Return the ``columns`` present in ``records``, excluding ordering, surrogate key and validity columns."""
    reserved = (*spec.order, spec.key, *spec.period)
    return [
        name for name in columns if name in records.columns and name not in reserved
    ]


def _build_version_rows(
    records: DataFrame,
    periods: DataFrame,
    spec: HistoryLayout,
    partition_columns: Sequence[str],
    greatest_key: int,
) -> DataFrame:
    """Join full records to their surrogate key and validity period, sorted by ``partition_columns`` and id."""
    key_exprs = [(col(_POSITION) + greatest_key).alias(spec.key)] if spec.keyed else []
    join_keys = [
        *partition_columns,
        spec.id_column,
        *(
            _get_attribute_columns(records, spec, ROW_LOCATOR_COLUMNS)
            or [spec.record_key]
        ),
    ]
    source_df = (
        records.select(
            spec.record_key,
            *[name for name in records.columns if name != spec.record_key],
        )
        .filter(col(spec.record_key).isNotNull())
        .withColumnRenamed(spec.active_flag, spec.source_flag)
        .drop(*spec.period)
    )
    return join_in_order(
        source_df, periods.select(*join_keys, *key_exprs, *spec.period), join_keys
    ).drop(*ROW_LOCATOR_COLUMNS)
