"""The warehouse directory layout and the nightly pipeline that loads it.

    <base>/clean/<entity>     deduplicated, cleaned records
    <base>/quality/...        rule violations and daily check results
    <base>/curated/<table>    the star schema

Every stage is idempotent and reads only what earlier stages persisted, so an interrupted run can simply be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_sum

from tillhouse.functions.convert import to_decimal
from tillhouse.operators.records import count_distinct_ids, union_all
from tillhouse.plans.clean_zone import load_clean_table
from tillhouse.plans.curation import (
    DimensionReport,
    FactReport,
    load_dimension,
    load_fact,
    read_current_fact_rows,
)
from tillhouse.plans.star import (
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACTS,
    Dimension,
    Fact,
)
from tillhouse.quality.star_checks import check_star_schema
from tillhouse.quality.validation import write_daily_result, validate_entity
from tillhouse.session import run_concurrently
from tillhouse.sources.entities import ENTITIES, Entity
from tillhouse.sources.raw import RawZone
from tillhouse.sources.table import Table, read_table

logger = logging.getLogger(__name__)

STAGES = ("clean", "validate", "dimensions", "facts", "check")

WarehouseTable = Entity | Dimension | Fact
FactAudit = Callable[[Fact, DataFrame], None]


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables and the stages that load them. An entity passed as a table refers to its clean table."""

    spark: SparkSession
    base: str

    def path(self, table: WarehouseTable) -> str:
        """Return the storage path of a table."""
        return f"{self.base}/{'clean' if isinstance(table, Entity) else 'curated'}/{table.name}"

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read all rows of a table."""
        return read_table(self.spark, self.path(table))

    def current(self, fact: Fact) -> DataFrame:
        """Read the fact rows for the latest loaded record of each id, excluding superseded rows from earlier loads."""
        return read_current_fact_rows(self.spark, fact, self.path(fact))

    def open(self, table: WarehouseTable) -> Table:
        """Open a table for writes outside the nightly run."""
        entity = table if isinstance(table, Entity) else table.entity
        return Table(self.spark, self.path(table), entity.partition_by)

    def run(
        self,
        raw_zone: RawZone,
        today: date,
        stages: Collection[str] = STAGES,
        audit: FactAudit | None = None,
    ) -> None:
        """Run the given stages in pipeline order. A failed stage aborts the run; data quality violations do not."""
        jobs = {
            "clean": partial(self.clean, raw_zone, today),
            "validate": partial(self.validate, raw_zone, today),
            "dimensions": self.curate_dimensions,
            "facts": partial(self.curate_facts, audit=audit),
            "check": partial(self.final_check, today),
        }
        for stage in sorted(stages, key=STAGES.index):
            logger.info("Starting stage %s", stage)
            jobs[stage]()

    def load(
        self,
        raw_zone: RawZone,
        today: date,
        tables: Sequence[WarehouseTable],
        load_no: int | None = None,
        audit: FactAudit | None = None,
    ) -> None:
        """Load only the given tables and their upstream dependencies, skipping the data quality stages."""
        facts = [fact for fact in FACTS if fact in tables]
        dimensions = [
            dim
            for dim in DIMENSIONS
            if dim in tables or any(fact.dimension is dim for fact in facts)
        ]
        source_entities = [table.entity for table in dimensions + facts]

        def clean_and_curate(entity: Entity) -> None:
            self.clean(raw_zone, today, [entity], load_no)
            self.curate_dimensions(
                [dim for dim in dimensions if dim.entity is entity], load_no
            )

        self._for_each(
            [
                entity
                for entity in ENTITIES
                if entity in tables or entity in source_entities
            ],
            clean_and_curate,
        )
        self.curate_facts(facts, load_no, audit)

    def clean(
        self,
        raw_zone: RawZone,
        today: date,
        entities: Sequence[Entity] = ENTITIES,
        load_no: int | None = None,
    ) -> dict[str, int]:
        """Merge new raw records into the clean tables and return the inserted row count per table."""

        def clean_entity(entity: Entity) -> int:
            return load_clean_table(
                self.spark,
                entity,
                raw_zone.path(entity),
                self.path(entity),
                today,
                raw_zone.landed,
                load_no,
            )

        return self._for_each(entities, clean_entity)

    def validate(
        self, raw_zone: RawZone, today: date, entities: Sequence[Entity] = ENTITIES
    ) -> dict[str, DataFrame]:
        """Write the raw records that violate a rule and the daily counts per rule, and return the violations."""
        return self._for_each(
            entities,
            lambda entity: validate_entity(
                raw_zone.read(entity), entity, f"{self.base}/quality", today
            ),
        )

    def curate_dimensions(
        self, dimensions: Sequence[Dimension] = DIMENSIONS, load_no: int | None = None
    ) -> dict[str, DimensionReport]:
        """Incrementally load the dimensions from the clean tables."""

        def curate_dimension(dimension: Dimension) -> DimensionReport:
            return load_dimension(
                self.spark,
                dimension,
                self.path(dimension.entity),
                self.path(dimension),
                load_no,
            )

        return self._for_each(dimensions, curate_dimension)

    def curate_facts(
        self,
        facts: Sequence[Fact] = FACTS,
        load_no: int | None = None,
        audit: FactAudit | None = None,
    ) -> dict[str, FactReport]:
        """Append new records to the facts. ``audit`` receives each fact's new rows first and may raise to reject them."""

        def curate_fact(fact: Fact) -> FactReport:
            paths = self.path(fact.entity), self.path(fact.dimension), self.path(fact)
            return load_fact(
                self.spark, fact, *paths, load_no, audit=audit and partial(audit, fact)
            )

        return self._for_each(facts, curate_fact)

    def final_check(self, today: date) -> DataFrame:
        """Run the star schema checks, then write and return the daily result."""
        histories = [
            (self.read(dimension), dimension.layout) for dimension in DIMENSIONS
        ]
        result_df = check_star_schema(
            histories,
            self.read(FACT_ORDERS),
            self.read(FACT_ORDER_ITEMS),
            self.read(FACT_PAYMENTS),
        )
        return write_daily_result(result_df, f"{self.base}/quality/star_checks", today)

    def control_totals(self) -> DataFrame:
        """Return counts and sums for all nine tables, for reconciling two runs or two copies of the warehouse."""

        def compute_totals(
            table_name: str,
            table: WarehouseTable,
            entity: Entity,
            key_col: str | None,
            amount_col: str,
        ) -> DataFrame:
            # Count distinct ids separately: in a single aggregation, every sum would be shuffled once per id.
            df = self.read(table)
            totals_df = df.agg(
                count("*").alias("row_count"),
                lit(None).cast("bigint").alias("id_count"),
                try_sum(key_col or lit(None).cast("bigint")).alias("sk_sum"),
                to_decimal(F.sum(amount_col), 22).alias("amount_sum"),
                F.max("created_at").alias("last_created_at"),
            )
            combined_df = totals_df.unionByName(
                count_distinct_ids(df, entity.id, "id_count"), allowMissingColumns=True
            )
            return combined_df.agg(
                lit(table_name).alias("table_name"),
                *[F.max(name).alias(name) for name in totals_df.columns],
            )

        return union_all(
            [
                *(
                    compute_totals(
                        f"clean_{entity.name}", entity, entity, None, entity.amount
                    )
                    for entity in ENTITIES
                ),
                *(
                    compute_totals(
                        dim.table_name, dim, dim.entity, dim.key, dim.entity.amount
                    )
                    for dim in DIMENSIONS
                ),
                *(
                    compute_totals(
                        fact.table_name,
                        fact,
                        fact.entity,
                        fact.dimension.key,
                        fact.amount,
                    )
                    for fact in FACTS
                ),
            ]
        )

    def _for_each(self, tables: Sequence[WarehouseTable], job: Callable) -> dict:
        results = run_concurrently(
            self.spark, [partial(job, table) for table in tables]
        )
        return {table.name: result for table, result in zip(tables, results)}


def run_warehouse(
    spark: SparkSession, raw_dir: str, base_dir: str, today: date
) -> Warehouse:
    """Run the nightly pipeline: clean, validate, curate and check all data in the raw zone."""
    warehouse = Warehouse(spark, base_dir)
    warehouse.run(RawZone(spark, raw_dir), today)
    return warehouse
