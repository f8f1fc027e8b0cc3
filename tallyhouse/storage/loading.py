"""Atomic loads of warehouse layers."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tallyhouse.operators.conversion import conform_to_schema
from tallyhouse.session import run_concurrently, was_cancelled
from tallyhouse.storage.audit import (
    FAILED,
    LOADED,
    ROLLED_BACK,
    ALL_TABLES,
    LoadReport,
    TableLoadResult,
    append_audit,
)
from tallyhouse.storage.warehouse import LAYERS, Entry, Warehouse

log = logging.getLogger(__name__)


class LayerLoad:
    """Context manager that atomically replaces a layer's tables and views on success.

    Readers see the previous version until the commit. Both success and failure are recorded in the
    audit table and in ``report``, and exceptions propagate unchanged. Objects not loaded in the
    block are dropped unless ``keep_others`` is set. ``notes`` is committed as layer metadata.
    """

    report: LoadReport

    def __init__(self, warehouse: Warehouse, layer: str, keep_others: bool = False):
        self.warehouse = warehouse
        self.layer = layer
        self._log = warehouse.logs[layer]
        self._previous = self._log.latest()
        base_content = self._previous.content if keep_others else {}
        self.notes: dict[str, Any] = dict(base_content.get("notes", {}))
        self._entries: dict[str, Entry] = dict(base_content.get("entries", {}))
        self._outcomes: list[TableLoadResult] = []

    def __enter__(self) -> "LayerLoad":
        self._started_at, self._started = datetime.now(UTC), time.monotonic()
        self._folder = self._log.new_folder(after=self._previous)
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None:
            self._publish()
        elif isinstance(error, Exception):
            self._abandon(error)

    def materialize_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of ``build`` and return a DataFrame backed by the written files.

        The row count is collected during the write. The run time of ``build`` and any errors it
        raises are attributed to this table.
        """

        def write() -> int:
            df, observation = build(), Observation()
            observed_df = df.observe(observation, count("*").alias("rows"))
            observed_df.write.parquet(f"{self._folder.path}/{name}", compression="zstd")
            schema = df.schema.toNullable().jsonValue()
            self._entries[name] = {
                "folder": f"{self._folder.name}/{name}",
                "schema": schema,
            }
            return observation.get["rows"]

        self._record(name, write)
        return self.warehouse.scan(self.layer, self._entries[name])

    def materialize_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Materialize independent tables concurrently."""
        jobs = [
            partial(self.materialize_table, name, build)
            for name, build in builders.items()
        ]
        return dict(zip(builders, run_concurrently(self.warehouse.spark, jobs)))

    def publish_views(
        self,
        queries: Mapping[str, str],
        counters: Mapping[str, Callable[[], int]] | None = None,
    ) -> None:
        """Stage views, analysing and counting each one before any existing view is replaced.

        Queries reference objects from lower layers or from earlier in this load as
        ``{layer[name]}``. ``counters`` can supply a cheaper function for a view's exact row count.
        """
        if upstream_layers := LAYERS[: LAYERS.index(self.layer)]:
            self.warehouse.attach(up_to=upstream_layers[-1])
        self._entries.update(
            {name: {"query": query} for name, query in queries.items()}
        )
        sources = self._unpublished_sources()

        def validate_view(name: str) -> int:
            analyse = partial(
                self.warehouse.spark.sql, f"SELECT * FROM {sources[name]}"
            )
            if not counters or name not in counters:
                return analyse().count()
            return run_concurrently(self.warehouse.spark, [counters[name], analyse])[0]

        jobs = [
            partial(self._record, name, partial(validate_view, name))
            for name in queries
        ]
        run_concurrently(self.warehouse.spark, jobs)

    def _unpublished_sources(self) -> dict[str, str]:
        sources: dict[str, str] = {}
        namespaces = {**self.warehouse.namespaces, self.layer: sources}
        for name, entry in self._entries.items():
            if "query" in entry:
                sources[name] = f"({entry['query'].format(**namespaces)})"
            else:
                sources[name] = (
                    f"parquet.`{self.warehouse.path(self.layer)}/{entry['folder']}`"
                )
        return sources

    def _record(self, name: str, load: Callable[[], int]) -> None:
        start = time.monotonic()
        try:
            row_count = load()
        except Exception as error:
            status, message = (
                (ROLLED_BACK, None) if was_cancelled(error) else (FAILED, str(error))
            )
            self._outcomes.append(
                TableLoadResult(name, None, _elapsed_ms(start), status, message)
            )
            log.warning(
                "%s.%s: %s after %d ms", self.layer, name, status, _elapsed_ms(start)
            )
            raise
        self._outcomes.append(
            TableLoadResult(name, row_count, _elapsed_ms(start), LOADED)
        )
        log.info(
            "%s.%s: %s rows in %d ms", self.layer, name, row_count, _elapsed_ms(start)
        )

    def _publish(self) -> None:
        try:
            if conflicts := self.warehouse.namespaces[self.layer].foreign_names() & set(
                self._entries
            ):
                raise FileExistsError(
                    f"Others own {sorted(conflicts)} in {self.layer}; use a prefix"
                )
            self._log.publish(
                {"entries": self._entries, "notes": self.notes}, self._previous
            )
        except FileExistsError as error:
            self._abandon(error)
            raise
        self.warehouse.attach(up_to=self.layer)
        self._audit()

    def _abandon(self, error: Exception) -> None:
        if all(result.status != FAILED for result in self._outcomes):
            duration_ms = _elapsed_ms(self._started)
            self._outcomes.append(
                TableLoadResult(ALL_TABLES, None, duration_ms, FAILED, str(error))
            )
        self._outcomes = [
            replace(result, status=ROLLED_BACK) if result.status == LOADED else result
            for result in self._outcomes
        ]
        try:
            self._audit()
            self._folder.discard()
        except Exception:
            log.exception("Could not tidy up after the failed %s load", self.layer)

    def _audit(self) -> None:
        duration_ms = _elapsed_ms(self._started)
        results = tuple(sorted(self._outcomes, key=lambda result: result.table_name))
        self.report = LoadReport(
            self.layer, self._folder.name, self._started_at, duration_ms, results
        )
        append_audit(self.warehouse.spark, self.warehouse.audit_path, self.report)
        log.info("%s load ended after %d ms", self.layer, duration_ms)


def reload_table(
    warehouse: Warehouse, layer: str, name: str, df: DataFrame
) -> LoadReport:
    """Replace an existing table's data, preserving its schema and the rest of the layer."""
    schema = warehouse.snapshot(layer)(name).schema
    with LayerLoad(warehouse, layer, keep_others=True) as load:
        load.materialize_table(name, partial(conform_to_schema, df, schema))
    return load.report


def publish_view(warehouse: Warehouse, layer: str, name: str, query: str) -> LoadReport:
    """Create or replace a view. See ``LayerLoad.publish_views`` for the query syntax."""
    with LayerLoad(warehouse, layer, keep_others=True) as load:
        load.publish_views({name: query})
    return load.report


def _elapsed_ms(start: float) -> int:
    return int((time.monotonic() - start) * 1000)
