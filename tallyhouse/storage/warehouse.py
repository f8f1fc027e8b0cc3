"""Bronze, silver and gold warehouse layers under one root, registered in the Spark catalog."""

import re
from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.audit import read_audit
from tallyhouse.storage.catalog import Namespace
from tallyhouse.storage.commits import CommitLog
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import create_scratch_folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

Entry = Mapping[str, Any]
"""Commit metadata for an object: ``folder`` and ``schema`` for a table, ``query`` for a view."""


class Warehouse:
    """Read access to the warehouse layers. Writes go through ``LayerLoad``.

    The catalog is synced to each layer's latest commit, so any session can open a warehouse and
    query it in SQL under the ``bronze``, ``silver`` and ``gold`` namespaces. A namespace ``prefix``
    lets multiple warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self.audit_path = f"{self.root}/audit"
        self.logs = {layer: CommitLog(spark, self.path(layer)) for layer in LAYERS}
        self.namespaces = {
            layer: Namespace(spark, prefix + layer, self.path(layer))
            for layer in LAYERS
        }
        self._attached = dict.fromkeys(LAYERS, 0)
        self._attaching = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage with a unique namespace prefix."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}_",
        )

    def path(self, layer: str) -> str:
        """Return the layer's directory path."""
        return f"{self.root}/{layer}"

    def entries(self, layer: str) -> Mapping[str, Entry]:
        """Return the entries for the layer's current tables and views, keyed by name."""
        return self.logs[layer].latest().content.get("entries", {})

    def notes(self, layer: str) -> Mapping[str, Any]:
        """Return the metadata recorded by the layer's loads, such as the profile used."""
        return self.logs[layer].latest().content.get("notes", {})

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        self.attach(up_to=layer)
        return self.spark.table(self.namespaces[layer][name])

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """Return all tables and views in the layer's ``snapshot``, keyed by name."""
        return {
            name: self._read(layer, name, entry)
            for name, entry in self.entries(layer).items()
        }

    def snapshot(self, layer: str) -> Tables:
        """Return a reader for the layer's objects, with tables pinned to the current commit."""
        entries = self.entries(layer)

        def read(name: str) -> DataFrame:
            if name not in entries:
                raise LookupError(
                    f"{layer}.{name} has not been loaded into {self.root}"
                )
            return self._read(layer, name, entries[name])

        return read

    def scan(self, layer: str, entry: Entry) -> DataFrame:
        """Read a table entry's Parquet files, whether or not the entry is committed."""
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(f"{self.path(layer)}/{entry['folder']}")

    def audit(self) -> DataFrame:
        """Return the audit log, with one row per table or view per load, including failures."""
        return read_audit(self.spark, self.audit_path)

    def attach(self, up_to: str = GOLD) -> None:
        """Sync the catalog with the latest commits of ``up_to`` and all lower layers."""
        with self._attaching:
            for layer in LAYERS[: LAYERS.index(up_to) + 1]:
                commit = self.logs[layer].latest()
                if self._attached[layer] != commit.version:
                    self._register(layer, commit.content["entries"])
                    self._attached[layer] = commit.version

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from superseded, killed or in-progress loads.

        The warehouse never deletes data from earlier runs. Remove these directories only when no
        load is running and all queries reading them have finished.
        """
        unused = []
        for layer in LAYERS:
            folders = (
                entry.get("folder", "") for entry in self.entries(layer).values()
            )
            unused += self.logs[layer].folders_other_than(
                {path.split("/")[0] for path in folders}
            )
        return unused

    def _read(self, layer: str, name: str, entry: Entry) -> DataFrame:
        return self.table(layer, name) if "query" in entry else self.scan(layer, entry)

    def _register(self, layer: str, entries: Mapping[str, Entry]) -> None:
        namespace = self.namespaces[layer]
        namespace.create()
        registered = namespace.registered()

        def register_entry(name: str) -> None:
            entry = entries[name]
            existing = registered.get(name)
            if "query" in entry:
                namespace.put_view(
                    name, entry["query"].format(**self.namespaces), existing
                )
            else:
                path = f"{self.path(layer)}/{entry['folder']}"
                namespace.put_table(
                    name, path, StructType.fromJson(entry["schema"]), existing
                )

        sorter = TopologicalSorter()
        for name, entry in entries.items():
            sorter.add(name, *find_view_dependencies(entry.get("query", ""), layer))
        sorter.prepare()
        while ready := sorter.get_ready():
            run_concurrently(
                self.spark, [partial(register_entry, name) for name in ready]
            )
            sorter.done(*ready)
        for name in registered.keys() - entries.keys():
            namespace.drop(registered[name])


def find_view_dependencies(query: str, layer: str) -> set[str]:
    """Return the names of objects in ``layer`` that ``query`` references as ``{layer[name]}``."""
    return set(re.findall(r"\{" + layer + r"\[([^]]+)]}", query))
