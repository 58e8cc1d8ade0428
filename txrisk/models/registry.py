"""A versioned model registry shared by training and scoring."""

import json
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_micros

from txrisk.functions.times import to_micros
from txrisk.models.blending import BlendedModel
from txrisk.models.ensemble import NODE_COLUMNS, TreeEnsemble
from txrisk.schemas import MODEL_INPUTS, TABLE_SCHEMAS
from txrisk.sources.commits import CommittedTable
from txrisk.sources.files import FileSystem
from txrisk.sources.tables import literal_table, table_path

# Models are serialised to every task, so these limits are enforced on load.
MAX_VERSIONS = 100_000
MAX_NODES = 1_000_000


class ModelUnavailableError(LookupError):
    """The requested model is missing or incomplete."""


class ModelRegistry:
    """A registry backed by the ``model_versions`` and ``model_nodes`` tables in a folder.

    ``model_versions`` is an append-only log. An entry's ``registered_at`` is when its version went live, or null
    for a candidate. Entries written by this class have sequence numbers, and the latest one determines the live
    model. In a registry without numbered entries, the live model is the highest version that went live.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> dict[int, Row]:
        """Return the latest entry for each stored version, with ``live_from`` in epoch microseconds."""
        return dict(
            sorted({entry.model_version: entry for entry in self._entries()}.items())
        )

    def schedule(self) -> list[tuple[int, int]]:
        """Return ``(live_from, version)`` for each serving period, in chronological order."""
        return [
            (entry.live_from, entry.model_version)
            for entry in _get_serving_periods(self._entries())
        ]

    def load(self, version: int | None = None) -> TreeEnsemble:
        """Load the given version, or the live model by default."""
        entries = self._entries()
        versions = {entry.model_version: entry for entry in entries}
        version = _get_live_version(entries) if version is None else version
        if version not in versions:
            requested = "live model" if version is None else f"model version {version}"
            raise ModelUnavailableError(
                f"There is no {requested} in {self.folder}. Train and save one first."
            )

        entry = versions[version]
        stored_nodes = (
            self._scan("model_nodes")
            .where(col("model_version") == version)
            .select(*NODE_COLUMNS)
        )
        nodes = stored_nodes.limit(MAX_NODES + 1).toArrow().to_pandas()
        if len(nodes) > MAX_NODES:
            raise ValueError(
                f"Model version {version} has more than {MAX_NODES} nodes."
            )
        if nodes.empty or entry.node_count not in (None, len(nodes)):
            raise ModelUnavailableError(
                f"Model version {version} in {self.folder} is incomplete: trees are missing."
            )
        inputs = tuple(entry.inputs or MODEL_INPUTS)
        model_args = (
            inputs,
            nodes,
            entry.base_margin,
            entry.max_depth,
            entry.learning_rate,
            version,
        )
        return (
            BlendedModel(*model_args, **json.loads(entry.blending))
            if entry.blending
            else TreeEnsemble(*model_args)
        )

    def save(self, model: TreeEnsemble, live: bool = True) -> TreeEnsemble:
        """Save the model as a new version and return it with its version number set.

        A model from another registry keeps its version if that exceeds all existing ones. The nodes are written
        before the log entry, so an interrupted save never exposes a partial model.
        """
        node_table = self._writable("model_nodes")
        version = max(
            model.version or 1,
            node_table.next_number(),
            max(self.versions(), default=0) + 1,
        )
        nodes = (
            (version, *node)
            for node in model.nodes[list(NODE_COLUMNS)].itertuples(index=False)
        )
        node_table.commit(
            literal_table(self.spark, nodes, node_table.schema).coalesce(1), version
        )
        saved_model = replace(model, version=version)
        self._list(saved_model, datetime.now(UTC) if live else None)
        return saved_model

    def promote(self, version: int, live_from: datetime | None = None) -> None:
        """Make a stored candidate or earlier version the live model, starting at ``live_from`` (default: now).

        Serving periods before that time are unchanged. This operation is idempotent.
        """
        model = self.load(version)
        live_from = live_from or datetime.now(UTC)
        periods = _get_serving_periods(self._entries())
        last_period = (
            periods[-1] if periods and periods[-1].entry_no is not None else None
        )
        if not (
            last_period
            and last_period.model_version == version
            and last_period.live_from <= to_micros(live_from)
        ):
            self._list(model, live_from)

    def start_from(self, source: "ModelRegistry") -> None:
        """Initialise a new registry with a full copy of ``source``, such as a read-only registry."""
        self._writable("model_nodes").commit(source._scan("model_nodes"), 0)
        last_entry_no = max(
            (entry.entry_no or 0 for entry in source._entries()), default=0
        )
        self._writable("model_versions").commit(
            source._scan("model_versions"), last_entry_no
        )

    def _entries(self) -> list[Row]:
        log = self._scan("model_versions").withColumn(
            "live_from", unix_micros("registered_at")
        )
        entries = (
            log.drop("registered_at")
            .orderBy("entry_no", "live_from", "model_version")
            .take(MAX_VERSIONS + 1)
        )
        if len(entries) > MAX_VERSIONS:
            raise ValueError(
                f"{self.folder} lists more than {MAX_VERSIONS} model versions."
            )
        return entries

    def _list(self, model: TreeEnsemble, live_from: datetime | None) -> None:
        log = self._writable("model_versions")
        params = (
            len(model.trees),
            model.max_depth,
            model.learning_rate,
            model.base_margin,
        )
        blending = None
        if isinstance(model, BlendedModel):
            blending = json.dumps(
                {
                    "forest_from": model.forest_from,
                    "linear": model.linear,
                    "blend": model.blend,
                }
            )
        entry = (
            model.version,
            live_from,
            *params,
            list(model.inputs),
            len(model.nodes),
            log.next_number(),
            blending,
        )
        log.commit(literal_table(self.spark, [entry], log.schema))

    def _writable(self, table_name: str) -> CommittedTable:
        return CommittedTable(
            self.spark, table_path(self.folder, table_name), TABLE_SCHEMAS[table_name]
        )

    def _scan(self, table_name: str) -> DataFrame:
        path = table_path(self.folder, table_name)
        if not FileSystem(self.spark, path).exists(path):
            return literal_table(self.spark, [], TABLE_SCHEMAS[table_name])
        return (
            self.spark.read.schema(TABLE_SCHEMAS[table_name])
            .option("recursiveFileLookup", True)
            .parquet(path)
        )


def _get_serving_periods(entries: list[Row]) -> list[Row]:
    """Return the entries that start a serving period. Each supersedes earlier entries from its ``live_from`` on."""
    periods = []
    for entry in (entry for entry in entries if entry.live_from is not None):
        while periods and periods[-1].live_from >= entry.live_from:
            periods.pop()
        periods.append(entry)
    return periods


def _get_live_version(entries: list[Row]) -> int | None:
    now = to_micros(datetime.now(UTC))
    started = [
        entry
        for entry in _get_serving_periods(entries)
        if entry.entry_no is not None and entry.live_from <= now
    ]
    legacy_versions = (
        entry.model_version
        for entry in entries
        if entry.entry_no is None and entry.live_from is not None
    )
    return started[-1].model_version if started else max(legacy_versions, default=None)
