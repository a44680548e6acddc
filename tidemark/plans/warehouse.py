"""A whole build published under names that stay the same from run to run.

Each layer is a namespace: ``staging`` (views), ``seeds`` (lookups), ``marts``
and ``snapshots`` (histories). In production the default namespace comes first
(``analytics_marts``). A run replaces views, lookups and marts and merges new
versions into the histories. Its last step is to list the stored state of each table
as one build. Readers go by the newest list, so they never see tables of two builds
together, nor anything of a build that failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, staging
from tidemark.operators.quality import enforce_contract
from tidemark.plans import contracts
from tidemark.plans.build import BUILD_LEVELS, MARTS, Models
from tidemark.plans.store import HistoryTable, VersionedTable, new_workspace, publish_table, publish_view, schema_name
from tidemark.sources import load_seed, read_source
from tidemark.sources.schemas import CRM_ACCOUNTS, CRM_OPPORTUNITIES, SOURCES

STAGED = ("stg_users", "stg_subscriptions", "stg_usage_events", "stg_billing_customers", "stg_charges", "stg_invoices", "stg_tracks", "stg_identifies")
SEEDS = ("plan_catalog", "product_features", "utm_channels")
#: Key column of each history.
HISTORIES = {"subscription_pricing_history": "subscription_id", "user_plan_history": "user_id"}


class Warehouse:
    """Relations below the folder ``root``, found by layer and name."""

    def __init__(self, spark: SparkSession, root: str, env: str | None = None, default: str = "analytics"):
        self.spark, self.root, self.env, self.default = spark, root.rstrip("/"), env, default

    def namespace(self, layer: str) -> str:
        return schema_name(layer, self.env, self.default)

    def _folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.namespace(layer)}/{name}"

    def read(self, layer: str, name: str) -> DataFrame | None:
        """A published relation; None if the table was never published."""
        if layer == "staging":
            return self.spark.table(f"{self.namespace(layer)}_{name}")
        state = self._build().get((layer, name))
        if state is None:
            return None
        if layer == "snapshots":
            history = self._history(name)
            history.until = state
            return history.read()
        return VersionedTable(self.spark, self._folder(layer, name)).read(state)

    def _builds(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/builds")

    def _build(self, number: int | None = None) -> dict[tuple[str, str], int]:
        """Version of each table, or last merge of each history, in a build; the newest one by default."""
        build = self._builds().read(number)
        return {(r.layer, r.table): r.state for r in build.collect()} if build is not None else {}

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders of lookups and marts that none of the last ``keep`` builds needs, for whoever cleans up the storage."""
        kept = [self._build(n) for n in self._builds().versions()[-keep:]]
        unused = []
        for layer, names in (("seeds", SEEDS), ("marts", MARTS)):
            for name in names:
                table, needed = VersionedTable(self.spark, self._folder(layer, name)), {build.get((layer, name)) for build in kept}
                newest = max((n for n in needed if n), default=0)  # later ones may belong to a build in progress
                unused += [table.path(n) for n in table.versions() if n not in needed and n < newest]
        return unused

    def _history(self, name: str) -> HistoryTable:
        return HistoryTable(self.spark, self._folder("snapshots", name), HISTORIES[name])

    def publish(self, models: Models, extracts: DataFrame, seeds: str) -> None:
        """Publish all relations of ``models``.

        ``extracts`` are captured subscription rows to merge into the pricing
        history, and ``seeds`` is the folder of the lookups' CSV files, named
        after them. Staged relations become session views called
        ``<namespace>_<name>``.
        """
        for name in SEEDS:
            lookup = load_seed(self.spark, f"{seeds}/{name}.csv", SOURCES[name][0])
            models.sources.use(name, publish_table(lookup, self.root, name, "seeds", self.env, self.default))
        views = {name: getattr(models, name) for name in STAGED}
        for name, schema in (("crm_accounts", CRM_ACCOUNTS), ("crm_opportunities", CRM_OPPORTUNITIES)):
            views[f"stg_{name}"] = getattr(staging, f"stg_{name}")(read_source(self.spark, models.root, name, schema))
        for name, df in views.items():
            publish_view(df, f"{self.namespace('staging')}_{name}")

        workspace = new_workspace(self.spark, "intermediate")
        models.materialize(
            BUILD_LEVELS,
            lambda name: VersionedTable(self.spark, self._folder("marts", name)).next_path() if name in MARTS else f"{workspace}/{name}",
            lambda name, df: enforce_contract(df, contracts.CONTRACTS[name], name) if name in contracts.CONTRACTS else df,
        )
        self._history("subscription_pricing_history").merge(extracts, "id", history.subscription_pricing_history)
        self._history("user_plan_history").merge(models.stg_users, "user_id", history.user_plan_history)
        state = [("snapshots", name, self._history(name).last()) for name in HISTORIES]
        for layer, names in (("seeds", SEEDS), ("marts", MARTS)):
            state += [(layer, name, VersionedTable(self.spark, self._folder(layer, name)).versions()[-1]) for name in names]
        self._builds().write(self.spark.createDataFrame(state, "layer string, table string, state long").coalesce(1))

    def inventory(self) -> DataFrame:
        """Every published relation with its namespace, kind and number of rows, read back by name."""
        layers = {"staging": (*STAGED, "stg_crm_accounts", "stg_crm_opportunities"), "seeds": SEEDS, "marts": MARTS, "snapshots": HISTORIES}
        counts = [
            self.read(layer, name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(self.namespace(layer)).alias("namespace"),
                F.lit(name).alias("relation_name"),
                F.lit("view" if layer == "staging" else "table").alias("kind"),
                "row_count",
            )
            for layer, names in layers.items()
            for name in names
        ]
        return reduce(DataFrame.unionByName, counts)
