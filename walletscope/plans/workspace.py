"""A workspace: the input tables of one table root and the frames derived from them.

Derived frames are built once per workspace and shared by the jobs that use
them. Intermediates that several later steps read (gold tables, the
top-down model, training rows, the model table, predictions) are written
once to the warehouse and read back, which cuts their lineage: downstream
plans start from stored files instead of recomputing ledger passes.

Each table root gets its own folder in the warehouse, so results for
different inputs never share a table path. ``Workspace.for_root`` reuses
one workspace per session and root while the input files are unchanged
(same sizes and modification times), the way downstream jobs of a
pipeline read the tables upstream jobs published.
"""

from __future__ import annotations

import hashlib
import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_PARAMS, LEDGERS, Params
from ..operators import anomalies as an
from ..operators import calendar as cal
from ..operators import cleaning as cl
from ..operators import financials as fin
from ..operators import flows
from ..operators import notes as nt
from ..operators import portfolio as pf
from ..operators import reports as rp
from ..operators import share_model as sm
from ..operators import wallet as wal
from ..sources import SCHEMAS, Inputs, published, save_and_reload, table_location, table_path


def input_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Sizes and modification times of the input tables under ``root``."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    out = []
    for name in sorted(SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def _normal(root: str) -> str:
    """One spelling per folder; addresses with a scheme are kept as they are."""
    return root.rstrip("/") if "://" in root else os.path.abspath(root)


class Workspace:
    """Inputs of ``root`` and the derived frames of the wallet engine."""

    _open: dict = {}
    _open_lock = threading.Lock()

    @classmethod
    def for_root(cls, spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> "Workspace":
        """The session's workspace for ``root``; a new one when the inputs have changed."""
        key = (spark.sparkContext.applicationId, _normal(root), params)
        stamp = input_fingerprint(spark, root)
        with cls._open_lock:
            found = cls._open.get(key)
            if found is None or found[0] != stamp:
                found = (stamp, cls(spark, root, params))
                cls._open[key] = found
            return found[1]

    def __init__(self, spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS, inputs: Inputs | None = None):
        self.spark = spark
        self.root = root
        self.params = params
        self.inputs = inputs or Inputs(spark, root)
        digest = hashlib.sha1(_normal(root).encode("utf-8")).hexdigest()[:12]
        self.tag = f"{os.path.basename(os.path.normpath(root)) or 'root'}-{digest}"

    def location(self, name: str) -> str:
        """Warehouse path of result table ``name`` for this root."""
        return table_location(self.spark, f"{self.tag}/{name}")

    def save(self, df: DataFrame, name: str, partition_by: tuple = ()) -> DataFrame:
        """Publish ``df`` as a new version of this root's result table ``name`` and return it read back."""
        return save_and_reload(df, f"{self.tag}/{name}", partition_by)

    def published(self, name: str) -> DataFrame:
        """The latest version of result table ``name``."""
        found = published(self.spark, f"{self.tag}/{name}")
        if found is None:
            raise FileNotFoundError(f"table {name} has not been written")
        return found

    def rerun(self, name: str) -> DataFrame:
        """Compute and publish a derived frame again; later jobs read the new version."""
        self.__dict__.pop(name, None)
        return getattr(self, name)

    # -- raw and cleaned ledgers -------------------------------------------------
    @cached_property
    def ledgers(self) -> dict[str, DataFrame]:
        return {spec.name: self.inputs.ledger(spec.name) for spec in LEDGERS}

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return {name: cl.clean_silver(df) for name, df in self.ledgers.items()}

    @cached_property
    def gold_inputs(self) -> dict[str, DataFrame]:
        """Silver rows with only the columns that the gold tables use."""
        return {name: cl.clean_silver(df, flows.GOLD_INPUTS[name]) for name, df in self.ledgers.items()}

    # -- statements and calendars -----------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        i = self.inputs
        return fin.financial_panel(i.statement_figures, i.entity_aliases, i.fx_rates, self.params.base_currency)

    @cached_property
    def snapshot(self) -> DataFrame:
        return fin.financial_snapshot(self.panel, self.params.vintage_current_from)

    @cached_property
    def proxies(self) -> DataFrame:
        return wal.wallet_proxies(self.snapshot, self.panel, self.params.foreign_pct_year)

    @cached_property
    def windows(self) -> DataFrame:
        i = self.inputs
        return cal.fiscal_windows(i.statement_figures, i.entity_aliases, i.fiscal_calendar)

    # -- internal flows ------------------------------------------------------------
    @cached_property
    def spend(self) -> DataFrame:
        p = self.params
        return flows.pillar_spend(self.ledgers, p.trailing_start, p.trailing_end)

    @cached_property
    def mix(self) -> DataFrame:
        return flows.pillar_mix(self.spend)

    @cached_property
    def gold_transactional(self) -> DataFrame:
        """Gold payment-leg table, written once."""
        return self.save(flows.gold_transactional(self.gold_inputs["payment_legs"], self.windows), "gold/transactional")

    @cached_property
    def gold_cross_border(self) -> DataFrame:
        """Gold cross-border table, written once."""
        return self.save(flows.gold_cross_border(self.gold_inputs["fx_payments"], self.windows), "gold/cross_border")

    @cached_property
    def gold_trade(self) -> DataFrame:
        """Gold trade table, written once."""
        return self.save(flows.gold_trade(self.gold_inputs["trade_instruments"], self.windows), "gold/trade")

    @cached_property
    def spend_by_year(self) -> DataFrame:
        p = self.params
        return flows.pillar_spend_by_year(self.ledgers, self.windows, p.data_start, p.data_end)

    @cached_property
    def pillar_panel(self) -> DataFrame:
        return flows.pillar_panel(self.spend_by_year)

    # -- top-down model --------------------------------------------------------------
    @cached_property
    def model(self) -> DataFrame:
        """The top-down wallet model, written once as the wallet model table."""
        return self.save(wal.wallet_model(self.mix, self.snapshot, self.proxies, self.params.base_currency), "wallet_model")

    @cached_property
    def ranking(self) -> DataFrame:
        return wal.opportunity_ranking(self.model)

    @cached_property
    def anomalies(self) -> DataFrame:
        return an.detect_anomalies(self.model)

    # -- learned share model ----------------------------------------------------------
    @cached_property
    def share_rows(self) -> DataFrame:
        return sm.share_training_set(self.gold_trade, self.gold_transactional, self.panel)

    @cached_property
    def fx_rows(self) -> DataFrame:
        return sm.fx_training_set(self.gold_cross_border, self.panel)

    @cached_property
    def training_rows(self) -> DataFrame:
        """All targets' training rows, stored once: validation and the refit both read them."""
        return self.save(sm.training_rows(self.share_rows, self.fx_rows), "share_training_rows")

    @cached_property
    def client_sums(self) -> DataFrame:
        """Each client's sums over its training rows, stored once for all validation folds."""
        return self.save(sm.client_sums(self.training_rows), "share_client_sums")

    @cached_property
    def holdout_predictions(self) -> DataFrame:
        return sm.group_holdout_predictions(self.training_rows, self.params.grid, self.client_sums)

    @cached_property
    def holdout_metrics(self) -> DataFrame:
        """Validation metrics per target and setting, written as the validation table."""
        return self.save(sm.holdout_metrics(self.training_rows, self.params.grid, self.client_sums), "share_model_validation")

    @cached_property
    def models(self) -> DataFrame:
        """The fitted model table, written and read back."""
        return self.save(sm.fit_share_models(self.training_rows, self.holdout_metrics), "share_models")

    @cached_property
    def latest_features(self) -> DataFrame:
        return sm.latest_features(self.gold_trade, self.gold_transactional, self.gold_cross_border)

    @cached_property
    def predictions(self) -> DataFrame:
        """Per client and target predictions, written as the predictions table."""
        return self.save(sm.score(self.latest_features, self.models), "predictions")

    # -- portfolio views ----------------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        return pf.client_rollup(self.predictions)

    @cached_property
    def pillar_rollup(self) -> DataFrame:
        return pf.pillar_rollup(self.predictions)

    # -- notes ----------------------------------------------------------------------------
    @cached_property
    def sections(self) -> DataFrame:
        return nt.split_sections(self.inputs.briefing_notes)

    @cached_property
    def facts(self) -> DataFrame:
        return nt.fact_pool(self.model, self.proxies)

    # -- reports --------------------------------------------------------------------------
    @cached_property
    def tagged_pages(self) -> DataFrame:
        return rp.tag_pages(self.inputs.report_pages)

    @cached_property
    def expanded_pages(self) -> DataFrame:
        return rp.expand_context(self.inputs.report_pages, self.tagged_pages)

    @cached_property
    def kept_pages(self) -> DataFrame:
        return rp.full_document_fallback(self.inputs.report_pages, self.expanded_pages)

    @cached_property
    def chosen_pages(self) -> DataFrame:
        """The pages that matter of chosen reports, written once: audit and excerpts both read them."""
        chosen = rp.select_report(rp.classify_filenames(self.inputs.report_files)).select("doc_id").distinct()
        pages = self.inputs.report_pages.join(chosen, "doc_id", "left_semi")
        return self.save(rp.narrow_reports(pages), "report_pages_narrowed")
