"""Jobs over the analyst question log: linking, intents and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import portfolio as pf
from ..operators import questions as qs
from .workspace import Workspace


def _links(ws: Workspace) -> DataFrame:
    return qs.link_entities(ws.inputs.analyst_questions, ws.predictions.select("entity_name"))


def link_entities(spark: SparkSession, root: str) -> DataFrame:
    """The client each analyst question is about."""
    return _links(Workspace.for_root(spark, root))


def tag_intents(spark: SparkSession, root: str) -> DataFrame:
    """Intent, client and requested N of every logged question."""
    ws = Workspace.for_root(spark, root)
    return qs.tag_intents(ws.inputs.analyst_questions, _links(ws))


def answer_question_log(spark: SparkSession, root: str) -> DataFrame:
    """An answer for every logged question from the portfolio views, or an escalation mark."""
    ws = Workspace.for_root(spark, root)
    tagged = qs.tag_intents(ws.inputs.analyst_questions, _links(ws))
    ranking = pf.ranked_opportunities(ws.rollup)
    return qs.answer_questions(
        tagged,
        ranking,
        pf.client_narratives(ws.predictions),
        pf.client_profile(ws.rollup, ws.model, ws.anomalies, ws.sections),
        pf.gap_driver(ws.predictions),
        pf.lead_pillar(ws.predictions),
    )
