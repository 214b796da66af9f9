"""Whole jobs over a table root: one function ``(spark, root) -> DataFrame`` per result.

``JOBS`` maps each job's name to its function, for the command line and tests.
"""

from __future__ import annotations

from . import financials, ledgers, portfolio, profiling, questions, share_model, wallet

JOBS = {
    # ledgers, silver and gold
    "ingest_raw_ledgers": ledgers.ingest_raw_ledgers,
    "silver_ledgers": ledgers.silver_ledgers,
    "cleaning_audit": ledgers.cleaning_audit,
    "entity_flow_summary": ledgers.entity_flow_summary,
    "transactional_aggregation": ledgers.transactional_aggregation,
    "pillar_spend_snapshot": ledgers.pillar_spend_snapshot,
    "pillar_mix_snapshot": ledgers.pillar_mix_snapshot,
    "fiscal_windows": ledgers.fiscal_windows,
    "gold_transactional": ledgers.gold_transactional,
    "gold_cross_border": ledgers.gold_cross_border,
    "gold_trade": ledgers.gold_trade,
    "pillar_spend_by_year": ledgers.pillar_spend_by_year,
    "pillar_panel": ledgers.pillar_panel,
    # profiling
    "profile_ledgers": profiling.profile_ledgers,
    "profile_columns": profiling.profile_columns,
    "profile_dates": profiling.profile_dates,
    "profile_duplicates": profiling.profile_duplicates,
    "profile_key_reuse": profiling.profile_key_reuse,
    "check_rules": profiling.check_rules,
    "value_counts": profiling.value_counts,
    "profile_currency": profiling.profile_currency,
    "maturity_overrun": profiling.maturity_overrun,
    "check_one_to_one": profiling.check_one_to_one,
    "entity_coverage": profiling.entity_coverage,
    "near_match_names": profiling.near_match_names,
    "cross_dataset_consistency": profiling.cross_dataset_consistency,
    "approx_distinct_ids": profiling.approx_distinct_ids,
    "approx_country_reach": profiling.approx_country_reach,
    "late_arrival_audit": profiling.late_arrival_audit,
    # statements
    "financial_panel": financials.financial_panel,
    "financial_snapshot": financials.financial_snapshot,
    "split_columns": financials.split_columns,
    "backfill_panel": financials.backfill_panel,
    "canonicalize_entities": financials.canonicalize_entities,
    # top-down model
    "wallet_proxies": wallet.wallet_proxies,
    "wallet_model_snapshot": wallet.wallet_model_snapshot,
    "wallet_model_panel": wallet.wallet_model_panel,
    "opportunity_ranking": wallet.opportunity_ranking,
    "actionable_top": wallet.actionable_top,
    "model_coverage": wallet.model_coverage,
    "detect_anomalies": wallet.detect_anomalies,
    "anomaly_summary": wallet.anomaly_summary,
    "wallet_trend": wallet.wallet_trend,
    "load_impact": wallet.load_impact,
    "missing_inputs": wallet.missing_inputs,
    # learned share model
    "share_training_set": share_model.share_training_set,
    "fx_training_set": share_model.fx_training_set,
    "standardize_features": share_model.standardize_features,
    "group_holdout_predictions": share_model.group_holdout_predictions,
    "share_model_holdout": share_model.share_model_holdout,
    "train_share_models": share_model.train_share_models,
    "latest_features": share_model.latest_features,
    "predict_portfolio": share_model.predict_portfolio,
    "wallet_from_share": share_model.wallet_from_share,
    "score_scenarios": share_model.score_scenarios,
    "validation_drift": share_model.validation_drift,
    "scenario_narratives": share_model.scenario_narratives,
    "refresh_predictions": share_model.refresh_predictions,
    "score_client_inputs": share_model.score_client_inputs,
    "holdout_wallet_error": share_model.holdout_wallet_error,
    # portfolio views
    "client_rollup": portfolio.client_rollup,
    "pillar_rollup": portfolio.pillar_rollup,
    "top_opportunities": portfolio.top_opportunities,
    "lead_pillar": portfolio.lead_pillar,
    "gap_driver": portfolio.gap_driver,
    "portfolio_kpis": portfolio.portfolio_kpis,
    "whitespace_matrix": portfolio.whitespace_matrix,
    "client_profile": portfolio.client_profile,
    "model_disagreement": portfolio.model_disagreement,
    "sector_summary": portfolio.sector_summary,
    "format_amounts": portfolio.format_amounts,
    "client_narratives": portfolio.client_narratives,
    # questions
    "link_entities": questions.link_entities,
    "tag_intents": questions.tag_intents,
    "answer_question_log": questions.answer_question_log,
}
