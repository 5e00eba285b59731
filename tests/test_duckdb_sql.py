"""Every job with DuckDB SQL agrees with it on the small and the odd tables."""

import pytest

from aqueduct.plans import analysis, ingest
from aqueduct.plans import duckdb_sql as R

from compare import diff_rows, duckdb_rows
from conftest import RAW_TABLES

CASES = {
    "survey_ingest": (ingest.survey_ingest, R.SURVEY_INGEST_SQL),
    "unexpected_statuses": (analysis.unexpected_statuses, R.UNEXPECTED_STATUSES_SQL),
    "links_ingest": (ingest.links_ingest, R.LINKS_INGEST_SQL),
    "billed_volume_ingest": (ingest.billed_volume_ingest, R.BILLED_VOLUME_INGEST_SQL),
    "billed_value_ingest": (ingest.billed_value_ingest, R.BILLED_VALUE_INGEST_SQL),
    "zone_user_summary": (analysis.zone_user_summary, R.ZONE_USER_SUMMARY_SQL),
    "dma_user_summary": (analysis.dma_user_summary, R.DMA_USER_SUMMARY_SQL),
    "network_user_totals": (analysis.network_user_totals, R.NETWORK_USER_TOTALS_SQL),
    "zone_monthly_demand": (analysis.zone_monthly_demand, R.ZONE_MONTHLY_DEMAND_SQL),
    "dma_monthly_demand": (analysis.dma_monthly_demand, R.DMA_MONTHLY_DEMAND_SQL),
    "network_monthly_consumption": (analysis.network_monthly_consumption, R.NETWORK_MONTHLY_CONSUMPTION_SQL),
    "zone_volume_billing": (analysis.zone_volume_billing, R.ZONE_VOLUME_BILLING_SQL),
    "dma_volume_billing": (analysis.dma_volume_billing, R.DMA_VOLUME_BILLING_SQL),
    "zone_commercial_losses": (analysis.zone_commercial_losses, R.ZONE_COMMERCIAL_LOSSES_SQL),
    "dma_commercial_losses": (analysis.dma_commercial_losses, R.DMA_COMMERCIAL_LOSSES_SQL),
    "total_losses_by_period": (analysis.total_losses_by_period, R.TOTAL_LOSSES_BY_PERIOD_SQL),
    "average_losses": (analysis.average_losses, R.AVERAGE_LOSSES_SQL),
    "average_losses_in_range": (analysis.average_losses_in_range, R.AVERAGE_LOSSES_IN_RANGE_SQL),
    "selected_losses": (analysis.selected_losses, R.SELECTED_LOSSES_SQL),
    "pct_billed_by_year": (analysis.pct_billed_by_year, R.PCT_BILLED_BY_YEAR_SQL),
    "loss_price_scenarios": (analysis.loss_price_scenarios, R.LOSS_PRICE_SCENARIOS_SQL),
    "network_billing_gap": (analysis.network_billing_gap, R.NETWORK_BILLING_GAP_SQL),
    "block_area_assignment": (analysis.block_area_assignment, R.BLOCK_AREA_ASSIGNMENT_SQL),
    "block_totals": (analysis.block_totals, R.BLOCK_TOTALS_SQL),
    "blocks_spanning_zones": (analysis.blocks_spanning_zones, R.BLOCKS_SPANNING_ZONES_SQL),
    "building_subscriptions": (analysis.building_subscriptions, R.BUILDING_SUBSCRIPTIONS_SQL),
    "subscription_history": (analysis.subscription_history, R.SUBSCRIPTION_HISTORY_SQL),
    "unattributed_bills": (analysis.unattributed_bills, R.UNATTRIBUTED_BILLS_SQL),
    "list_areas": (analysis.list_areas, R.LIST_AREAS_SQL),
    "map_center": (analysis.map_center, R.MAP_CENTER_SQL),
    "map_extent": (analysis.map_extent, R.MAP_EXTENT_SQL),
    "period_labels": (analysis.period_labels, R.PERIOD_LABELS_SQL),
    "list_periods": (analysis.list_periods, R.LIST_PERIODS_SQL),
    "late_bill_arrivals": (analysis.late_bill_arrivals, R.LATE_BILL_ARRIVALS_SQL),
    "discarded_duplicate_bills": (analysis.discarded_duplicate_bills, R.DISCARDED_DUPLICATE_BILLS_SQL),
    "survey_quality_by_zone": (analysis.survey_quality_by_zone, R.SURVEY_QUALITY_BY_ZONE_SQL),
    "link_quality_report": (analysis.link_quality_report, R.LINK_QUALITY_REPORT_SQL),
    "non_numeric_cells": (analysis.non_numeric_cells, R.NON_NUMERIC_CELLS_SQL),
    "billing_quality_by_file": (analysis.billing_quality_by_file, R.BILLING_QUALITY_BY_FILE_SQL),
    "zone_loss_trend": (analysis.zone_loss_trend, R.ZONE_LOSS_TREND_SQL),
    "dma_loss_trend": (analysis.dma_loss_trend, R.DMA_LOSS_TREND_SQL),
    "loss_restatements": (analysis.loss_restatements, R.LOSS_RESTATEMENTS_SQL),
    "calibrated_zone_losses": (ingest.calibrated_zone_losses, R.CALIBRATED_ZONE_LOSSES_SQL),
    "network_assumption_scenarios": (analysis.network_assumption_scenarios, R.NETWORK_ASSUMPTION_SCENARIOS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_duckdb_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql, RAW_TABLES)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
