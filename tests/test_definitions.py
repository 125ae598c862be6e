"""Check every deterministic job against its reference SQL definition on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundlake.plans.analytics import assets, history, popularity, suitability, valuation
from fundlake.plans.analytics import market as market_reports
from fundlake.plans.documents import chunks, embeddings, pages, store
from fundlake.plans.lakehouse import loads, quality, reruns, upkeep
from fundlake.plans.landing import backfill, market, reloads
from fundlake.plans.operations import reports
from fundlake.plans.search import coverage, index, retrieval
from fundlake.plans.snapshots import cash
from tests.support.compare import assert_matches_definition
from tests.support.frames import executed_plan

JOBS = [
    loads.lakehouse_end_to_end,
    loads.bronze_ingest,
    loads.silver_customer_master,
    loads.silver_cash_portfolio,
    loads.silver_etf_portfolio,
    loads.silver_etf_master,
    loads.silver_etf_trades,
    loads.gold_customer_portfolio_daily,
    loads.gold_asset_allocation_daily,
    loads.gold_etf_market_daily,
    market.land_etf_trades,
    market.land_etf_master,
    backfill.landing_backfill_resume,
    reruns.lakehouse_weekly_rerun,
    reruns.silver_insert_only_merge,
    reruns.cash_correction_upsert,
    reloads.trades_partition_replace,
    reloads.customer_master_refresh,
    reloads.previous_day_snapshot_read,
    store.pdf_parse_pages,
    store.pdf_parse_report,
    store.pdf_chunk_table,
    pages.page_text_normalize,
    pages.page_paragraphs,
    chunks.long_text_split,
    pages.page_quality_report,
    chunks.chunk_length_summary,
    store.chunk_change_feed,
    store.pdf_binary_text_extract,
    embeddings.chunk_embed_append,
    embeddings.embedding_response_unpack,
    embeddings.embedding_batch_plan,
    index.vector_index_sync,
    retrieval.question_topk_chunks,
    retrieval.question_context_assembly,
    index.documents_to_retrieval,
    retrieval.question_search_own_holdings,
    retrieval.question_etf_matches,
    popularity.top_held_etfs,
    assets.asset_composition,
    assets.asset_distribution,
    popularity.etf_holding_weight,
    assets.risk_profile_investment,
    market_reports.etf_latest_price_summary,
    assets.age_asset_tendency,
    popularity.segment_etf_candidates,
    valuation.customer_portfolio_summary,
    popularity.customer_etf_suggestions,
    reports.task_run_report,
    reports.job_run_durations,
    reports.failed_task_log,
    quality.landing_quality_report,
    quality.trades_number_quarantine,
    quality.holdings_reference_check,
    valuation.portfolio_value_asof,
    history.holdings_daily_changes,
    history.customer_grade_migration,
    market_reports.etf_stability_metrics,
    popularity.etf_coholding_neighbors,
    cash.cash_clip_by_grade,
    market.market_feed_problems,
    suitability.portfolio_risk_suitability,
    embeddings.embedding_retry_plan,
    coverage.fund_document_coverage,
    upkeep.silver_rebuild_from_bronze,
    upkeep.safe_table_overwrite,
    market.feed_schema_evolution,
    valuation.portfolio_monthly_performance,
    market_reports.etf_index_tracking,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Map each selected job to a future holding its result rows and executed plan.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_job(job):
        result = job(spark, data_dir)
        return result.toArrow(), executed_plan(result)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(outcomes, data_dir, job):
    rows, plan = outcomes[job].result()
    assert_matches_definition(rows, job.__name__, data_dir)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


JOBS_WITH_HOT_KEYS = [
    assets.asset_composition,
    valuation.portfolio_value_asof,
    valuation.customer_portfolio_summary,
    popularity.customer_etf_suggestions,
    popularity.etf_coholding_neighbors,
    quality.holdings_reference_check,
    history.holdings_daily_changes,
    reloads.trades_partition_replace,
    reruns.cash_correction_upsert,
    store.pdf_chunk_table,
    valuation.portfolio_monthly_performance,
    loads.gold_asset_allocation_daily,
    index.vector_index_sync,
]


@pytest.mark.parametrize("job", JOBS_WITH_HOT_KEYS, ids=lambda job: job.__name__)
def test_large_table_plan_matches_sql_definition(spark, odd_dir, nothing_is_small, job):
    assert_matches_definition(job(spark, odd_dir), job.__name__, odd_dir)
