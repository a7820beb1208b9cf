"""Registry of jobs exposed by the CLI. Each job takes a SparkSession and a source directory."""

from brokerlake.estimates import agents as agent_estimates
from brokerlake.estimates import crawl as crawl_estimates
from brokerlake.history import agencies as agency_history
from brokerlake.history import versions
from brokerlake.ingest import contacts, crawl, directory, progress, transactions
from brokerlake.learning import districts, dormancy, fetch_time, forecast, segments
from brokerlake.models import dimensions, fact, mart, staging
from brokerlake.network import co_broking, identity
from brokerlake.plans import (
    compaction,
    comparison,
    erasure,
    incremental,
    refresh,
    rollback,
    warehouse,
)
from brokerlake.quality import freshness, landing, loads, values
from brokerlake.quality import models as model_quality
from brokerlake.reports import agencies, agents, market
from brokerlake.reports import transactions as transaction_reports
from brokerlake.sources import lookups
from brokerlake.streaming import contacts as contact_streams
from brokerlake.streaming import crawl as crawl_streams
from brokerlake.streaming import transactions as transaction_streams

JOBS = (
    lookups.import_lookups,
    transactions.load_transaction_feeds,
    transactions.load_in_batches,
    directory.load_agent_directory,
    directory.directory_pages,
    contacts.load_contact_numbers,
    contacts.contact_range_coverage,
    crawl.validate_pages,
    crawl.unnest_landed_pages,
    crawl.pending_requests,
    crawl.fetch_counts,
    crawl.retry_outcomes,
    progress.running_eta,
    progress.run_restart_points,
    staging.stg_agents,
    staging.stg_mobile_numbers,
    staging.stg_hdb_rental,
    staging.stg_hdb_resale,
    staging.stg_private_rental,
    staging.stg_private_sale,
    dimensions.dim_agents,
    dimensions.dim_agencies,
    dimensions.dim_districts,
    dimensions.dim_towns,
    dimensions.latest_contacts,
    fact.fact_property_transactions,
    mart.mart_property_transactions,
    mart.mart_deduplicated,
    warehouse.build_warehouse,
    refresh.refresh_end_to_end,
    incremental.update_fact,
    incremental.update_records,
    incremental.update_monthly_mart,
    incremental.refresh_mart_details,
    rollback.roll_back_load,
    comparison.compare_builds,
    compaction.raw_compaction,
    erasure.departed_agent_erasure,
    values.raw_value_rejects,
    values.raw_column_profile,
    model_quality.model_tests,
    model_quality.mart_fanout_audit,
    model_quality.unmapped_locations,
    loads.load_batch_audit,
    loads.ignored_corrections,
    loads.dual_representation,
    landing.landing_reconciliation,
    landing.page_schema_drift,
    freshness.agent_fetch_backlog,
    versions.agent_history,
    versions.directory_changes,
    agency_history.transactions_agency_as_of,
    agency_history.agency_moves,
    transaction_reports.agent_transaction_pages,
    transaction_reports.agent_experience_at_deal,
    transaction_reports.transactions_outside_validity,
    market.region_monthly_volume,
    market.market_totals,
    market.reporting_lag,
    agents.top_agents_by_area,
    agents.agent_scorecard,
    agents.agent_activity_deciles,
    agents.agent_cohort_retention,
    agencies.agency_market_share,
    agencies.area_concentration,
    agencies.agency_productivity,
    agencies.registered_agents_by_month,
    identity.shared_contact_numbers,
    identity.lookalike_agent_names,
    identity.agent_identity_clusters,
    co_broking.co_broking_pairs,
    co_broking.co_broking_influence,
    co_broking.co_broking_teams,
    agent_estimates.approx_active_agents,
    agent_estimates.approx_busiest_agents,
    agent_estimates.approx_similar_agents,
    crawl_estimates.approx_fetch_latency,
    crawl_estimates.approx_new_records,
    segments.agent_segments,
    dormancy.agent_dormancy_risk,
    forecast.area_volume_forecast,
    districts.district_imputation,
    fetch_time.fetch_time_model,
    crawl_streams.stream_page_ingest,
    crawl_streams.stream_fetch_health,
    crawl_streams.stream_run_sessions,
    crawl_streams.stream_item_pages,
    transaction_streams.stream_first_seen,
    transaction_streams.stream_expiring_dedup,
    transaction_streams.stream_mart,
    transaction_streams.stream_region_volume,
    contact_streams.stream_latest_contacts,
)
