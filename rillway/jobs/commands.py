"""Registry of the jobs available from the command line."""

from collections.abc import Callable

from rillway.jobs.accounts import changes, contacts, copies, protection, validation
from rillway.jobs.auctions import (
    activity,
    archive,
    bids,
    enrichment,
    exports,
    leads,
    panes,
    sales,
    sellers,
    statistics,
)
from rillway.jobs.auctions.live import first_auctions, monitor_site, query_bid_windows
from rillway.jobs.auctions.suite import run_auction_job
from rillway.jobs.embeddings import clusters, scoring
from rillway.jobs.events import usage
from rillway.jobs.flights import delays
from rillway.jobs.games import leaderboards, scores, sessions, spam
from rillway.jobs.ledger import transactions
from rillway.jobs.reports.suite import run_suite
from rillway.jobs.rides import decoding, monitoring, tracking
from rillway.jobs.taxi import curation, models, traffic, zones
from rillway.jobs.text import counting, pages, privacy, search
from rillway.jobs.weather import monthly, series
from rillway.jobs.wiki import edits
from rillway.operators.bags import bag_diff
from rillway.sources.files import list_files
from rillway.sources.text import read_lines_with_context
from rillway.streaming.repeats import deduplicate, deduplicate_by_event_time

COMMANDS: dict[str, Callable] = {
    "auction": run_auction_job,
    "auction-currency": bids.convert_currency,
    "auction-selection": bids.filter_bids_by_auction,
    "auction-highest-bids": bids.highest_bids,
    "auction-hot-items": bids.hot_items,
    "auction-sessions": bids.bidder_sessions,
    "auction-winning-bids": sales.winning_bids,
    "auction-category-prices": sales.category_prices,
    "auction-seller-prices": sales.seller_prices,
    "auction-local-items": sellers.local_items,
    "auction-new-users": sellers.new_users,
    "auction-side-values": enrichment.with_side_values,
    "auction-current-accounts": enrichment.with_current_accounts,
    "auction-upsert-activity": enrichment.upsert_bid_activity,
    "auction-lead-changes": leads.lead_changes,
    "auction-processing-time-counts": panes.processing_time_counts,
    "auction-count-or-delay": panes.emit_on_count_or_delay,
    "auction-price-batches": panes.batch_prices,
    "auction-speculative-sessions": panes.speculative_sessions,
    "auction-final-turnover": activity.finalized_turnover,
    "auction-final-sessions": activity.finalized_sessions,
    "auction-opening-bids": activity.opening_bids,
    "auction-with-bids": activity.join_auctions_with_bids,
    "auction-bids-sql": query_bid_windows,
    "auction-first": first_auctions,
    "auction-monitor": monitor_site,
    "auction-archive": archive.archive_site,
    "auction-details-then-summaries": archive.write_details_then_summaries,
    "auction-participants": statistics.distinct_participants,
    "auction-price-deciles": statistics.price_deciles,
    "auction-bidder-sketches": statistics.hourly_bidder_sketches,
    "auction-bidder-rollup": statistics.roll_up_bidders,
    "auction-moving-statistics": statistics.moving_statistics,
    "auction-price-dips": statistics.price_dips,
    "auction-price-rallies": statistics.price_rallies,
    "auction-price-profile": statistics.price_profile,
    "auction-export": exports.export_catalogue,
    "auction-export-shards": exports.export_shards,
    "accounts-apply-changes": changes.apply_changes,
    "accounts-merge-contacts": contacts.merge_contacts,
    "accounts-check-cards": validation.name_tokens_and_cards,
    "game-user-scores": scores.total_user_scores,
    "game-team-scores": scores.total_team_scores,
    "game-user-leaderboard": leaderboards.user_leaderboard,
    "game-team-leaderboard": leaderboards.team_leaderboard,
    "game-team-panes": leaderboards.team_score_panes,
    "game-spam-users": spam.spam_users,
    "game-clean-team-scores": spam.clean_team_scores,
    "game-sessions": sessions.requested_gap_sessions,
    "game-session-lengths": sessions.session_lengths,
    "text-count-words": counting.count_words,
    "text-search-words": counting.search_words,
    "text-split-counts": counting.split_word_counts,
    "text-extract-words": counting.extract_words,
    "text-estimate-counts": counting.estimate_word_counts,
    "text-distinct-lines": counting.deduplicate_lines,
    "text-number-lines": read_lines_with_context,
    "text-weigh-words": search.compute_tf_idf,
    "text-complete-prefixes": search.complete_prefixes,
    "text-index": search.index_long_words,
    "text-inspect": privacy.inspect_text,
    "text-mask": privacy.mask_text,
    "text-pack-requests": privacy.batch_requests,
    "pages-extract-text": pages.extract_text,
    "pages-url-fields": pages.parse_urls,
    "wiki-word-counts": edits.count_comment_words,
    "wiki-hashtags": edits.complete_hashtags,
    "wiki-top-sessions": edits.top_edit_sessions,
    "wiki-checksums": edits.compute_file_checksums,
    "taxi-passengers-by-zone": zones.passengers_by_zone,
    "taxi-passengers-by-borough": zones.passengers_by_borough,
    "taxi-describe": zones.describe_trips,
    "taxi-monthly-trips": zones.count_trips_per_window,
    "taxi-fares": zones.fares_by_payment,
    "taxi-samples": curation.sample_trips,
    "taxi-compact": curation.compact_trips,
    "taxi-check": curation.validate_trips,
    "taxi-features": models.transform_features,
    "taxi-train-tips": models.train_tip_classifier,
    "taxi-score-tips": models.score_tips,
    "taxi-compare-fare-models": models.compare_fare_models,
    "traffic-max-lane-flow": traffic.max_lane_flow,
    "traffic-slowdowns": traffic.detect_route_slowdowns,
    "rides-validate": decoding.route_messages,
    "rides-load": decoding.load_positions,
    "rides-relay": decoding.relay_topics,
    "rides-headers": decoding.extract_headers,
    "rides-status-windows": monitoring.status_windows,
    "rides-silence-alerts": monitoring.inactivity_alerts,
    "rides-audit-lateness": monitoring.audit_lateness,
    "rides-legs": tracking.ride_legs,
    "flights-delays": delays.delays_at_top_airports,
    "flights-ingest": delays.ingest_flights,
    "weather-tornadoes": monthly.count_tornadoes,
    "weather-max-temperatures": monthly.max_temperatures,
    "weather-cold-days": monthly.cold_days,
    "weather-clean": series.clean_reports,
    "weather-daily-series": series.build_daily_series,
    "ledger-summarize": transactions.summarize_avro,
    "ledger-address-totals": transactions.address_totals,
    "embeddings-classify": scoring.classify,
    "embeddings-cascade": scoring.classify_with_cascade,
    "embeddings-cluster": clusters.cluster_embeddings,
    "embeddings-cluster-online": clusters.cluster_online,
    "embeddings-detect-anomalies": clusters.detect_anomalies,
    "events-totals": usage.event_totals,
    "events-sql": usage.query_events,
    "reports": run_suite,
    "list-files": list_files,
    "matrix-power": exports.export_matrix_power,
    "deduplicate": deduplicate,
    "deduplicate-by-event-time": deduplicate_by_event_time,
    "diff": bag_diff,
    "tokenize": protection.tokenize_table,
    "restore-tokens": protection.detokenize_table,
    "copy-to-database": copies.copy_to_database,
}
