"""The end-to-end jobs by name, for the command-line runner."""

from __future__ import annotations

from lakeworks.plans import airfields, cars, collocations, graphs, members, movies, tags, views, weblogs
from lakeworks.streaming import views as view_streams
from lakeworks.streaming import weblog as weblog_stream

JOBS = {job.__name__: job for job in (
    weblogs.weblog_partitioned_load, weblogs.busiest_days, weblogs.weblog_day_slice,
    weblogs.weblog_status_by_day, weblogs.weblog_top_requests, weblogs.weblog_hits_per_visitor_session,
    weblogs.weblog_trailing_size_mean, weblogs.weblog_sample, weblogs.weblog_distinct_lines,
    weblogs.partition_profile, weblogs.weblog_days_reload, weblogs.visitor_weekly_retention,
    tags.post_xml_parse, tags.tag_year_counts, tags.top_tags_by_year, tags.tag_response_times, tags.tag_suggestion_rules,
    collocations.article_tokens, collocations.word_counts, collocations.bigram_counts,
    collocations.bigram_share_of_total, collocations.npmi_collocations,
    collocations.article_keywords,
    airfields.airfield_country_totals, airfields.region_ident_lists, airfields.salted_country_counts,
    airfields.salted_ident_lists, airfields.airfields_partitioned_write, airfields.airfields_format_roundtrip,
    airfields.airfield_key_audit, airfields.clean_records, airfields.airports_prepare,
    airfields.airfields_in_region, airfields.airfields_high_elevation, airfields.airfields_name_prefix,
    airfields.country_region_counts, airfields.airfields_by_country_type, airfields.country_type_grid,
    airfields.airfields_cube, airfields.airfields_rollup, airfields.points_within_box,
    airfields.nearby_airfield_pairs, airfields.nearest_airfields,
    cars.cars_latest, cars.cars_keyed_write, cars.cars_lookup, cars.cars_slice, cars.cars_filter_scan,
    cars.cars_upsert, cars.cars_patch, cars.cars_delete, cars.cars_truncate, cars.cars_copy,
    cars.cars_first_rows, cars.cars_history,
    movies.movies_clean, movies.movies_by_genre, movies.genre_year_count, movies.movies_genre_contains,
    movies.movies_by_genre_rating, movies.genre_rating_summary, movies.top_films_per_genre,
    movies.film_mean_rating, movies.rating_min_avg_max, movies.film_high_rating_counts, movies.ratings_sorted,
    movies.films_csv_roundtrip, movies.latest_user_ratings,
    movies.film_rating_predictions, movies.film_recommendations,
    graphs.reverse_edges, graphs.follower_counts, graphs.two_hop_walks, graphs.hop_distances_from_source,
    graphs.follower_hop_distance, graphs.follower_pagerank, graphs.follow_suggestions,
    members.nested_field_update, members.nested_field_add, members.profile_to_json, members.row_uuid_tag,
    members.random_id_batches, members.user_function_extension,
    views.domain_unique_users_exact, views.host_hourly_views, views.host_hourly_unique_users,
    views.views_per_minute_trailing_mean, views.view_dedup, views.user_view_gaps,
    view_streams.view_stream_parse, view_streams.domain_view_stats, view_streams.zone_window_stats,
    view_streams.host_new_visitors,
    weblog_stream.weblog_stream_daily_counts,
)}
