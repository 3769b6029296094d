"""Index of the DuckDB statements of expected results, by job name."""

from __future__ import annotations

from kinword.plans import events_sql as E
from kinword.plans import graph_sql as G
from kinword.plans import words_sql as W


def oracle_queries() -> dict[str, str]:
    return {
        "tokenize_whitespace": W.WHITESPACE_TOKENS,
        "tokenize_space": W.SPACE_TOKENS,
        "sum_by_key": W.WORD_FREQUENCIES,
        "word_count": W.WORD_FREQUENCIES,
        "word_count_space": W.SPACE_WORD_FREQUENCIES,
        "word_count_per_input": W.WORD_FREQUENCIES_PER_INPUT,
        "counts_tsv_sink": W.SORTED_COUNT_LINES,
        "counts_tuple_sink": W.COUNT_TUPLE_RECORDS,
        "top_words": W.TOP_100_WORDS,
        "top_words_per_input": W.TOP_10_WORDS_PER_INPUT,
        "word_document_frequency": W.DOCUMENT_FREQUENCY,
        "word_tfidf": W.TFIDF,
        "word_count_deduplicated": W.DEDUPLICATED_WORD_FREQUENCIES,
        "bigram_count": W.BIGRAM_FREQUENCIES,
        "inverted_index": W.INVERTED_INDEX,
        "input_text_stats": W.INPUT_PROFILES,
        "repeated_lines": W.REPEATED_LINES,
        "streaming_word_count": W.WORD_FREQUENCIES,
        "streaming_word_count_per_input": W.WORD_FREQUENCIES_PER_INPUT,
        "windowed_word_count": W.HOURLY_WORD_FREQUENCIES,
        "word_count_upsert": W.DAILY_UPSERTED_WORD_FREQUENCIES,
        "word_trends": W.WEEKLY_TRENDS,
        "adjacency_validate": G.MALFORMED_ADJACENCY_LINES,
        "adjacency_parse": G.CLEAN_ADJACENCY_ROWS,
        "friend_recommendations": G.RECOMMENDATIONS_FROM_TEXT,
        "shard_ingest_report": G.LINES_PER_SHARD,
        "adjacency_ingest": G.VALID_ADJACENCY_ROWS,
        "adjacency_lines_sink": G.ADJACENCY_TEXT_LINES,
        "friend_recommendations_quarantined": G.QUARANTINED_RECOMMENDATIONS,
        "friend_recommendations_typed": G.TYPED_RECOMMENDATIONS,
        "friend_recommendations_legacy_scores": G.LEGACY_RECOMMENDATIONS,
        "recommendation_lookup": G.FIXED_USER_LOOKUP,
        "recommendation_lookup_requests": G.REQUEST_ANSWERS,
        "recommendations_sink": G.RECOMMENDATION_TEXT_LINES,
        "recommendations_read_back": G.TYPED_RECOMMENDATIONS,
        "friend_edges": G.DIRECTED_EDGES,
        "friend_pairs": G.LIST_PAIRS,
        "mutual_friend_counts": G.SHARED_LIST_COUNTS,
        "exclude_existing_friends": G.NON_FRIEND_CANDIDATES,
        "top_k_candidates": G.TOP_10_CANDIDATES,
        "recommendation_lists": G.TYPED_RECOMMENDATIONS,
        "merge_friend_lists": G.MERGED_LISTS,
        "user_degrees": G.USER_DEGREES,
        "degree_distribution": G.DEGREE_HISTOGRAM,
        "most_listed_users": G.TOP_100_LISTED_USERS,
        "unreciprocated_edges": G.ONE_WAY_EDGES,
        "two_hop_reach": G.TWO_HOP_COUNTS,
        "recommendation_explanations": G.EXPLAINED_TOP_CANDIDATES,
        "candidate_jaccard": G.TOP_CANDIDATE_JACCARD,
        "triangle_counts": G.TRIANGLES_PER_USER,
        "mutual_friends_undirected": G.UNDIRECTED_COMMON_NEIGHBOUR_RECOMMENDATIONS,
        "streaming_recommendation_lookup": G.STREAMED_REQUEST_ANSWERS,
        "dedup_friendship_events": E.FIRST_DELIVERIES,
        "late_friendship_events": E.LATE_EVENTS,
        "hourly_friendship_activity": E.HOURLY_ACTIVITY,
        "apply_friendship_changes": E.CURRENT_FRIEND_LISTS,
        "streaming_friendship_changes": E.CURRENT_FRIEND_LISTS,
        "recommendations_after_changes": E.RECOMMENDATIONS_AFTER_CHANGES,
        "recommendation_acceptance_by_rank": E.ACCEPTANCE_BY_RANK,
        "invite_precision_at_k": E.PRECISION_AT_10,
        "invite_fatigue": E.ACCEPTANCE_BY_SHOWN_BEFORE,
        "invite_features_as_of": E.INVITE_FEATURES_WHEN_SHOWN,
        "invites_followed_by_friendship": E.FRIENDSHIPS_AFTER_INVITES,
        "friend_list_audit": E.UNEXPLAINED_FRIENDSHIPS,
    }
