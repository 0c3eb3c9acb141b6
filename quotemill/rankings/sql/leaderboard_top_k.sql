WITH $history_leaderboard
SELECT row_number() OVER (ORDER BY top_performing_rank, asset)::INT AS list_position,
    asset AS name, top_performing_score, top_performing_rank
FROM leaderboard QUALIFY list_position <= 5
