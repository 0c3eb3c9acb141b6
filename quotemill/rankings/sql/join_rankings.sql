WITH $history_leaderboard
$full_leaderboard
