SELECT line_id, user_id, browsing_time FROM search_gaps WHERE gap_rank <= 2
