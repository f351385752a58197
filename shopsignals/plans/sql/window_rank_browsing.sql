SELECT line_id, user_id, browsing_time, gap_rank FROM search_gaps
