SELECT report_id, user_id, depth, reported_at, notes FROM post_mortem
