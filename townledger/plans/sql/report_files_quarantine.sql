SELECT file_id, line_no, budget_item, reason, line_text FROM file_lines WHERE reason IS NOT NULL
