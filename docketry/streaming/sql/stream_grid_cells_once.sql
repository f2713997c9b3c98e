SELECT DISTINCT doc_id, row_no, col_no, coalesce(cell_text, '') AS cell_text FROM grid_cells
