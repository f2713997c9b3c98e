-- Each document cell once, with the court of its run.
SELECT DISTINCT court, pdf_cells.* FROM pdf_cells JOIN listing_runs USING (doc_id)
