-- uses: stream_capture_end
SELECT doc_id, status_from, capture_status, last_row FROM stream_capture_end WHERE is_current
