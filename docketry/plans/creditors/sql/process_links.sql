SELECT *, row_number() OVER (ORDER BY page_no, process_id) AS visit_no, page_no <= 1 AS on_first_page
FROM (SELECT href, first(p.process_id ORDER BY p.page_no, p.process_id) AS process_id, min(p.page_no) AS page_no,
             count(DISTINCT p.process_id) AS entry_count
      FROM processes p
      WHERE href <> ''
      GROUP BY href)
