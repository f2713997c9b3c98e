-- Each process once, with the name of its folder.
SELECT DISTINCT *,
       nullif(upper(replace(trim(translate(regexp_replace(title, $SPACES, ' ', 'g'), '/.', '-')), 'ß', 'SS')), '')
           AS process_name
FROM processes
