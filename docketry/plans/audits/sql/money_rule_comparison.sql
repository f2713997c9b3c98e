WITH texts AS (
    SELECT cell_text AS raw_text FROM pdf_cells WHERE col_no = 7
    UNION
    SELECT cell_text FROM grid_cells WHERE col_no = 9
), parsed AS (
    SELECT raw_text,
           [try_cast(regexp_extract(translate(t, ',.', '.'), $NUMBER, 1) AS DECIMAL(18,2)) FOR t IN [
               replace(raw_text, 'R$', ''),
               string_split(raw_text, 'R$ ')[2],
               if(regexp_replace(raw_text, $SPACES, '', 'g') = '', '0', raw_text),
               coalesce(nullif(regexp_replace(raw_text, '[*\n]', '', 'g'), ''), '0')
           ]] AS amounts
    FROM texts
    WHERE raw_text IS NOT NULL
)
SELECT raw_text, regexp_replace(translate(replace(raw_text, 'R$', ''), ',.', '.'), $PADDING, '', 'g') AS tjal_text,
       amounts[1] AS tjam_amount, amounts[2] AS tjmg_amount, amounts[3] AS tjms_amount, amounts[4] AS tjsp_amount
FROM parsed
